"""A toxicity classifier over bags of subwords (Joulin et al., "Bag of tricks", 2017).

A word's subwords are the word itself and its character n-grams, so an obfuscated spelling shares
most of them with the original. Each text is represented by its mean subword embedding and scored
by a linear softmax layer. The embeddings and the softmax layer are trained jointly.

Only subwords that are significantly more frequent in toxic texts get an embedding; the rest map to
the zero vector. This keeps the noise in a long text from masking a few toxic terms, and bounds
training memory regardless of text length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from slaterank.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
    iter_slices,
)
from slaterank.llm.documents import text_or_empty
from slaterank.llm.near_dedup import SimilarityConfig
from slaterank.llm.optimizer import run_adam
from slaterank.llm.words import ODD_MULTIPLIER, Words, deduplicate_segments
from slaterank.parameters import SEED, check_at_least
from slaterank.session import get_target_parallelism
from slaterank.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_SUBWORDS = 1024
THRESHOLD = 0.5

_SAMPLED_SHINGLES = 12
_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 22
_MIN_G_STATISTIC = 15.1  # G-test critical value at p = 0.0001
_PADDING = 1200  # zero vectors added to every bag so a single n-gram cannot dominate a short text
_EMBEDDING_DIM = 16
_TRAINING_STEPS = 1000
_BATCH_SIZE = 512
_MAX_DROPOUT = 0.5  # a misspelled word retains about this fraction of its subwords
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 3e-4
_VECTOR_SCALE = (
    1000  # subword frequencies are tiny, so embeddings need a large magnitude
)
_FREQUENCY_TYPE = np.dtype("<f2")


@dataclass(frozen=True)
class ToxicityModel:
    subwords: np.ndarray  # hash buckets that have an embedding
    vectors: np.ndarray  # shape (n_subwords, embedding_dim)
    weights: np.ndarray  # shape (embedding_dim, n_classes)
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of the toxic class for each text."""
        words = _extract_normalized_words(texts)
        buckets, word_ids = _hash_subwords(words)
        vocab_size = len(words.vocabulary)
        margins = words.totals(
            np.bincount(word_ids, self._margins[buckets], vocab_size)[words.codes]
        )
        n_subwords = words.totals(
            np.bincount(word_ids, minlength=vocab_size)[words.codes]
        )
        logits = margins / (n_subwords + _PADDING) + self.bias[1] - self.bias[0]
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    @cached_property
    def _margins(self) -> np.ndarray:
        """Per-bucket logit margins, precomputed since logits are linear in the mean embedding."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.subwords] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_subwords: int = MAX_SUBWORDS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` by id hash. A single task holds two bytes per example for each
    of up to ``max_subwords`` features. Repeated rows, exact duplicates and near duplicates count
    once. An id with conflicting labels is treated as toxic, and null ids are ignored. If either
    class is missing, all texts get the same score: below 0.5, unless all examples are toxic.
    """
    check_at_least("max_examples", max_examples, 1)
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(
        F.min(text_or_empty()).alias("text")
    )
    examples = materialize(
        examples.repartition(get_target_parallelism(docs.sparkSession))
    )
    examples = examples.join(
        broadcast(materialize(_find_near_duplicate_examples(examples))),
        "doc_id",
        "left_anti",
    )

    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    prior = np.log([n_examples - n_toxic + 1, n_toxic + 0.5], dtype=np.float32)
    subwords = _select_subword_features(examples, n_examples, n_toxic, max_subwords)
    if not len(subwords):
        return ToxicityModel(subwords, np.zeros((0, 0)), np.zeros((0, 2)), prior)

    bag = map_texts(lambda texts: _vectorize_texts(texts, subwords), "binary").alias(
        "bag"
    )
    bags = (
        examples.select("doc_id", "toxic", bag)
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    parameter_rows = bags.mapInArrow(
        partial(_train_on_batches, prior), "numbers array<float>"
    ).collect()
    vectors, weights, bias = (np.array(row.numbers) for row in parameter_rows)
    return ToxicityModel(
        subwords, vectors.reshape(-1, _EMBEDDING_DIM), weights.reshape(-1, 2), bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` based only on each row's text. Empty texts get the model's base rate."""
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    parameters = model.subwords, model.vectors, model.weights, model.bias
    load_model = cache_per_worker(docs.sparkSession, ToxicityModel, *parameters)
    return map_texts(lambda texts: load_model().score(texts), "double")


def _find_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Find examples sharing at least 1/3 of their sampled shingles with lower ids in their class.

    Without deduplication, every word of a heavily duplicated toxic text would appear more
    predictive than the toxic terms themselves.
    """
    sampled_shingles = F.slice(
        map_texts(SimilarityConfig().list_shingles, "array<bigint>"),
        1,
        _SAMPLED_SHINGLES,
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "shingle"))
    return (
        examples.select("doc_id", "toxic", explode(sampled_shingles).alias("shingle"))
        .withColumn("borrowed", (col("doc_id") > min_doc_id).cast("int"))
        .groupBy("doc_id")
        .agg(avg("borrowed").alias("share"))
        .filter("share >= 1 / 3")
    )


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = Words.of(texts)
    normalized = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, punctuation)
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _hash_subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each subword's hash bucket and the vocabulary index of its source word."""
    delimited = pc.binary_join_element_wise(
        "<", words.vocabulary.cast(pa.string()), ">", ""
    )
    offsets = lengths_to_offsets(pc.utf8_length(delimited).to_numpy())
    joined = get_bytes_and_offsets(delimited)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_word_ids = offsets_to_segment_ids(offsets)

    hashes = [words.vocabulary_hashes()]
    word_ids = [np.arange(len(delimited))]
    rolling_hashes = code_points * ODD_MULTIPLIER
    for size in range(2, _NGRAM_SIZES.stop):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[size - 1 :]
        ) * ODD_MULTIPLIER
        if size in _NGRAM_SIZES:
            within_word = np.flatnonzero(
                char_word_ids[: len(rolling_hashes)] == char_word_ids[size - 1 :]
            )
            hashes.append(rolling_hashes[within_word])
            word_ids.append(char_word_ids[within_word])
    buckets = np.concatenate(hashes) >> np.uint64(64 - _BUCKET_BITS)
    return buckets.astype(np.int32), np.concatenate(word_ids)


def _expand_word_values(
    words: Words, values: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each word's values for every occurrence and return them with per-text offsets."""
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
    values_by_word = values[word_ids.argsort(kind="stable")]
    occurrences = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sizes), values_by_word
    ).take(words.codes)
    return (
        occurrences.flatten().to_numpy(),
        lengths_to_offsets(sizes[words.codes])[words.offsets],
    )


def _count_texts_per_subword(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words = _extract_normalized_words(batch_slice["text"])
        buckets, offsets = deduplicate_segments(
            *_expand_word_values(words, *_hash_subwords(words))
        )
        is_toxic = np.repeat(batch_slice["toxic"].to_numpy() == 1, np.diff(offsets))
        np.add.at(counts[0], buckets[~is_toxic], np.int32(1))
        np.add.at(counts[1], buckets[is_toxic], np.int32(1))
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *counts[:, seen_buckets]], ["bucket", "in_clean", "in_toxic"]
    )


def _select_subword_features(
    examples: DataFrame, n_examples: int, n_toxic: int, limit: int
) -> np.ndarray:
    """Select the buckets most significantly overrepresented in toxic texts, using a G-test."""
    counts = examples.mapInArrow(
        _count_texts_per_subword, "bucket bigint, in_clean int, in_toxic int"
    )
    toxic = F.sum("in_toxic")
    clean = F.sum("in_clean")
    n_clean = n_examples - n_toxic

    def sum_x_log_x(*values: Column | int) -> Column:
        return sum(value * log(greatest(lit(value), lit(1))) for value in values)

    cell_terms = sum_x_log_x(toxic, clean, n_toxic - toxic, n_clean - clean, n_examples)
    marginal_terms = sum_x_log_x(
        toxic + clean, n_examples - toxic - clean, n_toxic, n_clean
    )
    g_statistic = when(
        toxic * n_clean > clean * n_toxic, 2 * (cell_terms - marginal_terms)
    )
    bucket_scores = counts.groupBy("bucket").agg(g_statistic.alias("evidence"))
    significant = bucket_scores.filter(col("evidence") >= _MIN_G_STATISTIC).orderBy(
        desc("evidence"), "bucket"
    )
    return np.array(
        sorted(row.bucket for row in significant.limit(limit).collect()), np.int64
    )


def _vectorize_texts(texts: pa.Array, subwords: np.ndarray) -> pa.Array:
    """Encode each text as a packed vector of scaled relative frequencies of ``subwords``."""
    words = _extract_normalized_words(texts)
    buckets, word_ids = _hash_subwords(words)
    n_subwords = words.totals(
        np.bincount(word_ids, minlength=len(words.vocabulary))[words.codes]
    )
    is_feature = np.isin(buckets, subwords)
    feature_ids, offsets = _expand_word_values(
        words, subwords.searchsorted(buckets[is_feature]), word_ids[is_feature]
    )
    flat_indices = offsets_to_segment_ids(offsets) * len(subwords) + feature_ids
    counts = np.bincount(flat_indices, minlength=len(texts) * len(subwords)).reshape(
        len(texts), -1
    )
    frequencies = (_VECTOR_SCALE / (n_subwords[:, None] + _PADDING) * counts).astype(
        _FREQUENCY_TYPE
    )
    return to_binary_array(frequencies.ravel(), np.arange(len(offsets)) * len(subwords))


def _train_on_batches(
    prior: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``_train`` on all batches and emit one ``numbers`` row per flattened parameter array."""
    examples = pa.concat_batches(list(batches))
    frequencies = (
        get_bytes_and_offsets(examples["bag"])[0]
        .view(_FREQUENCY_TYPE)
        .reshape(len(examples), -1)
    )
    parameters = _train(frequencies, examples["toxic"].to_numpy(), prior)
    yield pa.record_batch({"numbers": [values.ravel() for values in parameters]})


def _train(
    frequencies: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit embeddings, weights and bias by minimizing cross-entropy on randomly downscaled bags."""
    rng = np.random.default_rng(SEED)
    vectors = np.zeros((frequencies.shape[1], _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1 / _EMBEDDING_DIM, (_EMBEDDING_DIM, 2)).astype(np.float32)
    bias = prior.copy()

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        scale_factors = rng.uniform(_MAX_DROPOUT, 1, (_BATCH_SIZE, 1)).astype(
            np.float32
        )
        bags = scale_factors * frequencies[batch_indices]
        mean_embeddings = bags @ vectors
        logits = mean_embeddings @ weights + bias
        errors = np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))
        errors[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        errors /= _BATCH_SIZE
        return [
            bags.T @ (errors @ weights.T) + _WEIGHT_DECAY * vectors,
            mean_embeddings.T @ errors + _WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        ]

    run_adam(
        [vectors, weights, bias], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
    )
    return _VECTOR_SCALE * vectors, weights, bias
