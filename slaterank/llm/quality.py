"""Quality filtering based on per-document statistics and per-host boilerplate detection.

Lines that appear in many of a host's documents (menus, footers, notices) are removed as
boilerplate. Documents with too little remaining content are rejected.
"""

from dataclasses import dataclass
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from slaterank.llm.batches import (
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from slaterank.llm.documents import (
    document_key,
    join_document_results,
    with_text,
    remove_lines,
)
from slaterank.llm.words import ODD_MULTIPLIER, Words, deduplicate_segments
from slaterank.operators.joins import lookup
from slaterank.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

# Line comparison ignores case, ASCII punctuation and whitespace, and maps every digit to 0.
_IGNORED_CHARS = (punctuation + " \t\v\f\r").encode()
_DIGITS_TO_ZERO = bytes.maketrans(digits.encode(), b"0" * len(digits))

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = (
    "".join(f"{name} bigint, " for name in STATISTICS)
    + "lines array<struct<line_no: int, line_hash: bigint, line_words: bigint>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A line is boilerplate if its document frequency within a host exceeds both ``max_line_docs``
    and ``max_line_share`` of that host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 3
    max_line_share: float = 0.01
    max_removed_percent: int = 50


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, lines to remove and pass/fail flags.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    ``base_failed`` is true if the original text is too short or too repetitive. ``kept`` is true if
    the text passes those checks and still satisfies ``min_words`` and ``max_removed_percent`` after
    dropping ``removed_lines`` (``n_removed_words`` words).

    Null hosts are grouped as one host. Rows with the same host, id and text count as one document.
    """
    return _evaluate_rules(docs, rules, host).drop("doc")


def filter_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with boilerplate lines removed."""
    results = (
        _evaluate_rules(docs, rules, host)
        .filter("kept")
        .select("doc", "removed_lines")
        .distinct()
    )
    passing_docs = join_document_results(
        docs, results, _document_key_with_host(host)
    ).filter("removed_lines IS NOT NULL")
    return with_text(passing_docs, remove_lines(col("removed_lines")))


def _document_key_with_host(host: str) -> Column:
    return document_key().withField("host", xxhash64(host))


def _evaluate_rules(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    metrics = docs.select(
        _document_key_with_host(host).alias("doc"),
        map_texts(measure, _METRICS_SCHEMA).alias("m"),
    )
    metrics = materialize(metrics.select("doc", "m.*"))
    distinct_docs = metrics.select("doc", "lines").distinct()
    lines = distinct_docs.select("doc", "doc.host", inline("lines"))
    by_host = metrics.select("doc").distinct().groupBy("doc.host")
    host_doc_counts = by_host.agg(count("*").alias("host_docs"))
    frequent_lines = (
        distinct_docs.selectExpr(
            "doc.host", "explode(array_distinct(lines.line_hash)) AS line_hash"
        )
        .groupBy("host", "line_hash")
        .count()
        .filter(col("count") > rules.max_line_docs)
    )
    boilerplate = lookup(frequent_lines, host_doc_counts, "host").filter(
        col("count") > rules.max_line_share * col("host_docs")
    )
    removals = (
        lookup(lines, boilerplate, ["host", "line_hash"], "left_semi")
        .groupBy("doc")
        .agg(
            sort_array(collect_list("line_no")).alias("removed"),
            F.sum("line_words").alias("lost"),
        )
    )

    n_words = col("n_words")
    n_removed_words = zeroifnull("lost")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words
    failed_after_removal = exceeds_removal_limit | (
        n_words - n_removed_words < rules.min_words
    )
    return lookup(metrics, removals, "doc").select(
        *("doc", "doc.doc_id", *STATISTICS),
        base_failed.alias("base_failed"),
        (~base_failed & ~failed_after_removal).alias("kept"),
        n_removed_words.alias("n_removed_words"),
        coalesce("removed", array()).alias("removed_lines"),
    )


def measure(texts: pa.Array) -> pa.Array:
    """Compute each text's ``STATISTICS`` and the index, hash and word count of its content lines."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_offsets = lengths_to_offsets(split.value_lengths().to_numpy())
    line_words = Words.of(lines)
    words = Words(
        line_words.vocabulary, line_words.codes, line_words.offsets[line_offsets]
    )
    data, text_offsets = get_bytes_and_offsets(texts)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    fields = {
        "n_words": words.counts,
        "word_chars": words.totals(word_lengths).astype(np.int64),
        "n_symbols": np.diff(symbol_positions.searchsorted(text_offsets)),
        "n_dup_lines": _count_duplicate_lines(lines, line_offsets, line_words.counts),
        "n_repeat_words": np.diff(
            _find_repeated_words(words).searchsorted(words.offsets)
        ),
        "lines": _describe_lines(lines, line_offsets, line_words.counts),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_duplicate_lines(
    lines: pa.Array, offsets: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    lines_with_words = np.flatnonzero(n_words)
    codes = lines.dictionary_encode().indices.to_numpy()
    offsets = lines_with_words.searchsorted(offsets)
    _, distinct_offsets = deduplicate_segments(codes[lines_with_words], offsets)
    return np.diff(offsets - distinct_offsets)


def _describe_lines(
    lines: pa.Array, offsets: np.ndarray, n_words: np.ndarray
) -> pa.Array:
    lowercased = pc.utf8_lower(lines).cast(pa.large_binary()).to_pylist()
    normalised = [
        line.translate(_DIGITS_TO_ZERO, _IGNORED_CHARS) for line in lowercased
    ]
    content_indices = np.flatnonzero([bool(line) for line in normalised])
    fields = {
        "line_no": (
            np.arange(len(lines)) - offsets[offsets_to_segment_ids(offsets)]
        ).astype(np.int32),
        "line_hash": np.fromiter(map(xxh3_64_intdigest, normalised), np.uint64).view(
            np.int64
        ),
        "line_words": n_words,
    }
    line_structs = pa.record_batch(fields).take(content_indices).to_struct_array()
    return pa.ListArray.from_arrays(content_indices.searchsorted(offsets), line_structs)


def _find_repeated_words(words: Words) -> np.ndarray:
    """Return the sorted positions of words covered by an n-gram that repeats within its text."""
    hashes, is_full_window = words.windows(_REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    keys = (
        hashes * ODD_MULTIPLIER
        + offsets_to_segment_ids(words.offsets).astype(np.uint64)
    )[starts]
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    return np.unique(starts[:, None] + np.arange(_REPEAT_WINDOW))
