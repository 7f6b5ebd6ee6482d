"""Detect PII using weak supervision (Ratner et al., "Data programming", 2016).

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximization (EM) uses the corpus-wide counts of each vote combination to estimate each
labeler's reliability and the probability that each combination indicates PII. These probabilities
are the soft labels for a logistic regression span classifier. No text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from slaterank.llm.batches import map_texts
from slaterank.llm.documents import with_text
from slaterank.llm.optimizer import run_adam
from slaterank.llm.pii_candidates import KINDS, find_candidates
from slaterank.llm.pii_labelers import (
    LABELERS,
    N_FEATURES,
    Mention,
    extract_features,
    apply_labelers,
)
from slaterank.operators.ordering import top_k
from slaterank.parameters import check_at_least
from slaterank.sources.scratch import materialize

MAX_EXAMPLES = 50_000

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)
_CANDIDATE_VOTES_SCHEMA = (
    "array<struct<kind: string, votes: array<int>, features: array<int>>>"
)

# Label model priors, and their weight as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.85
_PRIOR_POSITIVE_RATE = 0.3
_PRIOR_WEIGHT = 20
# Assume labelers are better than chance but imperfect, and that a span with no votes is not PII.
_RELIABILITY_RANGE = (0.55, 0.98)
_POSITIVE_RATE_RANGE = (0.2, 0.45)
_EM_ITERATIONS = 100

_MAX_EXAMPLES_PER_COMBINATION = 1000
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class PiiModel:
    reliabilities: dict[str, float]  # accuracy of each labeler when it does not abstain
    weights: np.ndarray  # classifier weights for the hashed features

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's PII spans, sorted by kind in ``KINDS`` order and then by position."""
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, line_offset, line, candidate in find_candidates(texts):
            mention = Mention.of(line, candidate)
            score = float(
                _sigmoid(
                    self.weights[
                        extract_features(mention, apply_labelers(mention))
                    ].sum()
                )
            )
            if candidate.base or score >= 0.5:
                bounds = line_offset + candidate.start, line_offset + candidate.end
                spans_by_text[text_index].append(
                    (candidate.kind, *bounds, candidate.base, score)
                )
        return [
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span))
            for spans in spans_by_text
        ]


def fit_pii(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit a PII model on the texts alone. Ids are ignored, and duplicate rows each count.

    Reliabilities are estimated from all candidates. The classifier trains on a sample stratified by
    kind and votes. Every stratum has the same quota: as many examples as a total of
    ``max_examples`` allows, but at least one.
    """
    check_at_least("max_examples", max_examples, 1)
    candidates = materialize(
        docs.select(
            inline(_map_texts_to_lists(_label_candidates, _CANDIDATE_VOTES_SCHEMA))
        )
    )
    # Safe to collect: one labeler has three possible votes and the others two, so each kind has at
    # most 384 rows.
    vote_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    kinds = np.array([KINDS.index(row.kind) for row in vote_counts], int)
    votes = np.array([row.votes for row in vote_counts]).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in vote_counts])
    reliabilities, posteriors = estimate_reliabilities(kinds, votes, counts)

    quota = int(
        np.clip(
            max_examples // max(len(vote_counts), 1), 1, _MAX_EXAMPLES_PER_COMBINATION
        )
    )
    examples = top_k(
        candidates, ["kind", "votes"], [xxhash64("features")], quota
    ).toArrow()
    posterior_by_combination = dict(
        zip([(row.kind, *row.votes) for row in vote_counts], posteriors)
    )
    combinations = zip(examples["kind"].to_pylist(), examples["votes"].to_pylist())
    targets = np.array(
        [
            posterior_by_combination[kind, *example_votes]
            for kind, example_votes in combinations
        ]
    )
    weights = _fit_classifier(examples["features"], targets)
    return PiiModel(dict(zip(LABELERS, reliabilities.tolist())), weights)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` array of spans with ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Offsets are in code points, and ``end`` is exclusive. ``base`` spans are well-formed email and
    IPv4 addresses, card numbers and international phone numbers, included regardless of score.
    """
    return docs.withColumn("pii", _map_texts_to_lists(model.spans, _SPANS_SCHEMA))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the PII spans in every row with tags such as ``[EMAIL]``. Null texts stay null.

    Overlapping spans are merged into one tag, using the kind of the span that starts first.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, model.spans(texts))
        redacted = [
            _tagged(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return with_text(docs, coalesce(map_texts(redact_batch, "string"), "text"))


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and the posterior PII probability of each vote row using EM.

    Assumes that labeler errors are independent and that each kind has its own positive rate.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    positive_rates = np.full(len(KINDS), _PRIOR_POSITIVE_RATE)
    n_votes = counts @ (votes != 0)
    n_by_kind = np.bincount(kinds, counts, len(KINDS))
    for _ in range(_EM_ITERATIONS):
        posteriors = _sigmoid(
            _logit(positive_rates)[kinds] + votes @ _logit(reliabilities)
        )
        n_positive = counts * posteriors
        n_negative = counts * (1 - posteriors)
        n_correct = n_positive @ (votes > 0) + n_negative @ (votes < 0)
        reliabilities = _smooth_rate(n_correct, n_votes, _PRIOR_RELIABILITY).clip(
            *_RELIABILITY_RANGE
        )
        n_positive_by_kind = np.bincount(kinds, n_positive, len(KINDS))
        positive_rates = _smooth_rate(
            n_positive_by_kind, n_by_kind, _PRIOR_POSITIVE_RATE
        ).clip(*_POSITIVE_RATE_RANGE)
    return reliabilities, posteriors


def _fit_classifier(feature_lists: pa.ChunkedArray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft labels."""
    feature_indices = pc.list_flatten(feature_lists).to_numpy()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    weights = np.zeros(N_FEATURES)

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            _sigmoid(np.bincount(row_indices, weights[feature_indices], len(targets)))
            - targets
        )
        return [
            np.bincount(feature_indices, errors[row_indices], N_FEATURES)
            + _L2_PENALTY * weights
        ]

    run_adam([weights], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return weights


def _map_texts_to_lists(
    batch_fn: Callable[[pa.Array], list[list[tuple]]], result_type: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_texts(lambda texts: pa.array(batch_fn(texts), arrow_type), result_type)


def _label_candidates(texts: pa.Array) -> list[list[tuple]]:
    candidates_by_text = [[] for _ in range(len(texts))]
    for text_index, _, line, candidate in find_candidates(texts):
        votes = apply_labelers(mention := Mention.of(line, candidate))
        candidates_by_text[text_index].append(
            (candidate.kind, votes, extract_features(mention, votes))
        )
    return candidates_by_text


def _tagged(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
