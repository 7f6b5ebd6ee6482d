"""Detect credentials in text using only built-in Spark SQL functions.

Regexes match well-known secret formats. In addition, every long token is assigned the smallest
encoding that covers its characters and run through several randomness tests. The sum of the test
statistics is approximately chi-squared for a random token and grows with length for words and
identifiers. A token's p-value is the probability that ordinary text of the same length would look
at least as random.

The Benjamini-Hochberg procedure controls the false discovery rate across the corpus, stratified by
encoding and length bucket. Millions of long words therefore tighten the threshold for similar
tokens without affecting longer keys. Only a histogram of p-values is shuffled.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    cbrt,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from slaterank.llm.documents import let, text_or_empty
from slaterank.parameters import check_fraction

FALSE_DISCOVERY_RATE = 0.05

# Well-known formats: values assigned to a secret keyword, cloud access keys and hex digests.
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""(?i)({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_CHARS = 12
PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
KINDS = [*PATTERNS, "random"]

_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# The alphabet of each encoding, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
_CHARACTER_CLASSES = [digits, ascii_uppercase, ascii_lowercase, "+/-_"]

# Minimum per-character contribution of ordinary text to the statistic. Camel-case identifiers, the
# most random-looking case, reach this through their scarcity of digits and uppercase letters alone.
_TEXT_NONCENTRALITY_PER_CHAR = 0.75

# P-values are rounded up into log-scale bins, 10 ** (-grade / 20), with a floor of 1e-15.
_SIGNIFICANCE_BINS_PER_DECADE = 20
_MAX_SIGNIFICANCE_BIN = 15 * _SIGNIFICANCE_BINS_PER_DECADE


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a ``secrets`` column: an array of structs with ``start``, ``end`` and ``kind``.

    Spans use code point offsets, are end-exclusive, and are sorted by start, then ``KINDS`` order.
    Spans of different kinds may overlap. Ids are ignored, and duplicate rows count separately.
    """
    thresholds = _compute_fdr_thresholds(docs, false_discovery_rate)

    def is_random(token: Column) -> Column:
        return let(
            assess(token),
            lambda score: score.grade >= try_element_at(thresholds, score.stratum),
        )

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    conditions = {"assign": is_long_enough, "random": is_random}
    spans_by_kind = [
        _find_spans(kind, pattern, conditions.get(kind, isnotnull))
        for kind, pattern in {**PATTERNS, "random": _TOKEN_PATTERN}.items()
    ]
    sorted_spans = transform(
        sort_array(concat(*spans_by_kind)), lambda span: span.dropFields("order")
    )
    return docs.withColumn("secrets", sorted_spans)


def _compute_fdr_thresholds(docs: DataFrame, false_discovery_rate: float) -> Column:
    """Return a map from each stratum with discoveries to its lowest significant ``grade``.

    The map is small enough to collect: each encoding has at most 64 length buckets.
    """
    check_fraction("false_discovery_rate", false_discovery_rate)
    scores = transform(_extract_matches(_TOKEN_PATTERN), assess)
    histogram = docs.select(inline(scores)).groupBy("stratum", "grade").count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    cumulative_fraction = cumulative_count / F.sum("count").over(stratum_window)
    p_value = F.pow(10, -col("grade") / _SIGNIFICANCE_BINS_PER_DECADE)
    thresholds = (
        histogram.filter("stratum IS NOT NULL")
        .withColumn("passes", p_value <= false_discovery_rate * cumulative_fraction)
        .filter("passes")
        .groupBy("stratum")
        .agg(F.min("grade"))
    )
    entries = [lit(value) for row in thresholds.collect() for value in row]
    return create_map(*entries).cast("map<string, bigint>")


def assess(token: Column) -> Column:
    """Return a token's ``stratum`` and p-value bin (``grade``), or null if no encoding matches."""

    def score_token(encoding: Column) -> Column:
        alphabets = create_map(
            *[lit(part) for entry in ENCODINGS.items() for part in entry]
        )
        stats = let(
            alphabets[encoding],
            lambda alphabet: compute_randomness_stats(token, alphabet),
        )
        p_value = let(stats, lambda stats: _p_value(stats, F.length(token)))
        neg_log10_p = -log10(
            greatest(
                p_value,
                lit(10 ** (-_MAX_SIGNIFICANCE_BIN / _SIGNIFICANCE_BINS_PER_DECADE)),
            )
        )
        length_bucket = floor(2 * log2(F.length(token)))
        score = struct(
            concat_ws("/", encoding, length_bucket).alias("stratum"),
            floor(_SIGNIFICANCE_BINS_PER_DECADE * neg_log10_p).alias("grade"),
        )
        return when(encoding.isNotNull(), score)

    return let(infer_encoding(token), score_token)


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding that covers the token, or null for a plain word or number."""
    encoding = when(token.rlike("^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"), None)
    for name, alphabet in ENCODINGS.items():
        encoding = encoding.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), name)
    return encoding


def compute_randomness_stats(token: Column, alphabet: Column) -> Column:
    """Compute four statistics, roughly chi-squared for a token drawn uniformly from the alphabet.

    ``symbols`` and ``classes`` test the uniformity of individual characters and of character
    classes (digits, uppercase, lowercase, punctuation). ``runs`` is a runs test on the lower and
    upper halves of the alphabet, and ``serial`` tests lag-1 serial correlation. ``freedom`` is the
    total degrees of freedom.
    """
    n = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")

    def count_chars(text: Column, characters: Column) -> Column:
        return F.length(text) - F.length(
            call_function("translate", text, characters, lit(""))
        )

    def symbol_term(symbol: Column) -> Column:
        return F.pow(n - F.length(replace(token, symbol)) - n / alphabet_size, 2) / (
            n / alphabet_size
        )

    def class_term(characters: Column) -> Column:
        expected = n * count_chars(alphabet, characters) / alphabet_size
        return F.pow(count_chars(token, characters) - expected, 2) / expected

    def build_stats(products: Column) -> Column:
        sign_changes = size(F.filter(products, lambda product: product < 0))
        variance = (alphabet_size * alphabet_size - 1) / 12
        classes = F.filter(
            lit(_CHARACTER_CLASSES), lambda chars: count_chars(alphabet, chars) > 0
        )
        symbol_chi_squared = _array_sum(transform(split(alphabet, ""), symbol_term))
        return struct(
            F.pow(_normal_score(symbol_chi_squared, alphabet_size - 1), 2).alias(
                "symbols"
            ),
            _array_sum(transform(classes, class_term)).alias("classes"),
            (F.pow(2 * sign_changes - (n - 1), 2) / (n - 1)).alias("runs"),
            (F.pow(_array_sum(products) / variance, 2) / (n - 1)).alias("serial"),
            (size(classes) + 2).alias("freedom"),
        )

    def multiply_adjacent(values: Column) -> Column:
        return transform(
            values, lambda value, i: value * zeroifnull(get(values, i + 1))
        )

    midpoint = (alphabet_size + 1) / 2
    centred = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - midpoint
    )
    return let(let(centred, multiply_adjacent), build_stats)


def _p_value(stats: Column, length: Column) -> Column:
    """Evaluate the noncentral chi-squared CDF for ordinary text using Patnaik's approximation."""
    statistic = stats.symbols + stats.classes + stats.runs + stats.serial
    noncentrality = _TEXT_NONCENTRALITY_PER_CHAR * length
    scale = (stats.freedom + 2 * noncentrality) / (stats.freedom + noncentrality)
    return let(
        _normal_score(statistic / scale, (stats.freedom + noncentrality) / scale),
        _normal_cdf,
    )


def _normal_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared value to a z-score using the Wilson-Hilferty transform."""
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF (Börjesson and Sundberg), with relative tail error under 0.3%."""
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    return when(z < 0, tail).otherwise(1 - tail)


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all(text_or_empty(), lit(pattern), 0)


def _find_spans(
    kind: str, pattern: str, condition: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``condition``."""

    def build_span(match: Column, end: Column) -> Column:
        fields = struct(
            (end - F.length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("order"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )
        return when(condition(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text_or_empty(), pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            zip_with(matches, _prefix_sums(end_deltas), build_span), isnotnull
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(_extract_matches(pattern), locate_matches)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in log n passes. Appending one element at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda value, i: value + zeroifnull(get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(values))))
        return aggregate(exponents, values, add_shifted)

    return let(values, scan)
