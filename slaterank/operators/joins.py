"""Skew-tolerant join and union helpers."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from slaterank.sources.scratch import materialize

ROWS_PER_SALT = 256
_BLOOM_FILTER_WORDS = 2**19  # 64-bit words; bounds the broadcast size
_KEY_BUCKETS = 16384  # bounds the number of counts collected to the driver
_CROWDED = 4  # skew threshold, as a multiple of the average bucket's row count


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` on ``keys``; null keys never match.

    Spark broadcasts the table only if its size allows, and otherwise shuffles both sides. In that
    case adaptive query execution (AQE) splits a skewed partition over many tasks, but only if the
    join has its own shuffles: it skips this when a side is already partitioned by the join key,
    as any aggregate by that key is, or when the next step reuses the join's partitioning.
    Null-safe equality on one key partitions by a derived expression, which rules out both.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    comparisons = [
        f"{key} {'<=>' if key == keys[-1] else '='} {aliases[key]}" for key in keys
    ]
    join_condition = expr(" AND ".join(comparisons))
    return rows.join(
        non_null_table.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may have many rows on both sides. ``left`` is read twice.

    AQE detects skew by input size and would miss a key with a small input but a large output. So
    the left rows of a hot key are salted to spread them across tasks, and its right rows are
    replicated for each salt value.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_lanes")
    )
    salt_counts = materialize(salt_counts.filter("_lanes > 1"))
    n_salts = coalesce("_lanes", lit(1))
    row_salt = pmod(xxhash64(*left.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_left = (
        lookup(left, salt_counts, keys).withColumn("_lane", row_salt).drop("_lanes")
    )
    replicated_right = (
        lookup(right, salt_counts, keys).withColumn("_lane", all_salts).drop("_lanes")
    )
    return lookup(salted_left, replicated_right, [*keys, "_lane"], "inner").drop(
        "_lane"
    )


def build_bloom_splitter(
    keys: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into possible matches for ``keys`` and definite non-matches.

    The rows are never shuffled, even when ``keys`` is too large to broadcast: only a Bloom filter
    is broadcast. More keys raise the false positive rate, but rows with equal keys always end up
    on the same side. The rows need the columns of ``keys``, with the same types.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(bloom_filter))
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )

    def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
            bloom_filter, might_contain, "left_anti"
        )

    return split_rows


def is_hot_key_candidate(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching values of ``key`` that may have too many ``rows`` for one task.

    The rows are counted in hash buckets, so only those counts are shuffled. The predicate is true
    for all keys in a skewed bucket, and is never null.
    """
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = _CROWDED * sum(bucket_sizes.values()) / max(len(bucket_sizes), 1)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
