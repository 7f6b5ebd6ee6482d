"""Approximate aggregations that use fixed-size sketches to avoid shuffling the whole log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from slaterank.functions.rates import sum_counts
from slaterank.operators.joins import lookup
from slaterank.operators.ratings import get_display_users
from slaterank.operators.summaries import aggregate_cases

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 256
_QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct values into a mergeable HyperLogLog sketch.

    Values are hashed first, as the sketch would ignore both null and the empty string.
    """
    return hll_sketch_agg(xxhash64(column), _HLL_BITS)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``approx_distinct`` (including null) and the exact ``n_rows`` per ``column_name``."""
    partial_sketches = _group_for_partial_merge(df).agg(
        count("*").alias("n_rows"),
        *[distinct_sketch(name).alias(name) for name in columns],
    )
    aggregates = {
        name: [
            *sum_counts("n_rows"),
            _estimate_sketch_union(name).alias("approx_distinct"),
        ]
        for name in columns
    }
    return aggregate_cases(partial_sketches, "column_name", aggregates)


def build_reach_sketches(
    impressions: DataFrame, events: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Build a ``users`` sketch for each group of impressions from the events of its displays.

    Users are sketched per display first, so a display with many events still joins as one row.
    """
    display_sketches = (
        get_display_users(events)
        .groupBy("display_id")
        .agg(distinct_sketch("uuid").alias("users"))
    )
    display_groups = impressions.select("display_id", *group_columns).distinct()
    joined = lookup(display_groups, display_sketches, "display_id", "inner")
    return joined.groupBy(*group_columns).agg(hll_union_agg("users").alias("users"))


def estimate_reach(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Roll up ``build_reach_sketches`` output to ``approx_users`` per group, such as a period."""
    return sketches.groupBy(*group_columns).agg(
        _estimate_sketch_union("users").alias("approx_users")
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return ``key_value`` and ``approx_rows`` for values in at least ``share`` of non-null rows.

    The count error is below a tenth of that threshold. Every value that meets the threshold is
    returned, and none below 80% of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share}")
    top_k = math.ceil(1.25 / share)
    max_items_tracked = math.ceil(40 / share)
    partial_sketches = _group_for_partial_merge(df.filter(col(column).isNotNull())).agg(
        count("*").alias("n_rows"),
        expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
    )
    # Group by a constant to handle empty input, because combining zero sketches raises an error.
    merged = partial_sketches.groupBy(lit(column)).agg(
        *sum_counts("n_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    candidates = merged.selectExpr(
        "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    heavy_hitters = candidates.filter(col("count") >= 0.9 * share * col("n_rows"))
    return heavy_hitters.selectExpr("string(item) AS key_value", "count AS approx_rows")


def estimate_quantiles(measures: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the row count ``n`` and ``approx_value`` for each column (``measure``) and ``pct``.

    Each estimate is an actual input value, with a relative rank error of at most 1 in 10,000.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = measures.agg(
        count("*").alias("n"),
        *[
            percentile_approx(
                col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias(name)
            for name in measures.columns
        ],
    )
    quantiles = summary.unpivot("n", measures.columns, "measure", "quantiles")
    by_percentile = map_from_arrays(lit(list(percentiles)), col("quantiles"))
    return quantiles.select(
        "measure", "n", explode(by_percentile).alias("pct", "approx_value")
    )


def _estimate_sketch_union(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group input partitions into buckets so no single task merges every partition's sketch."""
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
