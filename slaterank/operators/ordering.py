"""Skew-resistant ranking and running aggregates that avoid sending a large group to one task."""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    md5,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from slaterank.parameters import SEED, check_at_least
from slaterank.session import get_shuffle_partitions
from slaterank.sources.scratch import materialize

# Limits the size of the slice boundary and offset tables, which are broadcast.
MAX_SLICES = 16384
_SAMPLES_PER_SLICE = 32

_POSITION_BITS_PER_SLICE = 16
_RUNNING_AGGREGATES = {
    "sum": (F.sum, add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies this limit before the shuffle as well as after it (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task sends at most ``k`` rows of a
    group, however large the group is.
    """
    check_at_least("k", k, 1)
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Rank all rows of each group from 1 in ``rank_no``; see ``with_preceding_totals``."""
    ranked = with_preceding_totals(df, keys, order_by, {"rank_no": lit(1)})
    return ranked.withColumn("rank_no", (col("rank_no") + 1).cast("int"))


def with_dense_index(
    df: DataFrame, key: str, index_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive indices from ``start`` to rows that have distinct keys.

    Keys are indexed in parallel across 4,096 hash buckets. Indices depend only on the set of keys.
    """
    bucket = substring(md5(col(key).cast("string")), 1, 3)
    indexed = with_preceding_totals(
        df, [], [col(key)], {index_col: lit(1)}, slices=bucket
    )
    return indexed.withColumn(index_col, col(index_col) + start)


def with_running_aggregate(
    df: DataFrame, keys: Sequence[str], position_col: str, agg_name: str, value_col: str
) -> DataFrame:
    """Add ``running``: the group's sum, min or max of ``value_col`` up to the current position.

    Keys must not be null. Positions must be integers with few ties per group. One window runs
    within slices of 65,536 positions and another over the per-slice results, so even the largest
    group is spread across tasks. ``df`` is read twice.
    """
    aggregate, combine = _RUNNING_AGGREGATES[agg_name]
    sliced = df.withColumn("_slice", shiftright(position_col, _POSITION_BITS_PER_SLICE))
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate(value_col).alias("_result"))
        .select(
            *keys,
            "_slice",
            aggregate("_result").over(preceding_slices).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    slice_agg = aggregate(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(position_col)
    )
    running = coalesce(
        combine(slice_agg, col("_carried")), slice_agg, "_carried"
    ).alias("running")
    return sliced.join(prefix_aggs, [*keys, "_slice"], "left").select(
        *df.columns, running
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    slices: Column | None = None,
) -> DataFrame:
    """Add each measure's total over the rows of the same group that sort strictly earlier.

    A plain window would send a whole group to one task. Instead, large groups are range-partitioned
    into slices; a window runs within each slice, and the totals of preceding slices are added as
    offsets. The rows are still shuffled only once.

    ``order_by`` is ascending. ``slices`` may define the slices directly, as an expression with at
    most ``MAX_SLICES`` values that sorts ahead of ``order_by``; it is required when there are no
    ``keys``. Otherwise the boundaries are sampled. Either way ``df`` is read more than once, so
    materialize it first if it is expensive to compute.
    """
    if slices is None:
        sliced = _slice_large_groups(df, keys, order_by)
    else:
        sliced = df.withColumns({"_slice": slices, "_spread": lit(0)})

    # This window has one row per slice, so it is small even without partition keys.
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            "_slice",
            *[F.sum(n).over(preceding_slices).alias(n) for n in measures],
        )
    )

    window = Window.partitionBy(*keys, "_slice", "_spread").orderBy(*order_by)
    ties = window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {
        name: coalesce(name, lit(0))
        + F.sum(measure).over(window)
        - F.sum(measure).over(ties)
        for name, measure in measures.items()
    }
    joined = sliced.join(broadcast(offsets), [*keys, "_slice"], "left")
    return joined.withColumns(totals).select(*df.columns, *measures)


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``_slice``, null in groups small enough for one task, and the salt column ``_spread``.

    Rows between two boundaries get an even slice and rows equal to one an odd slice. The rows of an
    odd slice are all tied and need not be co-located, so they are salted with ``_spread``. This
    distributes even a heavily duplicated sort key across tasks.
    """
    n_slices = min(get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    sort_key = struct(*[column.alias(f"part_{i}") for i, column in enumerate(order_by)])
    keyed = df.withColumn("_place", sort_key)
    boundaries = _sample_slice_boundaries(keyed.select(*keys, "_place"), keys, n_slices)

    # Binary search for the number of boundaries below the row, with one projection per step.
    sliced = keyed.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_below", lit(0)
    )
    for power in reversed(range(n_slices.bit_length())):
        probe = f"_below + {2**power}"
        step = expr(f"if(get(_cuts, {probe} - 1) < _place, {probe}, _below)")
        sliced = sliced.withColumn("_below", step)

    on_boundary = expr("get(_cuts, _below) <=> _place")
    slice_id = 2 * col("_below") + on_boundary.cast("int")
    return sliced.select(
        *df.columns,
        when(col("_cuts").isNotNull(), slice_id).alias("_slice"),
        when(on_boundary, spark_partition_id()).otherwise(0).alias("_spread"),
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], n_slices: int
) -> DataFrame:
    """Sample sorted slice boundaries for each group with more than one slice's share of all rows.

    The sample has a fixed expected size, so there are about ``n_slices`` boundaries at most.
    """
    fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / max(df.count(), 1))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    sample = df.sample(fraction=fraction, seed=SEED).withColumn("_nth", row_number)
    boundary_rows = sample.filter(col("_nth") % _SAMPLES_PER_SLICE == 0)
    boundaries = boundary_rows.groupBy(*keys).agg(
        sort_array(collect_set("_place")).alias("_cuts")
    )
    # Materialize so that every consumer and every retried task sees the same sample.
    return materialize(boundaries)
