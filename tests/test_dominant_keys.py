"""Test correctness and partition balance on skewed data, where a hot key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, spark_partition_id, zeroifnull

from slaterank.operators.joins import lookup, is_hot_key_candidate, salted_join
from slaterank.operators.ordering import (
    top_k,
    with_dense_index,
    with_rank,
    with_running_aggregate,
    with_preceding_totals,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan

N_ROWS = 60_000


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(N_ROWS, numPartitions=20).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key", "pmod(hash(id), 9000) AS time"
    )


def collect_sorted_by_id(df):
    return df.toArrow().sort_by("id").to_pydict()


def max_partition_fraction(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / N_ROWS


def test_lookup_against_aggregate_splits_skewed_partition(rows, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    joined_df = lookup(rows, rows.groupBy("key").count(), "key")
    assert max_partition_fraction(joined_df) < 0.1
    aggregated_df = joined_df.groupBy("key").agg(
        F.max(col("id") + col("time") + col("count"))
    )
    aggregated_df.collect()
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_salted_join_distributes_high_fanout_key(rows):
    left_df = rows.filter("id < 6000").selectExpr("id", "id % 1 AS key")
    right_df = rows.filter("id < 10").selectExpr("id AS other", "id % 1 AS key")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert joined_df.count() == joined_df.distinct().count() == N_ROWS
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_detects_hot_key(rows, key):
    rows = rows.withColumn("key", expr(key))
    is_hot = is_hot_key_candidate(rows, "key")
    assert (
        rows.filter(~is_hot).groupBy("key").count().agg(F.max("count")).first()[0] < 20
    )
    assert N_ROWS / 3 <= rows.filter(is_hot).count() < N_ROWS * 0.35
    assert rows.filter(is_hot.isNull()).isEmpty()


@pytest.mark.parametrize("function", ["sum", "min", "max"])
def test_running_aggregates_match_native_window(rows, function):
    rows = rows.selectExpr(
        "id", "key", "(id - 9000) * 100 AS at", "nullif(time, 7) AS value"
    )
    running_df = with_running_aggregate(rows, ["key"], "at", function, "value")
    expected_df = rows.selectExpr(
        "*", f"{function}(value) OVER (PARTITION BY key ORDER BY at) running"
    )
    assert collect_sorted_by_id(running_df) == collect_sorted_by_id(expected_df)
    assert max_partition_fraction(running_df) < 0.15


def test_lookup_does_not_match_null_join_keys(spark):
    left_df = make_df(spark, "a int, b int", [(1, 1), (1, None), (None, None), (0, 0)])
    lookup_rows = [(1, 1, "x"), (1, None, "y"), (None, None, "z")]
    lookup_df = make_df(spark, "a int, b int, found string", lookup_rows)
    expected = [(1, 1, "x"), (1, None, None), (None, None, None), (0, 0, None)]
    assert_same_rows(lookup(left_df, lookup_df, ["a", "b"]).collect(), expected)


def test_top_k_applies_partial_group_limit_before_shuffle(rows):
    plan = get_executed_plan(top_k(rows, ["key"], ["time"], 3))
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("time", ["time", "if(key = 0, 5, time)", "time % 3"])
def test_preceding_totals_match_native_window_with_many_ties(rows, time):
    rows = rows.withColumn("time", expr(time))
    totals_df = with_preceding_totals(
        rows, ["key"], [col("time")], {"before": col("id")}
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "before", zeroifnull(F.sum("id").over(preceding_window))
    )
    assert collect_sorted_by_id(totals_df) == collect_sorted_by_id(expected_df)
    assert max_partition_fraction(totals_df) < 0.15


def test_ranks_match_native_window(rows):
    order_by = [-(col("time") % 7).cast("double"), col("id")]
    ranked_df = with_rank(rows, ["key"], order_by)
    window = Window.partitionBy("key").orderBy(*order_by)
    assert collect_sorted_by_id(ranked_df) == collect_sorted_by_id(
        rows.withColumn("rank_no", row_number().over(window))
    )
    assert max_partition_fraction(ranked_df) < 0.15


def test_dense_index_is_contiguous_and_independent_of_partitioning(rows):
    keys_df = rows.select("id")
    indexed_df, reindexed_df = (
        with_dense_index(keys_df.repartition(n), "id", "index", 5) for n in (3, 11)
    )
    index_by_id = dict(indexed_df.collect())
    assert sorted(index_by_id.values()) == list(range(5, N_ROWS + 5))
    assert dict(reindexed_df.collect()) == index_by_id
    assert max_partition_fraction(indexed_df) < 0.1
