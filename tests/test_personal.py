"""Tests that user affinities match with and without skew handling, and shuffle few rows.

All IDs and users are synthetic test data.
"""

import math

import pytest

from slaterank.operators import joins
from slaterank.operators.personal import compute_affinities
from slaterank.operators.profiles import ATTRIBUTES
from slaterank.plans import rankings, rankings_sql
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows, capture_shuffle_rows

N_ROWS = 12_000
PROFILE_SCHEMA = ", ".join(f"{name} bigint" for name in ("ad_id", *ATTRIBUTES))


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=[0, math.inf], ids=["all busy", "none busy"])
def either_kind_of_user(request, monkeypatch):
    monkeypatch.setattr(joins, "_CROWDED", request.param)


def make_affinity_inputs(spark, user_expr):
    impressions = spark.range(N_ROWS).selectExpr(
        "id AS display_id",
        "id % 997 AS ad_id",
        f"string({user_expr}) AS uuid",
        "1 AS clicked",
    )
    attribute_exprs = [f"id % {50 + i} AS {name}" for i, name in enumerate(ATTRIBUTES)]
    profiles = spark.range(997).selectExpr("id AS ad_id", *attribute_exprs)
    return impressions, impressions.filter("display_id % 7 = 0"), profiles


def test_ads_are_not_shuffled_once_per_attribute(spark):
    with capture_shuffle_rows(spark) as shuffle_rows:
        assert (
            len(compute_affinities(*make_affinity_inputs(spark, "id % 600")).collect())
            == N_ROWS
        )
    assert max(shuffle_rows) < 1.2 * N_ROWS and sum(shuffle_rows) < 3 * N_ROWS


def test_skewed_user_rows_are_spread_across_partitions(spark):
    result = compute_affinities(
        *make_affinity_inputs(spark, "if(id % 3 = 0, 0, id % 600)")
    )
    partition_sizes = result.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < 0.15 * N_ROWS


def test_affinities_handle_nulls_and_duplicates(spark, either_kind_of_user):
    catalogue = [
        (1, 7, 7, 7, None, None),
        (2, 7, 8, 7, None, 9),
        *[(3, 8, 7, None, None, 9)] * 2,
    ]
    clicks = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 3, 2),
        ("a", 4, 1),
        ("a", None, 1),
    ]
    clicks += [("", 2, 1), (None, 1, 1)]
    expected = {
        (10, 1, "a"): 5,
        (10, 2, "a"): 6,
        (10, 3, "a"): 4,
        (10, 4, "a"): 0,
        (10, None, "a"): 0,
        (None, 1, "a"): 5,
        (11, 1, "A"): 0,
        (12, 1, ""): 2,
        (13, 1, None): 0,
    }
    result = compute_affinities(
        make_df(spark, "display_id bigint, ad_id bigint, uuid string", expected),
        make_df(spark, "uuid string, ad_id bigint, clicked int", clicks),
        make_df(spark, PROFILE_SCHEMA, catalogue),
    )
    assert_same_rows(
        result.collect(), [(*row[:2], affinity) for row, affinity in expected.items()]
    )


def test_affinity_ranking_matches_sql_on_edge_cases(
    spark, awkward, either_kind_of_user
):
    result = rankings.user_affinity_ranking(spark, awkward)
    assert_matches_sql(result, awkward, rankings_sql.AFFINITY_RANKING)
