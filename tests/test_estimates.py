"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from slaterank.operators import sketches
from slaterank.plans import estimates, inputs_sql
from slaterank.sources.stored import StoredTable
from tests.compare import query

REACHED_CTE = """reached AS (
    SELECT advertiser_id, i.shown_at::DATE::VARCHAR AS day, uuid
    FROM impressions i JOIN promoted_content USING (ad_id) JOIN display_events USING (display_id)
    WHERE i.shown_at IS NOT NULL AND advertiser_id IS NOT NULL AND uuid IS NOT NULL)"""


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    rows = estimates.approx_input_profile(spark, folder).collect()
    assert len(rows) == 5
    for table, column, n_rows, estimate in rows:
        values = query(folder, f"SELECT {column} FROM {table}")
        assert (n_rows, estimate) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.03),
        )


def test_daily_total_and_date_range_reach_are_within_tolerance(spark, folder, tmp_path):
    select = "SELECT DISTINCT * FROM reached"
    daily_users = query(
        folder, inputs_sql.statement(inputs_sql.IMPRESSIONS, REACHED_CTE, select)
    )
    period_users = {
        (advertiser, period, user)
        for advertiser, day, user in daily_users
        for period in (day, "all")
    }
    rows = estimates.approx_advertiser_reach(
        spark, folder, output=str(tmp_path)
    ).collect()
    exact_reach = Counter(row[:2] for row in period_users)
    assert {row[:2]: row.approx_users for row in rows} == pytest.approx(
        exact_reach, rel=0.03
    )

    sketches_df = StoredTable(spark, str(tmp_path / "advertiser_reach")).read()
    range_reach_df = sketches.estimate_reach(
        sketches_df.filter("shown_day <= '2024-03-10'"), ["advertiser_id"]
    )
    range_users = {
        (advertiser, user)
        for advertiser, day, user in daily_users
        if day <= "2024-03-10"
    }
    assert dict(range_reach_df.collect()) == pytest.approx(
        Counter(advertiser for advertiser, _ in range_users), rel=0.03
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    select = "SELECT n_rows, n_clicks, ctr FROM rates"
    ad_stats = query(
        folder, inputs_sql.statement(inputs_sql.IMPRESSIONS, inputs_sql.RATES, select)
    )
    values = dict(zip(["rows", "clicks", "ctr"], map(sorted, zip(*ad_stats))))
    rows = estimates.approx_ad_quantiles(spark, folder).collect()
    assert len(rows) == (18 if ad_stats else 0)
    for measure, pct, n_ads, value in rows:
        min_rank = bisect_left(values[measure], value) + 1
        max_rank = bisect_right(values[measure], value)
        rank_tolerance = n_ads / 1000 + 1
        assert n_ads == len(ad_stats) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance <= n_ads * pct / 100 <= max_rank + rank_tolerance
        )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    rows = estimates.approx_heavy_keys(spark, folder).collect()
    for key_name, source in [
        ("ad", "ad_id::VARCHAR FROM ad_impressions"),
        ("user", "uuid FROM display_events"),
        ("page", "document_id::VARCHAR FROM page_views"),
    ]:
        exact_counts = Counter(value for (value,) in query(folder, f"SELECT {source}"))
        del exact_counts[None]
        heavy_hitters = {
            row.key_value: row.approx_rows for row in rows if row.key_name == key_name
        }
        assert set(heavy_hitters) >= {
            value
            for value, n in exact_counts.items()
            if n >= 0.005 * exact_counts.total()
        }
        for value, estimate in heavy_hitters.items():
            assert exact_counts[value] >= 0.004 * exact_counts.total()
            assert abs(estimate - exact_counts[value]) <= 0.001 * exact_counts.total()


def test_sketches_are_accurate_on_high_cardinality_input(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 ELSE id END AS value"
    df = spark.range(600_000, numPartitions=6).selectExpr(value_expr)
    heavy_hitters = dict(sketches.find_heavy_hitters(df, "value", 0.005).collect())
    assert heavy_hitters == pytest.approx({"-1": 200_000, "-2": 3_000}, abs=300)
    estimate = sketches.estimate_distinct(df, ["value"]).first().approx_distinct
    assert estimate == pytest.approx(397_002, rel=0.03)
