"""Test that jobs over the full click log scale task count with input size, regardless of config."""

from datetime import timedelta

import pytest

from slaterank import session
from slaterank.operators import choice
from slaterank.plans import (
    click_models,
    click_models_sql,
    experiments,
    experiments_sql,
    quality,
    quality_sql,
)
from slaterank.sources.tables import read_table
from tests.builders import START_TIME, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, capture_shuffle_rows

N_TASKS = 9
N_ROWS = 24_000


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(quality.display_shapes, quality_sql.DISPLAY_SHAPES, id="shapes"),
        pytest.param(
            experiments.daily_backtest,
            experiments_sql.MAP_WITH_DAILY_RETRAINING,
            id="backtest",
        ),
        pytest.param(
            experiments.cross_validate_ctr, experiments_sql.MAP_BY_FOLD, id="folds"
        ),
        pytest.param(
            click_models.ad_choice_strengths,
            click_models_sql.CHOICE_STRENGTHS,
            id="strengths",
        ),
    ],
)
def test_task_count_scales_with_row_count(
    spark, small, configure, monkeypatch, job, statement
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    n_rows = read_table(spark, small, "ad_impressions").count()
    monkeypatch.setattr(session, "ROWS_PER_TASK", n_rows // N_TASKS + 1)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    result_df = job(spark, small)
    assert_matches_sql(result_df, small, statement)
    job_infos = map(
        tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert N_TASKS in {stage.numTasks for stage in stages if stage}
    assert (
        result_df.sparkSession is spark and session.get_shuffle_partitions(spark) == 2
    )


def test_choice_model_avoids_shuffling_skewed_ads_by_ad_id(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(choice, "_FREQUENT_ADS", 2)
    n = 2000
    choices_df = spark.range(n).selectExpr(
        "id display_id", "id winner", "array(-2, -1, id) ads"
    )
    with capture_shuffle_rows(spark) as shuffle_counts:
        actual = choice.fit_choice_strengths(choices_df, iterations=2).collect()
    assert max(shuffle_counts) < 3 * n

    loser_strength = winner_strength = 1
    for _ in range(2):
        total_strength = 2 * loser_strength + winner_strength
        loser_strength, winner_strength = 1 / (1 + n / total_strength), 2 / (
            1 + 1 / total_strength
        )
    expected = [
        (ad, n, 0, loser_strength) if ad < 0 else (ad, 1, 1, winner_strength)
        for ad in range(-2, n)
    ]
    assert_same_rows(actual, expected)


@pytest.fixture
def house_ad_log(configure, tmp_path):
    """Write three days of six-ad displays. Ad 0 appears in every display, twice in a few."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        (
            i // 6,
            i % 2999 if i % 6 else 0,
            int(i % 7 == 0),
            START_TIME + timedelta(days=i // 6 % 3),
        )
        for i in range(N_ROWS)
    ]
    return write_tables(tmp_path, ad_impressions=rows)


def test_display_shapes_uses_one_large_shuffle(spark, house_ad_log):
    with capture_shuffle_rows(spark) as shuffle_counts:
        shapes_df = quality.display_shapes(spark, house_ad_log)
    assert_matches_sql(shapes_df, house_ad_log, quality_sql.DISPLAY_SHAPES)
    assert sum(count > N_ROWS / 4 for count in shuffle_counts) == 1


def test_backtest_avoids_shuffling_skewed_ad_by_ad_id(spark, house_ad_log):
    result_df = experiments.daily_backtest(spark, house_ad_log)
    with capture_shuffle_rows(spark) as shuffle_counts:
        assert_matches_sql(
            result_df, house_ad_log, experiments_sql.MAP_WITH_DAILY_RETRAINING
        )
    # Only the per-display ranking shuffles all rows.
    assert sum(count > N_ROWS * 5 / 6 for count in shuffle_counts) == 1
