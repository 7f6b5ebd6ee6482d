"""Tests for idempotency and crash recovery of the jobs that write tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from slaterank.plans import (
    click_rates,
    estimates,
    evaluation,
    experiments,
    loading,
    loading_sql,
    quality,
    rankings,
    rankings_sql,
    similarity,
    splits,
)
from slaterank.sources import feeds
from slaterank.sources.stored import StoredTable
from tests.builders import SKEWED_DISPLAY_ID, number_lines, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.crashes import Crash, crash_after_each_write


def make_click_lines(*lines):
    return number_lines(feeds.CLICKS.header, *lines)


def test_click_log_load_and_quarantine_are_idempotent(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = make_click_lines("1,2,1", " 1,2 ", "1,2,1", "1,2,3,4", "")
    data_dir = write_tables(tmp_path / "in", click_lines=lines)
    output = str(tmp_path / "out")
    for _ in range(2):
        assert (
            loading.load_click_log(spark, data_dir, output=output).collect()
            == [(1, 2, 1)] * 2
        )
        quarantine = StoredTable(spark, f"{output}/quarantine/click_lines").read()
        assert_same_rows(quarantine.collect(), [(7, " 1,2 "), (13, "1,2,3,4")])


def test_loaded_tables_are_readable_by_downstream_jobs(spark, awkward, tmp_path):
    load_summary = loading.load_delivery(spark, awkward, output=str(tmp_path)).collect()
    profile = quality.column_profile(spark, str(tmp_path)).collect()
    assert {(row.table_name, row.n_rows) for row in profile} == {
        row[:2] for row in load_summary
    }


@pytest.fixture
def csv_delivery(tmp_path):
    """Write three days of synthetic feeds: a user always clicks ad 8, not 7, and views its document once."""
    timestamps = [f"2024-03-1{display} 10:00:00.000" for display in range(3)]
    records = [
        [f"{display},{ad},{int(ad == 8)}" for display in range(3) for ad in (7, 8)],
        [
            f"{display},ann,1,{ts},mobile,XA"
            for display, ts in [*enumerate(timestamps), (0, timestamps[2])]
        ],
        ["ann,80,2024-03-10 12:00:00.000,mobile,"],
        ["7,70,1,1", "8,80,2,2"],
        ["70,1,1", "80,2,2"],
    ]
    for feed, lines in zip(feeds.FEEDS, records):
        (tmp_path / feed.file_name).write_text("\n".join([feed.header, *lines]))
    return str(tmp_path)


def test_time_based_jobs_run_on_loaded_tables(spark, csv_delivery):
    tables_dir = f"{csv_delivery}/tables"
    for load in (
        loading.load_delivery,
        loading.load_display_events,
        loading.load_click_log,
    ):
        load(spark, csv_delivery, output=tables_dir)

    def assert_job_output(job, columns, expected, **options):
        assert_same_rows(
            job(spark, tables_dir, **options).select(*columns.split()).collect(),
            expected,
        )

    prior_counts = [
        (display, ad, display, display * (ad == 8))
        for display in range(3)
        for ad in (7, 8)
    ]
    assert_job_output(
        click_rates.point_in_time_ctr,
        "display_id ad_id prior_rows prior_clicks",
        prior_counts,
    )
    assert_job_output(
        click_rates.prior_view_ctr,
        "familiarity n_rows n_clicks",
        [("document", 2, 2), ("none", 4, 1)],
    )
    assert_job_output(click_rates.ad_fatigue, "n_rows n_clicks", [(2, 1)] * 3)
    days = [date(2024, 3, day) for day in (10, 11, 12)]
    assert_job_output(
        experiments.daily_backtest, "shown_day map_at_12", zip(days, [0.5, 1.0, 1.0])
    )
    reach = estimates.approx_advertiser_reach(spark, tables_dir).collect()
    assert len(reach) == 2 * (len(days) + 1) and {row[-1] for row in reach} == {1}
    sweep_results = experiments.recency_sweep(spark, tables_dir, last_days=1).collect()
    assert {(row.n_displays, row.map_at_12) for row in sweep_results} == {(1, 1.0)}
    contexts = click_rates.context_ctr(spark, tables_dir).select("platform", "country")
    assert ("mobile", "XA") in contexts.collect()


def test_missing_stored_column_raises(spark, csv_delivery):
    tables_dir = f"{csv_delivery}/tables"
    loading.load_click_log(spark, csv_delivery, output=tables_dir)
    assert click_rates.ad_ctr_scores(spark, tables_dir).collect() == [
        (8, 3, 3, 3 / 13, 1.0)
    ]
    with pytest.raises(AnalysisException, match="shown_at"):
        click_rates.point_in_time_ctr(spark, tables_dir)


def test_catalogue_merge_is_idempotent_for_consecutive_runs(
    spark, awkward, csv_delivery
):
    first, second, _, third = (
        loading.merge_ad_catalogue(
            spark, data_dir, output=f"{csv_delivery}/out"
        ).collect()
        for data_dir in (awkward, awkward, csv_delivery, awkward)
    )
    assert_same_rows(second, first)
    assert {row.outcome for row in second} >= {"inserted", "updated"}
    assert_same_rows([row[:4] for row in third], [row[:4] for row in first])


@pytest.mark.parametrize(
    "new_winner, served", [(7, {7: 1 / 11}), (8, {7: 1 / 13, 8: 2 / 12})]
)
def test_refreshed_scores_are_served_only_if_they_rank_better(
    spark, tmp_path, new_winner, served
):
    lines = [
        f"{d},{ad},{int(ad == new_winner)}"
        for d in (1, 2, SKEWED_DISPLAY_ID)
        for ad in (7, 8)
    ]
    data_dir = write_tables(
        tmp_path, ad_impressions=[(0, 7, 1)], click_lines=make_click_lines(*lines)
    )
    first, second = (
        evaluation.refresh_scores(spark, data_dir, output=data_dir).collect()
        for _ in "12"
    )
    assert_same_rows(second, first)
    assert (
        dict(StoredTable(spark, f"{data_dir}/serving_scores").read().collect())
        == served
    )


def test_batch_is_merged_exactly_once_across_crashes_and_retries(
    spark, awkward, tmp_path, monkeypatch
):
    crash_after_each_write(monkeypatch)
    for _ in ("history", "delivery"):
        with pytest.raises(Crash):
            loading.merge_ad_stats(spark, awkward, output=str(tmp_path))
    merged = loading.merge_ad_stats(spark, awkward, output=str(tmp_path))
    assert_matches_sql(merged, awkward, loading_sql.MERGED_AD_STATS)


def test_incremental_batches_accumulate_without_rereading_history(spark, tmp_path):
    history = [(1, 7, 1)]
    first_dir = write_tables(
        tmp_path / "first",
        ad_impressions=history,
        click_lines=make_click_lines("2,7,0"),
    )
    second_dir = tmp_path / "second"
    second_dir.mkdir()
    (second_dir / feeds.CLICKS.file_name).write_text(
        f"{feeds.CLICKS.header}\n3,7,1\n4,7,1\n3,8,0\n"
    )
    for data_dir in (first_dir, str(second_dir), first_dir):
        merged = loading.merge_ad_stats(spark, data_dir, output=str(tmp_path / "out"))
    assert_same_rows(merged.collect(), [(7, 4, 3, 3 / 14, 1), (8, 1, 0, 0.0, 0)])


def test_split_partitions_are_independently_readable(spark, awkward, tmp_path):
    split_df = splits.split_by_display(spark, awkward, output=str(tmp_path))
    for name in ("train", "validation"):
        (path,) = tmp_path.glob(f"split_impressions/*/split_name={name}")
        expected = split_df.filter(split_df.split_name == name).drop("split_name")
        assert_same_rows(spark.read.parquet(str(path)).collect(), expected.collect())


def test_publishing_overwrites_previous_scores(spark, small, awkward, tmp_path):
    for data_dir in (small, awkward):
        latest = click_rates.ad_ctr_scores(spark, data_dir, output=str(tmp_path))
    stored = StoredTable(spark, str(tmp_path / "ad_ctr_scores")).read()
    assert_same_rows(stored.collect(), latest.collect())


def test_rankings_are_written_as_csv_with_header(spark, awkward, tmp_path):
    rankings.rank_new_displays(spark, awkward, output=str(tmp_path))
    lines_per_file = [
        Path(part).read_text().splitlines()
        for part in tmp_path.glob("rankings/*/*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"display_id,ad_ids"}
    expected = [
        f"{display},{ads}" for display, ads in query(awkward, rankings_sql.NEW_RANKINGS)
    ]
    assert sorted(line for lines in lines_per_file for line in lines[1:]) == sorted(
        expected
    )


def test_new_displays_can_be_ranked_by_any_published_scores(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        ad_impressions=[(1, 7, 1), (2, 7, 1), (3, 8, 1)],
        promoted_content=[(7, 70), (9, 70)],
        click_lines=make_click_lines("5,9,", "5,8,", "5,7,"),
    )
    output = str(tmp_path / "out")
    expected_orders = {
        click_rates.ad_ctr_scores: "7 8 9",
        similarity.neighbour_scores: "7 9 8",
    }
    for job, order in expected_orders.items():
        job(spark, data_dir, output=output)
        ranked = rankings.rank_new_displays(
            spark, data_dir, scores=f"{output}/{job.__name__}"
        )
        assert ranked.collect() == [(5, order)]
