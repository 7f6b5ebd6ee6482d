"""Tests for column pruning, predicate pushdown and single-pass CSV parsing."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from slaterank.operators.splitting import Split
from slaterank.plans import (
    click_rates,
    diagnostics,
    evaluation,
    rating_matrix,
    similarity,
    splits,
)
from slaterank.plans.inputs import RawFeeds
from tests.compare import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def find_impression_scans(df):
    lines = get_executed_plan(df).splitlines()
    return [line for line in lines if "FileScan" in line and "ad_impressions" in line]


@pytest.mark.parametrize(
    "job",
    [
        click_rates.attribute_ctr,
        click_rates.context_ctr,
        click_rates.top_ads_per_publisher,
        diagnostics.score_calibration,
        splits.cold_ads,
    ],
)
def test_impressions_are_scanned_once_with_timestamps_pruned(spark, small, job):
    (scan,) = find_impression_scans(job(spark, small))
    assert "ReadSchema: struct<display_id:bigint,ad_id:bigint,clicked:int>" in scan


@pytest.mark.parametrize(
    "job", [rating_matrix.click_ratings, similarity.neighbour_match_counts]
)
def test_click_filter_is_pushed_down_to_scan(spark, small, job):
    scans = find_impression_scans(job(spark, small))
    assert scans and all("EqualTo(clicked,1)" in scan for scan in scans)


def test_filters_do_not_duplicate_split_or_cast_expressions(spark, small):
    plan = get_executed_plan(RawFeeds(spark, small).impressions())
    assert (plan.count("split("), plan.count("try_cast(")) == (1, 3)


def test_evaluation_materializes_counts_instead_of_training_rows(
    spark, small, monkeypatch
):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    evaluation.evaluate_ctr(spark, small, quiet=True).collect()
    impressions = RawFeeds(spark, small).impressions()
    n_ads = impressions.select("ad_id").distinct().count()
    assert 0 < sum(row_counts) <= n_ads + Split().validation(impressions).count()
