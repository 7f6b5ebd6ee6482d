"""Test that cross-validation limits shuffle size and is correct whichever scores are broadcast."""

import pytest

from slaterank.plans import experiments, experiments_sql
from tests.builders import write_tables
from tests.compare import assert_matches_sql, capture_shuffle_rows

N_ROWS = 24_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_frequent_ad_impressions_are_shuffled_once(spark, tmp_path):
    rows = [(i // 6, i % 97, int(i % 5 == 0)) for i in range(N_ROWS)]
    folder = write_tables(tmp_path, ad_impressions=rows)
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        result_df = experiments.cross_validate_ctr(spark, folder)
        assert_matches_sql(result_df, folder, experiments_sql.MAP_BY_FOLD)
    *other_counts, max_count = sorted(shuffle_row_counts)
    assert max_count == N_ROWS and max(other_counts) <= N_ROWS // 6


def test_skewed_display_is_truncated_before_shuffle(spark, tmp_path):
    rows = [(i // 6 if i % 3 else -1, i % 97, int(i % 5 == 0)) for i in range(N_ROWS)]
    folder = write_tables(tmp_path, ad_impressions=rows)
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        result_df = experiments.cross_validate_ctr(spark, folder)
        assert_matches_sql(result_df, folder, experiments_sql.MAP_BY_FOLD)
    assert max(shuffle_row_counts) < 0.7 * N_ROWS


@pytest.mark.parametrize("n_scores", [0, 50])
def test_handles_nulls_and_duplicates_with_low_broadcast_limit(
    spark, awkward, monkeypatch, n_scores
):
    monkeypatch.setattr(experiments, "_FREQUENT_FOLD_SCORES", n_scores)
    result_df = experiments.cross_validate_ctr(spark, awkward)
    assert_matches_sql(result_df, awkward, experiments_sql.MAP_BY_FOLD)
