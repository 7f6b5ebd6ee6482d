"""Test that partitioning user-ad pairs by user block matches plain joins with fewer shuffles."""

import random
from collections import defaultdict

import pytest

from slaterank.operators import ratings
from slaterank.operators.factorization import AlsSettings
from slaterank.operators.splitting import Split
from slaterank.operators.user_blocks import UserBlocks
from slaterank.plans import factor_models, steps
from slaterank.plans.inputs import Tables
from tests.builders import write_tables
from tests.compare import (
    assert_same_rows,
    get_total_shuffle_bytes,
    capture_shuffle_rows,
)

SINGLE_ITERATION_SETTINGS = AlsSettings(iterations=1)


@pytest.fixture
def tables(spark, configure, tmp_path):
    """Build a skewed synthetic log: one bot has a third of the displays, and ad 0 is in every display."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, displays = random.Random(1), range(6000)
    users = [rng.randbytes(16).hex() for _ in range(1500)]
    events = [
        (display, rng.choice(users) if display % 3 else "robot") for display in displays
    ]
    impressions = [
        (display, ad, int(rng.random() < (0.04 if display % 3 else 0.001)))
        for display in displays
        for ad in [0, *rng.choices(range(200), k=23)]
    ]
    return Tables(
        spark, write_tables(tmp_path, ad_impressions=impressions, display_events=events)
    )


def test_unobserved_pairs_are_partitioned_by_user_and_skewed_user_is_salted(
    spark, tables
):
    logs = (tables.impressions(), tables.events())
    ratings_df = tables.ratings()

    def measure_shuffle(blocks):
        bytes_before = get_total_shuffle_bytes(spark)
        rows = ratings.get_unobserved_pairs(
            ratings.get_shown_pairs(*logs, blocks), ratings_df, blocks
        ).collect()
        return rows, get_total_shuffle_bytes(spark) - bytes_before

    blocks = UserBlocks.for_log(*logs)
    (actual, n_bytes), (expected, baseline_bytes) = measure_shuffle(
        blocks
    ), measure_shuffle(None)
    assert_same_rows([row[:2] for row in actual], expected)
    assert n_bytes < 0.9 * baseline_bytes
    blocks_by_user = defaultdict(set)
    for user, _, block_id in actual:
        blocks_by_user[user].add(block_id)
    assert len(blocks_by_user.pop("robot")) == blocks.n_blocks
    assert {len(block_ids) for block_ids in blocks_by_user.values()} == {1}


def test_training_predictions_shuffle_impressions_and_pairs_once_each(spark, tables):
    with capture_shuffle_rows(spark) as shuffle_counts:
        n_pairs = len(
            steps.als_predict(
                spark, tables.folder, als=SINGLE_ITERATION_SETTINGS
            ).toArrow()
        )
    assert sum(count >= n_pairs for count in shuffle_counts) == 2


def test_mean_rating_per_ad_shuffles_user_vectors_once_for_both_means(spark, tables):
    means_df = steps.mean_rating_per_ad(
        spark, tables.folder, als=SINGLE_ITERATION_SETTINGS
    )
    with capture_shuffle_rows(spark) as shuffle_counts:
        means_df.collect()
    n_users = ratings.distinct_users(tables.ratings(Split())).count()
    n_bot_replicas = tables.user_blocks().n_blocks - 1
    assert (
        sum(count in (n_users, n_users + n_bot_replicas) for count in shuffle_counts)
        == 1
    )


def test_holdout_predictions_shuffle_impressions_and_pairs_once_each(spark, tables):
    with capture_shuffle_rows(spark) as shuffle_counts:
        pairs = factor_models.als_predict_pairs(
            spark, tables.folder, als=SINGLE_ITERATION_SETTINGS
        ).toArrow()
    assert pairs.column_names == [
        "uuid",
        "ad_id",
        "user_factors",
        "ad_factors",
        "prediction",
    ]
    assert sum(count >= len(pairs) for count in shuffle_counts) == 2
