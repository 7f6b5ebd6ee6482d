"""Tests that user-ad pairs are exact for skewed displays and need few shuffles for regular ones."""

import random
from unittest.mock import Mock

from slaterank.operators import ratings
from slaterank.operators.factorization import AlsSettings
from slaterank.operators.splitting import Split
from slaterank.plans import factor_models, inputs, steps
from slaterank.sources.scratch import materialize
from slaterank.sources.stored import publish
from tests.builders import make_df, write_tables
from tests.compare import assert_same_rows, get_executed_plan


def test_duplicates_multiply_counts_in_skewed_and_regular_displays(spark):
    impression_rows = [(1, 10, 1)] * 3 + [
        (1, 11, 0),
        (2, 10, 1),
        (2, 10, 1),
        (3, 12, 1),
        (None, 13, 1),
    ]
    event_rows = [(1, "a")] * 20 + [
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (None, "c"),
    ]
    impressions = make_df(
        spark, "display_id bigint, ad_id bigint, clicked int", impression_rows
    )
    events = make_df(spark, "display_id bigint, uuid string", event_rows)
    counts = ratings.rating_counts(impressions, events).collect()
    assert_same_rows(counts, [("a", 10, 64), ("b", 10, 3)])
    pairs = ratings.get_shown_pairs(impressions, events).collect()
    assert_same_rows(pairs, [(user, ad) for user in "ab" for ad in (10, 11)])


def test_regular_displays_are_shuffled_once_per_join_side(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    displays = spark.range(50_000).withColumnRenamed("id", "display_id")
    impressions = materialize(displays.selectExpr("*", "display_id % 999 AS ad_id"))
    events = materialize(displays.selectExpr("*", "string(display_id % 777) AS uuid"))
    plan = get_executed_plan(ratings.get_shown_pairs(impressions, events))
    assert plan.count("Exchange hashpartitioning") == 3


def test_predictions_reuse_training_ratings(spark, awkward, monkeypatch):
    monkeypatch.setattr(ratings, "clicked_rows", Mock(wraps=ratings.clicked_rows))
    steps.als_predict(spark, awkward, als=AlsSettings(iterations=1))
    assert ratings.clicked_rows.call_count == 1


def test_training_ratings_join_only_training_events(spark, awkward, monkeypatch):
    monkeypatch.setattr(inputs, "rating_counts", Mock(wraps=ratings.rating_counts))
    tables = inputs.Tables(spark, awkward)
    split = Split()
    actual = tables.ratings(split).collect()
    impressions, events = inputs.rating_counts.call_args.args
    assert events.count() == split.train(tables.events()).count()
    assert_same_rows(
        actual, ratings.rating_counts(impressions, tables.events()).collect()
    )


def test_fold_in_excludes_known_user_events_before_join(
    spark, awkward, tmp_path, monkeypatch
):
    display_users = ratings.get_display_users(
        inputs.RawFeeds(spark, awkward).events()
    ).collect()
    schema = "kind string, entity string, n_ratings bigint, factors array<double>"
    known_user = display_users[0].uuid
    publish(
        make_df(spark, schema, [("user", known_user, 1, [1.0] * 5)]),
        str(tmp_path),
        "model",
    )
    monkeypatch.setattr(
        factor_models, "rating_counts", Mock(wraps=ratings.rating_counts)
    )
    factor_models.fold_in_new_users(spark, awkward, model=str(tmp_path / "model"))
    _, events = factor_models.rating_counts.call_args.args
    assert_same_rows(
        events.collect(), [event for event in display_users if event.uuid != known_user]
    )


def test_stored_ratings_are_smaller_than_raw_user_ids(spark, tmp_path):
    rng, displays = random.Random(1), range(20_000)
    events = [
        (display, rng.randbytes(16).hex()) for display in displays
    ]  # Synthetic user IDs
    clicks = [(display, display % 9, 1) for display in displays]
    data_dir = write_tables(tmp_path, ad_impressions=clicks, display_events=events)
    stored = inputs.Tables(spark, data_dir).ratings()
    assert_same_rows(
        stored.collect(), [(user, display % 9, 1) for display, user in events]
    )
    files = (
        spark.read.format("binaryFile")
        .load(stored.inputFiles())
        .select("length")
        .collect()
    )
    assert sum(file.length for file in files) < 0.75 * 32 * len(events)
