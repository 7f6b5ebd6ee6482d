"""Incremental updates to the rating matrix and its user dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, to_date

from slaterank.operators.ctr import clicked_rows
from slaterank.operators.joins import salted_join, union_by_name
from slaterank.operators.ratings import distinct_users, index_users
from slaterank.sources import feeds, files
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import StoredTable
from slaterank.sources.tables import read_table, stream_table
from slaterank.streaming.batches import Batch, Pace, run_batches

_USER_BUCKETS = 4096


def stream_click_attribution(
    spark: SparkSession, folder: str, *, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Join each click to its display's events within one hour and append the pairs to ``ratings``.

    Either side may arrive first, with any delay: both are logged in ``arrivals``, and a pair is
    written by the batch that contains its later-arriving side.
    """
    output = output_folder(spark, output)
    impressions = stream_table(spark, folder, "ad_impressions", pace.files_per_batch)
    events = stream_table(spark, folder, "display_events", pace.files_per_batch)
    combined_stream = union_by_name(
        [
            clicked_rows(impressions)
            .select("display_id", "shown_at", "ad_id")
            .dropna(),
            events.select("display_id", "shown_at", "uuid").dropna(),
        ]
    ).withColumn("shown_day", to_date("shown_at"))
    arrivals = StoredTable(
        spark, files.join(output, "arrivals"), schema=combined_stream.schema
    )
    ratings = StoredTable(
        spark,
        files.join(output, "ratings"),
        schema="display_id bigint, ad_id bigint, uuid string, shown_day date",
    )

    def attribute_clicks(batch: Batch) -> None:
        incoming = batch.rows
        existing = arrivals.read_matching(batch.rows, on=["display_id"])
        if arrivals.exists():
            start_day, end_day = incoming.agg(
                F.min("shown_day") - 1, F.max("shown_day") + 1
            ).first()
            existing = existing.filter(col("shown_day").between(start_day, end_day))
        pairs = union_by_name(
            [
                _join_clicks_to_events(incoming, union_by_name([incoming, existing])),
                _join_clicks_to_events(existing, incoming),
            ]
        )
        # Commit ratings first, so a replayed batch never writes matches against its own logged rows.
        ratings.add(pairs, batch.tag)
        arrivals.add(incoming, batch.tag)

    run_batches("click_attribution", combined_stream, attribute_clicks, output, pace)
    return ratings.read()


def stream_user_dictionary(
    spark: SparkSession, folder: str, *, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Assign sequential indices in ``user_dictionary`` to new users from incoming raw events.

    The dictionary is seeded with the users in the typed events. Assigned indices never change.
    Its files are sorted by a hash ``bucket`` of the user id, so a batch skips buckets that contain
    none of its users. The next available index is stored in ``user_count``.
    """
    output = output_folder(spark, output)
    dictionary = StoredTable(spark, files.join(output, "user_dictionary"))
    counter = StoredTable(
        spark, files.join(output, "user_count"), schema="n_users bigint"
    )
    event_feed = feeds.stream_feed(spark, folder, feeds.EVENTS, pace.files_per_batch)

    def register_users(users: DataFrame, is_new: bool, tag: str) -> None:
        if counter.has(tag):
            return
        start_index = sum(row.n_users for row in counter.read().collect())
        indexed_users = index_users(materialize(distinct_users(users)), start_index)
        entries = indexed_users.withColumns(
            {"is_new": lit(is_new), "bucket": _user_bucket()}
        )
        dictionary.add(entries.sortWithinPartitions("bucket"), tag)
        counter.replace(
            dictionary.read_tag(tag).selectExpr(f"{start_index} + count(*) AS n_users"),
            tag,
        )

    def parse_users(raw_df: DataFrame) -> DataFrame:
        return distinct_users(event_feed.lines_of(raw_df).records("uuid"))

    def add_new_users(batch: Batch) -> None:
        (buckets,) = batch.rows.agg(collect_set(_user_bucket())).first()
        existing_users = dictionary.read().filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        register_users(
            batch.rows.join(existing_users, "uuid", "left_anti"), True, batch.tag
        )

    if not counter.exists():
        register_users(read_table(spark, folder, "display_events"), False, "start")
    run_batches(
        "user_dictionary",
        event_feed.stream,
        add_new_users,
        output,
        pace,
        prepare=parse_users,
    )
    return dictionary.read().drop("bucket")


def _user_bucket() -> Column:
    return pmod(F.hash("uuid"), lit(_USER_BUCKETS))


def _join_clicks_to_events(
    click_source: DataFrame, event_source: DataFrame
) -> DataFrame:
    """Join clicks in ``click_source`` to same-display events in ``event_source`` within one hour.

    The hour bucket is part of the join key, so a display id that recurs over weeks is not compared
    with its entire history.
    """
    hour_expr = "unix_date(shown_day) * 24 + hour(shown_at)"
    clicks = (
        click_source.filter("ad_id IS NOT NULL")
        .drop("uuid")
        .withColumn("hour", expr(hour_expr))
    )
    events = event_source.filter("uuid IS NOT NULL").selectExpr(
        "display_id",
        "uuid",
        "shown_at AS logged_at",
        f"explode(sequence({hour_expr} - 1, {hour_expr} + 1)) AS hour",
    )
    within_window = (
        "logged_at BETWEEN shown_at - INTERVAL 1 HOUR AND shown_at + INTERVAL 1 HOUR"
    )
    pairs = salted_join(clicks, events, ["display_id", "hour"]).filter(within_window)
    return pairs.select("display_id", "ad_id", "uuid", "shown_day")
