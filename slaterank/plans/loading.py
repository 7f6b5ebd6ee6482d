"""Jobs that ingest raw deliveries into stored tables. Every job is safe to interrupt and rerun."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from slaterank.functions.rates import smoothed_ctr, sum_counts
from slaterank.operators.ctr import ad_counts
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.profiles import get_display_context, upsert_catalogue
from slaterank.operators.summaries import combine_summary_columns
from slaterank.parameters import REG
from slaterank.plans.inputs import CLICK_COLUMNS, DISPLAY_USER_COLUMNS, RawFeeds, Tables
from slaterank.session import run_concurrently
from slaterank.sources import feeds, files
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import StoredTable, publish
from slaterank.sources.tables import NARROW_TABLES


def load_click_log(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the raw click file into the typed table ``click_log``, and return its rows.

    All records are kept, with invalid integers cast to null. Malformed lines go to ``quarantine``.
    """
    return _load_feed_columns(
        RawFeeds(spark, folder), feeds.CLICKS, CLICK_COLUMNS, output
    )


def load_display_events(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the display-to-user mapping into the typed table ``display_users``, and return its rows.

    User ids are kept exactly as written. Malformed lines go to ``quarantine``.
    """
    return _load_feed_columns(
        RawFeeds(spark, folder), feeds.EVENTS, DISPLAY_USER_COLUMNS, output
    )


def load_ad_profiles(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load each ad's five attributes from the two raw catalogue files into ``ad_profiles``.

    Each file is deduplicated by key, keeping the first record.
    """
    return publish(
        RawFeeds(spark, folder).profiles(), output_folder(spark, output), "ad_profiles"
    )


def load_delivery(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load all five raw files into typed tables, and return stored and quarantined row counts.

    The output folder can then be the input folder of any batch job that reads typed tables. If the
    click file has no timestamps, each impression uses its display's earliest event timestamp.
    """
    raw_feeds, output = RawFeeds(spark, folder), output_folder(spark, output)

    def load_feed(feed: feeds.Feed) -> DataFrame:
        lines = raw_feeds.feed(feed)
        df = (
            raw_feeds.catalogue(feed)
            if feed in (feeds.ADS, feeds.DOCUMENTS)
            else lines.typed()
        )
        if feed == feeds.CLICKS:
            df = _with_display_timestamps(df, raw_feeds.feed(feeds.EVENTS))
        stored, quarantined = _write_with_quarantine(
            df, feed.typed_table, lines, feed, output
        )
        counts = combine_summary_columns(
            stored.agg(count("*").alias("n_stored")),
            quarantined.agg(count("*").alias("n_quarantined")),
        )
        return counts.select(lit(feed.typed_table).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(spark, *[partial(load_feed, feed) for feed in feeds.FEEDS])
    )


def merge_ad_catalogue(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the raw ad export into the stored ``promoted_content``, and return it with outcomes.

    The stored catalogue is initialised from the typed one. Each ad's ``outcome`` is ``inserted``,
    ``updated``, ``unchanged``, or ``kept`` if the export omits it. Repeating the most recently
    merged export is a no-op that returns the previous result, including its outcomes.
    """
    catalogue = StoredTable(
        spark, files.join(output_folder(spark, output), "promoted_content")
    )
    if not catalogue.exists():
        catalogue.replace(Tables(spark, folder).ads())
    export = materialize(RawFeeds(spark, folder).catalogue(feeds.ADS))
    fingerprint = feeds.fingerprint(export)
    if not catalogue.last_tag().startswith(fingerprint):
        # Use a unique tag, because an export can legitimately be redelivered after a different one.
        merged = upsert_catalogue(catalogue.read(), export, "ad_id")
        catalogue.replace(merged, tag=f"{fingerprint}.{uuid.uuid4().hex}")
    return catalogue.read()


def merge_ad_stats(
    spark: SparkSession,
    folder: str,
    *,
    reg: float = REG,
    delivery_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Idempotently merge the raw click delivery into ``ad_stats``, and return the totals.

    The typed log is read only to initialise the table. A delivery is identified by ``delivery_id``,
    falling back to its content fingerprint. ``n_new_rows`` counts an ad's rows in this delivery.
    """
    stats = StoredTable(
        spark, files.join(output_folder(spark, output), "ad_stats"), key=["ad_id"]
    )
    ctr = smoothed_ctr(reg).alias("ctr")
    if not stats.exists():
        historical_counts = ad_counts(Tables(spark, folder).impressions())
        stats.replace(
            historical_counts.select(
                "*", lit(0).cast("bigint").alias("n_new_rows"), ctr
            )
        )

    raw_feeds = RawFeeds(spark, folder)
    tag = delivery_id or raw_feeds.feed(feeds.CLICKS).fingerprint()
    if not stats.has(tag):
        incoming = materialize(ad_counts(raw_feeds.impressions()))
        existing = stats.read_matching(incoming).drop("n_new_rows")
        totals = union_by_name(
            [incoming.withColumn("n_new_rows", col("n_rows")), existing]
        ).groupBy("ad_id")
        stats.add(
            totals.agg(*sum_counts("n_rows", "n_clicks", "n_new_rows")).select(
                "*", ctr
            ),
            tag,
        )

    delivery_counts = stats.read_tag(tag).select("ad_id", "n_new_rows")
    totals = stats.read().select("ad_id", "n_rows", "n_clicks", ctr)
    return totals.join(delivery_counts, "ad_id", "left").fillna({"n_new_rows": 0})


def _load_feed_columns(
    raw_feeds: RawFeeds, feed: feeds.Feed, columns: Sequence[str], output: str | None
) -> DataFrame:
    lines = raw_feeds.feed(feed)
    output = output_folder(raw_feeds.spark, output)
    stored, _ = _write_with_quarantine(
        lines.typed(*columns), NARROW_TABLES[feed.typed_table], lines, feed, output
    )
    return stored


def _with_display_timestamps(
    impressions: DataFrame, events: feeds.CsvLines
) -> DataFrame:
    if "shown_at" in impressions.columns or "shown_at" not in events.columns:
        return impressions
    timestamps = get_display_context(events.typed("display_id", "shown_at"), "shown_at")
    return lookup(impressions, timestamps, "display_id")


def _write_with_quarantine(
    df: DataFrame, name: str, lines: feeds.CsvLines, feed: feeds.Feed, output: str
) -> list[DataFrame]:
    """Publish a feed's rows, quarantine its malformed lines, and return both stored tables."""
    return run_concurrently(
        df.sparkSession,
        partial(publish, df, output, name),
        partial(
            publish,
            lines.malformed(),
            files.join(output, "quarantine"),
            feed.line_table,
        ),
    )
