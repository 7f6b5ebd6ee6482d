"""Data quality jobs that profile the inputs and check the scorers' assumptions about them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from slaterank.functions.rates import is_click, sum_counts
from slaterank.operators.ctr import clicked_rows
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.personal import match_clicks_to_landings
from slaterank.operators.profiling import (
    profile_csv_lines,
    count_distinct_with_null,
    drift,
    profile_columns,
)
from slaterank.operators.summaries import union_with_labels, unpivot_counts
from slaterank.plans.console import Console
from slaterank.plans.inputs import RawFeeds, Tables, in_small_tasks
from slaterank.session import run_concurrently
from slaterank.sources import feeds
from slaterank.sources.scratch import materialize
from slaterank.sources.tables import SCHEMAS

# For each log, its feed and the columns whose distribution the scorers depend on.
MONITORED_COLUMNS = {
    "clicks": (feeds.CLICKS, ("ad_id", "clicked")),
    "events": (feeds.EVENTS, ("uuid", "document_id", "platform", "country")),
    "views": (feeds.VIEWS, ("uuid", "document_id", "platform", "referrer")),
}


def profile_inputs(
    spark: SparkSession, folder: str, *, quiet: bool = False
) -> DataFrame:
    """Count the views, users, displays and ads in the raw files.

    Fields are compared as strings, so ``07`` and ``7`` differ. Empty counts as a distinct value.
    """
    console = Console(quiet)
    raw_feeds = RawFeeds(spark, folder)
    views, clicks, events = (
        raw_feeds.feed(feed).records()
        for feed in (feeds.VIEWS, feeds.CLICKS, feeds.EVENTS)
    )
    console.preview("Page views", views)
    console.preview("Clicks", clicks)

    def count_distinct_values(*columns: str) -> list[Column]:
        return [
            count_distinct_with_null(name).alias(f"distinct_{name}") for name in columns
        ]

    summaries = {
        "views": views.agg(count("*").alias("rows"), *count_distinct_values("uuid")),
        "clicks": clicks.agg(*count_distinct_values("display_id", "ad_id")),
        "events": events.agg(*count_distinct_values("display_id")),
    }
    metrics = {
        name: unpivot_counts(summary, "metric") for name, summary in summaries.items()
    }
    return console.report("Inputs", union_with_labels("input_name", metrics))


def csv_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines of the five raw files: skipped, too few or too many fields, or well-formed.

    ``n_bad_integers`` counts the records in which a non-empty integer field casts to null.
    """
    raw_feeds = RawFeeds(spark, folder)
    line_profiles = {
        feed.line_table: profile_csv_lines(raw_feeds.feed(feed)) for feed in feeds.FEEDS
    }
    return union_with_labels("table_name", line_profiles)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, nulls and exact distinct values (including null) per typed table column."""
    tables = Tables(spark, folder)
    return union_with_labels(
        "table_name", {name: profile_columns(tables.table(name)) for name in SCHEMAS}
    )


def delivery_drift(
    spark: SparkSession, folder: str, *, delivery: str | None = None
) -> DataFrame:
    """Measure drift in a delivery's ads, labels, users and contexts against the logs in ``folder``.

    Raw files are read from ``delivery``, which defaults to ``folder``. Reports each column's new
    and missing value counts, the share of records with a new value, and a ``distance`` from 0 to 1.
    """
    tables = Tables(spark, folder)
    raw_feeds = RawFeeds(spark, delivery or folder)
    drift_checks = [
        partial(
            drift,
            tables.table(feed.typed_table),
            raw_feeds.feed(feed).typed(*columns),
            columns,
        )
        for feed, columns in MONITORED_COLUMNS.values()
    ]
    return union_with_labels(
        "input_name",
        dict(zip(MONITORED_COLUMNS, run_concurrently(spark, *drift_checks))),
    )


def click_landings(
    spark: SparkSession, folder: str, *, within_seconds: int = 3600
) -> DataFrame:
    """Match each ad click to the user's view of its landing page, and measure the delay.

    The ``outcome`` is ``landed`` (with ``delay_us``), ``not_seen``, or ``unknown`` for a click
    missing a timestamp, a user or a document.
    """
    tables = Tables(spark, folder)
    logs = tables.impressions(), tables.events(), tables.table("page_views")
    return match_clicks_to_landings(*logs, tables.ads(), within_seconds * 1_000_000)


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows, invalid or conflicting labels, and orphaned keys, over all rows."""
    tables = Tables(spark, folder)
    impressions = tables.table("ad_impressions")
    ads = tables.ads()

    display_ad_stats = (
        impressions.groupBy(*impressions.columns)
        .count()
        .groupBy("display_id", "ad_id")
        .agg(
            F.sum(col("count") - 1).alias("repeated_impressions"),
            expr("sum(if(clicked IN (0, 1), 0, count)) AS bad_labels"),
            expr("bool_or(clicked = 0) AND bool_or(clicked = 1) AS conflicting"),
        )
    )
    has_conflict = expr("conflicting AND display_id IS NOT NULL AND ad_id IS NOT NULL")
    impression_checks = display_ad_stats.agg(
        *sum_counts("repeated_impressions", "bad_labels"),
        count_if(has_conflict).alias("conflicting_labels"),
    )

    shown_displays = _ids(impressions, "display_id").withColumn("shown", lit(True))
    events_by_display = (
        tables.events().filter("display_id IS NOT NULL").groupBy("display_id")
    )
    user_counts = events_by_display.agg(count_distinct("uuid").alias("n_users"))
    display_checks = shown_displays.join(user_counts, "display_id", "full").selectExpr(
        "count_if(n_users IS NULL) AS displays_without_event",
        "count_if(shown IS NULL) AS displays_without_impression",
        "count_if(n_users > 1) AS displays_with_several_users",
    )

    def count_orphaned_keys(
        df: DataFrame, catalogue: DataFrame, key: str, name: str
    ) -> DataFrame:
        return (
            _ids(df, key).join(catalogue, key, "left_anti").agg(count("*").alias(name))
        )

    summaries = [
        impression_checks,
        display_checks,
        count_orphaned_keys(impressions, ads, "ad_id", "ads_not_in_catalogue"),
        count_orphaned_keys(
            ads, tables.table("documents_meta"), "document_id", "documents_without_meta"
        ),
    ]
    return union_by_name(unpivot_counts(summary, "check_name") for summary in summaries)


@in_small_tasks
def display_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count displays by their row and click counts, which bound the achievable ranking metrics."""
    impressions = Tables(spark, folder).impressions()
    # Pre-aggregate displays within each partition. (display, ad) pairs are far more numerous, so
    # keep only the duplicated ones to avoid holding a second table of that size in any task.
    duplicates = impressions.groupBy("display_id", "ad_id").count().filter("count > 1")
    combined = union_by_name(
        [impressions.select("display_id", "ad_id", "clicked"), duplicates.drop("ad_id")]
    )
    display_stats = combined.groupBy("display_id").agg(
        count("ad_id").alias("n_rows"),
        count_if(is_click()).alias("n_clicks"),
        count("count").alias("n_repeated_ads"),
    )
    histogram = materialize(
        display_stats.groupBy("n_rows", "n_clicks").agg(
            count("*").alias("n_displays"),
            count_if(col("n_repeated_ads") > 0).alias("n_with_repeated_ad"),
        )
    )
    total_displays = histogram.agg(F.sum("n_displays")).scalar()
    return histogram.withColumn("display_share", col("n_displays") / total_displays)


def user_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by whether they have views, displays and clicks, to gauge user model coverage."""
    tables = Tables(spark, folder)
    clicked_displays = (
        clicked_rows(tables.impressions()).select("display_id").distinct()
    )
    events = tables.events().select(
        "display_id", "uuid", lit(True).alias("has_display")
    )
    activity = union_by_name(
        [
            tables.table("page_views").select("uuid", lit(True).alias("has_view")),
            lookup(
                events,
                clicked_displays.withColumn("has_click", lit(True)),
                "display_id",
            ),
        ]
    )
    flags = ["has_view", "has_display", "has_click"]
    activity_by_user = activity.filter("uuid IS NOT NULL").groupBy("uuid")
    user_flags = activity_by_user.agg(
        *[(count(flag) > 0).alias(flag) for flag in flags]
    )
    return user_flags.groupBy(*flags).agg(count("*").alias("n_users"))


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).filter(col(column).isNotNull()).distinct()
