"""Running counts of impressions, clicks, views and users."""

from pyspark.sql import DataFrame, SparkSession

from slaterank.functions.rates import click_rate, count_rows_and_clicks, smoothed_ctr
from slaterank.operators.ctr import ad_counts
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.splitting import filter_valid_impressions
from slaterank.parameters import REG
from slaterank.sources import feeds, files
from slaterank.sources.scratch import output_folder
from slaterank.sources.stored import StoredTable
from slaterank.sources.tables import read_table, stream_table
from slaterank.streaming.batches import Batch, Pace, update_running_totals, run_batches


def stream_ad_ctr(
    spark: SparkSession,
    folder: str,
    *,
    reg: float = REG,
    pace: Pace = Pace(),
    output: str | None = None,
) -> DataFrame:
    """Maintain each ad's counts and smoothed CTR in ``ad_ctr`` as impressions arrive.

    The two counts per ad are held in Spark's state store. Each batch upserts the ads it changed.
    """
    output = output_folder(spark, output)
    impressions = stream_table(spark, folder, "ad_impressions", pace.files_per_batch)
    rates = ad_counts(filter_valid_impressions(impressions)).withColumn(
        "ctr", smoothed_ctr(reg)
    )
    table = StoredTable(
        spark, files.join(output, "ad_ctr"), key=["ad_id"], schema=rates.schema
    )

    def upsert_batch(batch: Batch) -> None:
        table.add(batch.rows, batch.tag)

    run_batches("ad_ctr", rates, upsert_batch, output, pace, output_mode="update")
    return table.read()


def stream_hourly_campaign_ctr(
    spark: SparkSession, folder: str, *, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Maintain counts per campaign and UTC hour in ``campaign_hours``, including late rows."""
    output = output_folder(spark, output)
    hourly_totals = StoredTable(
        spark,
        files.join(output, "campaign_hours"),
        key=["shown_day", "shown_hour", "campaign_id"],
        schema="shown_day date, shown_hour int, campaign_id bigint, n_rows bigint, n_clicks bigint",
    )
    ads = read_table(spark, folder, "promoted_content")
    campaigns = ads.select("ad_id", "campaign_id").dropna()

    def update_hourly_totals(batch: Batch) -> None:
        hourly_ad_counts = batch.rows.groupBy("shown_day", "shown_hour", "ad_id").agg(
            *count_rows_and_clicks()
        )
        update_running_totals(
            hourly_totals,
            lookup(hourly_ad_counts, campaigns, "ad_id", "inner").drop("ad_id"),
            batch.tag,
        )

    impressions = stream_table(spark, folder, "ad_impressions", pace.files_per_batch)
    timestamped = filter_valid_impressions(impressions).filter("shown_at IS NOT NULL")
    time_exprs = ["to_date(shown_at) AS shown_day", "hour(shown_at) AS shown_hour"]
    run_batches(
        "campaign_hours",
        timestamped.selectExpr("ad_id", "clicked", *time_exprs),
        update_hourly_totals,
        output,
        pace,
    )
    return hourly_totals.read().select(
        *["campaign_id", "shown_day", "shown_hour", "n_rows", "n_clicks"],
        click_rate().alias("click_rate"),
    )


def stream_load_page_views(
    spark: SparkSession, folder: str, *, pace: Pace = Pace(), output: str | None = None
) -> DataFrame:
    """Ingest raw page views into ``page_views`` and maintain exact daily view and user counts.

    Malformed lines go to ``quarantine``. Views without a valid timestamp are counted under the day
    ``unknown``, and those without a user id count as a single user.
    """
    output = output_folder(spark, output)
    views = StoredTable(spark, files.join(output, feeds.VIEWS.typed_table))
    quarantine = StoredTable(
        spark, files.join(output, "quarantine", feeds.VIEWS.line_table)
    )
    visitors = StoredTable(
        spark,
        files.join(output, "daily_visitors"),
        schema="view_day string, visitor string",
    )
    daily_totals = StoredTable(
        spark,
        files.join(output, "daily_views"),
        key=["view_day"],
        schema="view_day string, n_views bigint, n_users bigint",
    )
    view_feed = feeds.stream_feed(spark, folder, feeds.VIEWS, pace.files_per_batch)

    def ingest_batch(batch: Batch) -> None:
        lines = view_feed.lines_of(batch.rows)
        quarantine.add(lines.malformed(), batch.tag)
        views.add(lines.typed(*feeds.VIEWS.columns), batch.tag)
        # Empty fields are read as null, so the empty string is a safe sentinel for a missing user.
        visits = views.read_tag(batch.tag).selectExpr(
            "coalesce(string(to_date(viewed_at)), 'unknown') AS view_day",
            "coalesce(uuid, '') AS visitor",
        )
        existing_visitors = visitors.read_matching(visits, on=visits.columns)
        visitors.add(
            visits.distinct().join(existing_visitors, visits.columns, "left_anti"),
            batch.tag,
        )
        increments = [
            visits.selectExpr("view_day", "1 AS n_views", "0 AS n_users"),
            visitors.read_tag(batch.tag).selectExpr(
                "view_day", "0 AS n_views", "1 AS n_users"
            ),
        ]
        update_running_totals(daily_totals, union_by_name(increments), batch.tag)

    run_batches("page_views", view_feed.stream, ingest_batch, output, pace)
    return daily_totals.read()
