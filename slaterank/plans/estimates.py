"""Approximate statistics for logs that are too large to aggregate exactly on every run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from slaterank.functions.rates import smoothed_ctr
from slaterank.operators import sketches
from slaterank.operators.ctr import ad_counts
from slaterank.operators.joins import lookup
from slaterank.operators.summaries import union_with_labels
from slaterank.parameters import REG
from slaterank.plans.inputs import Tables
from slaterank.sources.scratch import output_folder
from slaterank.sources.stored import publish

_PROFILED_COLUMNS = {
    "page_views": ["uuid"],
    "ad_impressions": ["display_id", "ad_id"],
    "display_events": ["display_id", "uuid"],
}
_KEY_COLUMNS = {
    "ad": ("ad_impressions", "ad_id"),
    "user": ("display_events", "uuid"),
    "page": ("page_views", "document_id"),
}


def approx_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of users, displays and ads in one scan of each log."""
    tables = Tables(spark, folder)
    estimates = {
        name: sketches.estimate_distinct(tables.table(name), columns)
        for name, columns in _PROFILED_COLUMNS.items()
    }
    return union_with_labels("table_name", estimates)


def approx_advertiser_reach(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Estimate how many users each advertiser reached, per day and over ``all`` days.

    The daily sketches are published as ``advertiser_reach``. Any other period can be estimated from
    them with ``sketches.estimate_reach``, without rescanning the logs.
    """
    tables = Tables(spark, folder)
    impressions = tables.impressions().withColumn("shown_day", to_date("shown_at"))
    advertisers = tables.ads().select("ad_id", "advertiser_id").dropna()
    advertiser_impressions = lookup(
        impressions.filter("shown_at IS NOT NULL"), advertisers, "ad_id", "inner"
    )
    daily_sketches = sketches.build_reach_sketches(
        advertiser_impressions, tables.events(), ["advertiser_id", "shown_day"]
    )
    published_sketches = publish(
        daily_sketches, output_folder(spark, output), "advertiser_reach"
    )
    period_sketches = published_sketches.withColumn(
        "period", expr("explode(array(string(shown_day), 'all'))")
    )
    return sketches.estimate_reach(period_sketches, ["advertiser_id", "period"])


def approx_ad_quantiles(
    spark: SparkSession,
    folder: str,
    *,
    reg: float = REG,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of per-ad ``rows``, ``clicks`` and ``ctr`` to show the long tail."""
    measures = ad_counts(Tables(spark, folder).impressions()).select(
        col("n_rows").alias("rows"),
        col("n_clicks").alias("clicks"),
        smoothed_ctr(reg).alias("ctr"),
    )
    quantiles = sketches.estimate_quantiles(measures, percents)
    return quantiles.select("measure", "pct", col("n").alias("n_ads"), "approx_value")


def approx_heavy_keys(
    spark: SparkSession, folder: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among ads, users and pages, such as placeholder ids.

    ``share`` is the frequency threshold, as a fraction of the rows in each log.
    """
    tables = Tables(spark, folder)
    heavy_hitters = {
        name: sketches.find_heavy_hitters(tables.table(table), column, share)
        for name, (table, column) in _KEY_COLUMNS.items()
    }
    return union_with_labels("key_name", heavy_hitters)
