"""Click-through rates (CTR) by ad, attribute, context and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping_id, least, lit

from slaterank.functions.rates import click_rate, count_rows_and_clicks, sum_counts
from slaterank.operators import ctr
from slaterank.operators.ordering import top_k, with_preceding_totals
from slaterank.operators.personal import with_familiarity, with_user
from slaterank.operators.profiles import ATTRIBUTES, get_display_context
from slaterank.parameters import REG
from slaterank.plans.inputs import Tables
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import publish


def ad_ctr_scores(
    spark: SparkSession, folder: str, *, reg: float = REG, output: str | None = None
) -> DataFrame:
    """Publish each warm ad's counts, smoothed CTR and raw CTR as ``ad_ctr_scores``."""
    rates = ctr.clicked_ad_rates(Tables(spark, folder).impressions(), reg)
    scores = rates.withColumn("raw_ctr", click_rate())
    return publish(scores, output_folder(spark, output), "ad_ctr_scores")


def ad_profiles_with_ctr(
    spark: SparkSession, folder: str, *, reg: float = REG
) -> DataFrame:
    """Return each warm ad's CTR and attributes. Attributes are null for ads without a profile."""
    tables = Tables(spark, folder)
    rates = ctr.clicked_ad_rates(tables.impressions(), reg)
    return rates.join(tables.profiles(), "ad_id", "left").select(
        "ad_id", *ATTRIBUTES, "ctr"
    )


def attribute_ctr(spark: SparkSession, folder: str, *, reg: float = REG) -> DataFrame:
    """Aggregate the CTR of served ads by document, campaign, advertiser, source and publisher."""
    tables = Tables(spark, folder)
    ads = ctr.ad_counts(tables.impressions()).join(tables.profiles(), "ad_id")
    return ctr.attribute_rates(ads, reg)


def context_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CTR over a cube of platform and country, with the aggregation level in ``grain``.

    ``(none)`` marks a value missing from the events, and ``(all)`` marks a rolled-up dimension.
    """
    tables = Tables(spark, folder)
    dimensions = ["platform", "country"]
    displays = tables.impressions().groupBy("display_id").agg(*count_rows_and_clicks())
    context_counts = (
        displays.join(
            get_display_context(tables.events(), *dimensions), "display_id", "left"
        )
        .fillna("(none)", dimensions)
        .groupBy(*dimensions)
        .agg(count("*").alias("n_displays"), *sum_counts("n_rows", "n_clicks"))
    )
    count_cols = ["n_displays", "n_rows", "n_clicks"]
    grain = lit(["both", "platform", "country", "total"])[grouping_id()]
    totals = context_counts.cube(*dimensions).agg(
        grain.alias("grain"), *sum_counts(*count_cols)
    )
    labelled = totals.fillna("(all)", dimensions)
    return labelled.select(
        "grain", *dimensions, *count_cols, click_rate().alias("click_rate")
    )


def top_ads_per_publisher(
    spark: SparkSession, folder: str, *, reg: float = REG, n: int = 10
) -> DataFrame:
    """Return each publisher's top ``n`` warm ads by smoothed CTR."""
    tables = Tables(spark, folder)
    profiles_with_publisher = tables.profiles().filter("publisher_id IS NOT NULL")
    ads = ctr.clicked_ad_rates(tables.impressions(), reg).join(
        profiles_with_publisher, "ad_id"
    )
    top_ads = top_k(ads, ["publisher_id"], [desc("ctr"), "ad_id"], n)
    return top_ads.select("publisher_id", "rank_no", "ad_id", "n_rows", "ctr")


def point_in_time_ctr(
    spark: SparkSession, folder: str, *, reg: float = REG
) -> DataFrame:
    """Add the ad's CTR as of just before each timestamped impression, avoiding future leakage."""
    return ctr.with_prior_ctr(Tables(spark, folder).impressions(), reg).drop("shown_at")


def backoff_scores(spark: SparkSession, folder: str, *, reg: float = REG) -> DataFrame:
    """Score every ad by CTR. Cold ads back off to their most specific group that has clicks."""
    tables = Tables(spark, folder)
    return ctr.backoff_scores(tables.impressions(), tables.profiles(), reg)


def prior_view_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CTR by whether the user had already viewed the ad's document or its publisher."""
    tables = Tables(spark, folder)
    impressions = with_user(
        tables.impressions().filter("shown_at IS NOT NULL"), tables.events()
    )
    views = tables.table("page_views")
    documents = tables.table("documents_meta")
    grouped = with_familiarity(
        impressions, views, tables.profiles(), documents
    ).groupBy("familiarity")
    return grouped.agg(*count_rows_and_clicks()).withColumn("click_rate", click_rate())


def ad_fatigue(spark: SparkSession, folder: str, *, pool_from: int = 10) -> DataFrame:
    """Measure ad fatigue as CTR by the user's number of prior impressions of the same ad.

    The last bucket holds all impressions with ``pool_from`` or more prior impressions. Impressions
    without a timestamp or a known user are excluded.
    """
    tables = Tables(spark, folder)
    impressions = with_user(
        tables.impressions().filter("shown_at IS NOT NULL"), tables.events()
    )
    user_impressions = materialize(
        impressions.filter("uuid IS NOT NULL").drop("display_id")
    )
    with_prior_counts = with_preceding_totals(
        user_impressions, ["ad_id", "uuid"], [col("shown_at")], {"n": lit(1)}
    )
    grouped = with_prior_counts.groupBy(
        least("n", lit(pool_from)).alias("n_seen_before")
    )
    return grouped.agg(*count_rows_and_clicks()).withColumn("click_rate", click_rate())
