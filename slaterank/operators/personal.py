"""Personalization features from user history. Input rows carry their display's ``uuid``.

A typical user's rows and history are co-located in one task by a single shuffle. For users who may
be hot keys, the history is instead pre-aggregated to one row per join key. Each impression then
matches at most one row per lookup, however active its user is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from slaterank.operators.ctr import clicked_rows
from slaterank.operators.joins import (
    lookup,
    is_hot_key_candidate,
    salted_join,
    union_by_name,
)
from slaterank.operators.ordering import with_running_aggregate
from slaterank.operators.profiles import ATTRIBUTES, get_display_context
from slaterank.operators.ratings import get_display_users
from slaterank.session import get_shuffle_partitions
from slaterank.sources.scratch import materialize

_AFFINITY_KEYS = ("uuid", "attribute", "value")


def with_user(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the display's ``uuid``: the smallest among its events, or null."""
    return lookup(impressions, get_display_context(events, "uuid"), "display_id")


def compute_affinities(
    candidates: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each ad's ``affinity``: its attribute matches with all distinct ads its user clicked.

    This equals the sum, over the ad's attribute values, of how many clicked ads have the value.
    ``candidates`` must be unique by display and ad. Only those two of its columns are kept.
    """
    clicked_ads = clicked_rows(history).select("uuid", "ad_id").dropna().distinct()
    candidate_ads = candidates.select(
        "display_id", "ad_id", "uuid", lit(False).alias("past")
    )
    ads = materialize(
        union_by_name([candidate_ads, clicked_ads.withColumn("past", lit(True))]),
        compact=True,
    )
    is_hot_key = is_hot_key_candidate(ads, "uuid")
    by_user = _affinities_by_user(lookup(ads.filter(~is_hot_key), profiles, "ad_id"))
    return by_user.unionByName(
        _affinities_by_value(lookup(ads.filter(is_hot_key), profiles, "ad_id"))
    )


def _affinities_by_user(ads: DataFrame) -> DataFrame:
    """Compute affinities in one shuffle, repartitioning by user before exploding the attributes."""
    clicked_value = when(col("past"), col("value"))
    match_count = count(clicked_value).over(Window.partitionBy(*_AFFINITY_KEYS))
    matched = (
        _explode_attributes(_repartition_by_user(ads))
        .withColumn("count", match_count)
        .filter("NOT past")
    )
    affinities = matched.groupBy("uuid", "display_id", "ad_id").agg(
        F.sum("count").alias("affinity")
    )
    return affinities.drop("uuid")


def _affinities_by_value(ads: DataFrame) -> DataFrame:
    """Compute affinities, shuffling by user and attribute value to spread hot keys across tasks."""
    exploded = _explode_attributes(ads)
    history_counts = exploded.filter("past").groupBy(*_AFFINITY_KEYS).count()
    matched = lookup(exploded.filter("NOT past"), history_counts, _AFFINITY_KEYS)
    affinity = zeroifnull(F.sum("count")).alias("affinity")
    return matched.groupBy("display_id", "ad_id").agg(affinity)


def _explode_attributes(ads: DataFrame) -> DataFrame:
    return ads.select("*", posexplode(array(*ATTRIBUTES)).alias("attribute", "value"))


def _repartition_by_user(df: DataFrame) -> DataFrame:
    """Repartition by user, so that per-user windows and aggregations need no further shuffle.

    The partition count is doubled because one sort handles data that a join would split over two.
    """
    return df.repartition(2 * get_shuffle_partitions(df.sparkSession), "uuid")


def with_familiarity(
    impressions: DataFrame,
    page_views: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Add ``familiarity``: what the user had viewed strictly before the impression was shown.

    The value is the first that applies of ``no_user``, ``document`` (the ad's landing page),
    ``publisher`` (any document of its publisher) and ``none``.
    """
    first_document_views = page_views.groupBy("uuid", "document_id").agg(
        F.min("viewed_at").alias("document_seen_at")
    )
    first_publisher_views = (
        lookup(first_document_views, documents, "document_id", "inner")
        .groupBy("uuid", "publisher_id")
        .agg(F.min("document_seen_at").alias("publisher_seen_at"))
    )
    enriched = lookup(impressions, profiles, "ad_id")
    enriched = lookup(enriched, first_document_views, ["uuid", "document_id"])
    enriched = lookup(enriched, first_publisher_views, ["uuid", "publisher_id"])
    familiarity = (
        when(col("uuid").isNull(), "no_user")
        .when(col("document_seen_at") < col("shown_at"), "document")
        .when(col("publisher_seen_at") < col("shown_at"), "publisher")
        .otherwise("none")
    )
    return enriched.select(*impressions.columns, familiarity.alias("familiarity"))


def match_clicks_to_landings(
    impressions: DataFrame,
    events: DataFrame,
    page_views: DataFrame,
    ads: DataFrame,
    max_delay_us: int,
) -> DataFrame:
    """For each display and clicked ad, check whether one of its users viewed the landing page.

    ``delay_us`` runs from the first click to the first view at or after it. The ``outcome`` is
    ``landed`` if that is at most ``max_delay_us``, ``unknown`` if the time, user or document is
    missing, and otherwise ``not_seen``. Clicks and views are merged into one timeline to avoid a
    many-to-many join.
    """
    click_keys = ["display_id", "ad_id"]
    view_keys = ["uuid", "document_id"]
    clicks = (
        clicked_rows(impressions)
        .groupBy(*click_keys)
        .agg(F.min(_to_micros("shown_at")).alias("at"))
    )
    clicks = materialize(lookup(clicks, ads.select("ad_id", "document_id"), "ad_id"))
    user_clicks = materialize(
        salted_join(
            clicks.dropna(), get_display_users(events).distinct(), ["display_id"]
        )
    )

    views = page_views.select(*view_keys, _to_micros("viewed_at").alias("at")).dropna()
    timeline = union_by_name(
        [user_clicks, views.withColumn("viewed", col("at"))]
    ).groupBy(*view_keys, "at")
    timeline = timeline.agg(F.min("viewed").alias("viewed")).withColumn(
        "backwards", -col("at")
    )
    next_views = with_running_aggregate(
        timeline, view_keys, "backwards", "min", "viewed"
    )
    delay = F.min(col("running") - col("at"))
    outcomes = (
        lookup(user_clicks, next_views, [*view_keys, "at"])
        .groupBy(*click_keys)
        .agg(
            when(delay <= max_delay_us, "landed")
            .otherwise("not_seen")
            .alias("outcome"),
            when(delay <= max_delay_us, delay).alias("delay_us"),
        )
    )
    return (
        clicks.select(*click_keys)
        .join(outcomes, click_keys, "left")
        .fillna({"outcome": "unknown"})
    )


def _to_micros(timestamp_col: str) -> Column:
    seconds = f"cast({timestamp_col} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))"
    return expr(f"bigint({seconds} * 1000000)")
