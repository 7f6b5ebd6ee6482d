"""Click-through rates (CTR) of ads and of the groups they belong to.

Like every scorer, ``ctr_scores`` and ``backoff_scores`` return one ``score`` per ``ad_id``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from slaterank.functions.rates import (
    is_click,
    count_rows_and_clicks,
    smoothed_ctr,
    sum_counts,
)
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.ordering import with_preceding_totals
from slaterank.operators.profiles import ATTRIBUTES, unpivot_attributes
from slaterank.operators.splitting import TRAIN, VALIDATION, Split
from slaterank.parameters import REG
from slaterank.sources.scratch import materialize


def clicked_rows(impressions: DataFrame) -> DataFrame:
    return impressions.filter(col("clicked") == 1)


def ad_counts(impressions: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_clicks`` for every ad shown, in one pass."""
    return impressions.groupBy("ad_id").agg(*count_rows_and_clicks())


def ad_counts_excluding(impressions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Compute per-ad counts over ``impressions`` minus ``excluded``, which must be a subset."""
    signed = union_by_name(
        [impressions.withColumn("sign", lit(1)), excluded.withColumn("sign", lit(-1))]
    )
    return signed.groupBy("ad_id").agg(
        F.sum("sign").alias("n_rows"),
        F.sum(col("sign") * is_click().cast("int")).alias("n_clicks"),
    )


def split_counts_and_rows(
    impressions: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``ad_counts`` of the impressions that fail ``condition``, and the rows that match it.

    Intended for impressions that are expensive to scan. One pass materializes both results, and the
    non-matching rows are written only as aggregates.
    """
    # Count duplicate matching rows per partition to bound the size of the array that restores them.
    row = struct("display_id", "clicked", spark_partition_id().alias("task"))
    groups = impressions.withColumn("kept", when(condition, row)).groupBy(
        "ad_id", "kept"
    )
    aggregated = materialize(groups.agg(*count_rows_and_clicks()))
    copies = explode(array_repeat("kept", col("n_rows").cast("int")))
    matching_rows = aggregated.filter("kept IS NOT NULL").withColumn("kept", copies)
    counts = aggregated.filter("kept IS NULL").drop("kept")
    return counts, matching_rows.select("kept.display_id", "ad_id", "kept.clicked")


def ad_counts_where(
    impressions: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute ``n_<name>_rows`` and ``n_<name>_clicks`` per ad for each named condition."""
    counts = []
    for name, condition in conditions.items():
        counts.append(count_if(condition).alias(f"n_{name}_rows"))
        counts.append(count_if(condition & is_click()).alias(f"n_{name}_clicks"))
    return impressions.groupBy("ad_id").agg(*counts)


def ad_counts_by_split(impressions: DataFrame, split: Split) -> DataFrame:
    """Count each ad's rows and clicks in ``train`` and in ``validation``, in one pass."""
    flagged = split.sample(impressions).withColumn("held_out", split.is_held_out())
    return ad_counts_where(
        flagged, {TRAIN: ~col("held_out"), VALIDATION: col("held_out")}
    )


def clicked_ad_rates(impressions: DataFrame, reg: float = REG) -> DataFrame:
    """Return the counts and smoothed ``ctr`` of *warm* ads: those with at least one click."""
    return (
        ad_counts(impressions)
        .filter("n_clicks > 0")
        .withColumn("ctr", smoothed_ctr(reg))
    )


def scores_from_counts(counts: DataFrame, reg: float = REG) -> DataFrame:
    """Convert ``ad_counts`` into a smoothed CTR score for each warm ad."""
    return counts.filter("n_clicks > 0").select(
        "ad_id", smoothed_ctr(reg).alias("score")
    )


def ctr_scores(impressions: DataFrame, reg: float = REG) -> DataFrame:
    """Score each warm ad by its smoothed click-through rate."""
    return scores_from_counts(ad_counts(impressions), reg)


def attribute_rates(ads: DataFrame, reg: float = REG) -> DataFrame:
    """Aggregate counts and CTR per attribute value. ``ads`` must include counts and attributes."""
    groups = unpivot_attributes(ads).groupBy("attribute_name", "attribute_value")
    totals = groups.agg(count("*").alias("n_ads"), *sum_counts("n_rows", "n_clicks"))
    return totals.withColumn("ctr", smoothed_ctr(reg))


def backoff_scores(
    impressions: DataFrame, profiles: DataFrame, reg: float = REG
) -> DataFrame:
    """Score every ad in either input by the CTR of its most specific group that has a click.

    ``basis`` names that group: the ad itself, one of its attributes, or ``none``.
    """
    ads = materialize(ad_counts(impressions).join(profiles, "ad_id", "full"))
    warm_ads = ads.filter("n_clicks > 0")
    warm_scores = warm_ads.select(
        "ad_id", lit("ad").alias("basis"), smoothed_ctr(reg).alias("score")
    )

    cold_ads = ads.filter("n_clicks IS NULL OR n_clicks = 0").select(
        "ad_id", *ATTRIBUTES
    )
    join_keys = ["attribute_name", "attribute_value"]
    clicked_groups = (
        attribute_rates(ads, reg).filter("n_clicks > 0").select(*join_keys, "ctr")
    )
    backoff_level = array_position(lit(list(ATTRIBUTES)), col("attribute_name")).cast(
        "int"
    )
    most_specific = (
        lookup(unpivot_attributes(cold_ads), clicked_groups, join_keys, "inner")
        .groupBy("ad_id")
        .agg(
            F.min(backoff_level).alias("width"),
            min_by("ctr", backoff_level).alias("score"),
        )
    )
    basis = get(
        lit([name.removesuffix("_id") for name in ATTRIBUTES]), col("width") - 1
    )
    fallback_scores = cold_ads.join(most_specific, "ad_id", "left").select(
        "ad_id", basis.alias("basis"), "score"
    )
    return warm_scores.unionByName(
        fallback_scores.fillna({"basis": "none", "score": 0.0})
    )


def with_prior_ctr(impressions: DataFrame, reg: float = REG) -> DataFrame:
    """Add the ad's point-in-time counts and CTR, from strictly before each timestamped impression."""
    timestamped = impressions.filter(col("shown_at").isNotNull())
    measures = {"prior_rows": lit(1), "prior_clicks": is_click().cast("int")}
    totals = with_preceding_totals(timestamped, ["ad_id"], [col("shown_at")], measures)
    return totals.withColumn(
        "prior_ctr", smoothed_ctr(reg, "prior_clicks", "prior_rows")
    )
