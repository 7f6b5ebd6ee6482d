"""Choice model that estimates each ad's strength relative to the other ads in a display.

Raw click-through rate is biased upward for ads shown in small displays or alongside weak ads. In
this model, an ad's click probability is its share of the display's total strength. It is fitted by
minorization-maximization with one pseudo-win per ad (Hunter, "MM algorithms for generalized
Bradley-Terry models", 2004).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from slaterank.functions.rates import is_click
from slaterank.operators.joins import lookup
from slaterank.parameters import check_at_least
from slaterank.sources.scratch import materialize

_ADS_PER_ROW = 32
_FREQUENT_ADS = 65_536  # caps the number of strengths broadcast to each executor


def build_choice_sets(impressions: DataFrame) -> DataFrame:
    """Return displays with at least two distinct ``ads`` and exactly one clicked ad (``winner``).

    This table is shuffled on every iteration, so ads are packed into arrays: one row per choice
    set, with large sets split across several rows.
    """
    display_ads = impressions.groupBy("display_id", "ad_id").agg(
        F.max(is_click()).alias("won")
    )
    displays = display_ads.groupBy("display_id").agg(
        count("*").alias("n_ads"),
        count_if("won").alias("n_winners"),
        max_by("ad_id", "won").alias("winner"),
    )
    eligible_ads = lookup(
        display_ads,
        displays.filter("n_ads >= 2 AND n_winners = 1"),
        "display_id",
        "inner",
    )
    salt = pmod(xxhash64("ad_id"), ceil(col("n_ads") / _ADS_PER_ROW))
    grouped = eligible_ads.groupBy("display_id", "winner", salt.alias("row_no"))
    return grouped.agg(collect_list("ad_id").alias("ads")).drop("row_no")


def fit_choice_strengths(choice_sets: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ad strengths, initialized to 1, on the output of ``build_choice_sets``.

    Returns ``n_contests``, ``n_wins`` and ``strength`` for each ad.
    """
    check_at_least("iterations", iterations, 1)
    choice_sets = materialize(choice_sets)
    exploded_ad_id = explode("ads").alias("ad_id")
    display_ads = choice_sets.select("display_id", exploded_ad_id)
    scored_ads = display_ads.withColumn("strength", lit(1.0))
    for _ in range(iterations):
        display_strengths = scored_ads.groupBy("display_id").agg(
            F.sum("strength").alias("field_strength")
        )
        ad_totals = (
            lookup(choice_sets, display_strengths, "display_id")
            .select("winner", "field_strength", exploded_ad_id)
            .groupBy("ad_id")
            .agg(
                count("*").alias("n_contests"),
                count_if(col("ad_id") == col("winner")).alias("n_wins"),
                F.sum(1 / col("field_strength")).alias("exposure"),
            )
        )
        updated = ad_totals.withColumn(
            "strength", expr("(n_wins + 1) / (exposure + 1)")
        )
        strengths = materialize(updated.drop("exposure"))
        scored_ads = _with_strength(display_ads, strengths)
    return strengths


def _with_strength(display_ads: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add each ad's ``strength``, using a broadcast join for the most frequent ads to avoid skew.

    Adaptive query execution detects skew by size in bytes, and a hot ad's rows compress too well
    for it to split the partition early enough.
    """
    top_ads = strengths.orderBy(desc("n_contests"), "ad_id").limit(_FREQUENT_ADS)
    frequent_ads = broadcast(top_ads.select("ad_id", "strength"))
    infrequent_rows = display_ads.join(frequent_ads, "ad_id", "left_anti")
    infrequent_rows = lookup(
        infrequent_rows, strengths.select("ad_id", "strength"), "ad_id"
    )
    return display_ads.join(frequent_ads, "ad_id").unionByName(infrequent_rows)
