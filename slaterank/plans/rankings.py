"""Jobs that group or rank the ads in each display."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from slaterank.operators.ctr import clicked_rows, scores_from_counts
from slaterank.operators.personal import compute_affinities, with_user
from slaterank.operators.ranking import (
    nest_items,
    rank_all_ads,
    collect_ranked_lists,
    score_impressions,
    rank_top_k_impressions,
    with_relevance,
)
from slaterank.operators.splitting import Split, filter_valid_impressions
from slaterank.parameters import CUTOFF, REG
from slaterank.plans.inputs import RawFeeds, Tables
from slaterank.sources import feeds
from slaterank.sources.scratch import output_folder
from slaterank.sources.stored import publish


def display_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per display, with a sorted array of its ads and labels."""
    return nest_items(Tables(spark, folder).impressions())


def rank_displays(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    descending: bool = True,
) -> DataFrame:
    """Return the top ``k`` impressions of each held-out display, ranked by training CTR."""
    scored = Tables(spark, folder).scored_validation(split, reg)
    ranked = with_relevance(rank_top_k_impressions(scored, k, descending=descending))
    return ranked.select("display_id", "rank_no", "ad_id", "score", "relevant")


def rank_new_displays(
    spark: SparkSession,
    folder: str,
    *,
    delivery: str | None = None,
    scores: str | None = None,
    reg: float = REG,
    k: int = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Rank the ads in new displays by historical CTR; publish ``rankings`` as CSV with a header.

    ``folder`` holds the history. The click file needs no labels and is read from ``delivery``,
    which defaults to ``folder``. ``scores`` may name a published score table to rank by instead.
    ``ad_ids`` lists a display's top ``k`` ads, separated by spaces.
    """
    impressions = (
        RawFeeds(spark, delivery or folder)
        .feed(feeds.CLICKS)
        .typed("display_id", "ad_id")
    )
    ad_scores = Tables(spark, folder).serving_scores(scores, reg)
    rankings = collect_ranked_lists(
        rank_top_k_impressions(
            score_impressions(filter_valid_impressions(impressions), ad_scores), k
        )
    )
    formatted = rankings.withColumn(
        "ad_ids", array_join(col("ad_ids").cast("array<string>"), " ")
    )
    return publish(formatted, output_folder(spark, output), "rankings", "csv")


def user_affinity_ranking(
    spark: SparkSession, folder: str, *, split: Split = Split(), reg: float = REG
) -> DataFrame:
    """Rank each held-out display's ads by similarity to the ads its user clicked in training.

    ``affinity`` sums an ad's attribute matches with those ads. Its training ``ctr`` breaks ties.
    """
    tables = Tables(spark, folder)
    (counts, validation), events = tables.counts_and_validation(split), tables.events()
    shown_ads = with_user(
        validation.select("display_id", "ad_id").distinct(), split.validation(events)
    )
    click_history = with_user(
        split.train(clicked_rows(tables.impressions())), split.train(events)
    )
    candidates = compute_affinities(shown_ads, click_history, tables.profiles())
    scored = score_impressions(candidates, scores_from_counts(counts, reg))
    features = scored.select(
        "display_id", "ad_id", "affinity", col("score").alias("ctr")
    )
    return rank_all_ads(features, "affinity", "ctr")
