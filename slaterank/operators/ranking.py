"""Scoring and ranking of the ads within each display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)

from slaterank.functions.rates import is_click
from slaterank.operators.joins import lookup
from slaterank.operators.ordering import top_k, with_rank
from slaterank.parameters import CUTOFF
from slaterank.sources.scratch import materialize


def score_impressions(
    impressions: DataFrame,
    scores: DataFrame,
    default: float = 0.0,
    on: Sequence[str] = ("ad_id",),
) -> DataFrame:
    """Add the ad's ``score`` to each impression, or ``default`` if the ad has none."""
    scored = lookup(impressions, scores.select(*on, "score"), on)
    return scored.withColumn("score", coalesce("score", lit(default)))


def ranking_order(descending: bool = True) -> list[Column]:
    """Return the sort expressions for ranking: by score, then by ad id.

    Among the rows of a duplicated ad, clicked rows sort first. The ad's first row therefore shows
    whether it was clicked at all, even when its other rows fall past the cut-off.
    """
    return [desc("score") if descending else asc("score"), asc("ad_id"), desc("click")]


def with_click_flag(impressions: DataFrame) -> DataFrame:
    """Add the boolean ``click`` column if it is missing. Unlabelled impressions are non-clicks."""
    if "click" in impressions.columns:
        return impressions
    has_labels = "clicked" in impressions.columns
    return impressions.withColumn("click", is_click() if has_labels else lit(False))


def rank_top_k_impressions(
    scored: DataFrame,
    k: int = CUTOFF,
    *,
    descending: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each display, with ``rank_no``. Duplicate ads each take a rank.

    With ``by``, a display is ranked once for each value of those columns.
    """
    return top_k(
        with_click_flag(scored), ["display_id", *by], ranking_order(descending), k
    )


def with_relevance(ranked: DataFrame) -> DataFrame:
    """Add ``relevant`` to ``rank_top_k_impressions`` output, marking ads clicked in the display."""
    ad_window = Window.partitionBy("display_id", "ad_id")
    return ranked.withColumn("relevant", F.max("click").over(ad_window))


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect ``rank_top_k_impressions`` output into one ordered ``ad_ids`` array per display."""
    entries = sort_array(collect_list(struct("rank_no", "ad_id")))
    return ranked.groupBy("display_id").agg(entries["ad_id"].alias("ad_ids"))


def rank_all_ads(candidates: DataFrame, *score_cols: str) -> DataFrame:
    """Rank all of a display's distinct ads, by ``score_cols`` descending and then by ad id."""
    order_by = [*[-col(name) for name in score_cols], col("ad_id")]
    return with_rank(materialize(candidates), ["display_id"], order_by)


def collect_ranked_items(scored: DataFrame, descending: bool = True) -> DataFrame:
    """Return one row per display, with its ``(ad_id, clicked)`` pairs by score and ``first_hit``.

    ``first_hit`` is the first position, from 1, of an ad clicked in the display. As with
    ``nest_items``, the output is meant to be human-readable, and row size grows with display size.
    """
    sort_key = (-col("score") if descending else col("score")).alias("order")
    item = struct("ad_id", "clicked").alias("item")
    entries = sort_array(collect_list(struct(sort_key, item)))
    top_clicked_ad = "get(filter(ranked_items, item -> item.clicked = 1), 0).ad_id"
    return (
        scored.groupBy("display_id")
        .agg(entries["item"].alias("ranked_items"))
        .withColumn(
            "first_hit", expr(f"array_position(ranked_items.ad_id, {top_clicked_ad})")
        )
    )


def nest_items(impressions: DataFrame) -> DataFrame:
    """Return one row per display, with all of its ``(ad_id, clicked)`` pairs in sorted ``items``.

    This is an export format, in which row size grows with display size. Ranking and metrics
    work on flat rows and never need it.
    """
    items = sort_array(collect_list(struct("ad_id", "clicked")))
    displays = impressions.groupBy("display_id")
    return displays.agg(count("*").alias("n_items"), items.alias("items"))
