"""Ranking quality metrics. The operators take impressions that have a ``score``.

A *hit* is a position within the cut-off ``k`` at which a clicked ad first appears. The j-th hit, at
position p, adds j/p to the display's average precision (AP), and the sum is divided by the smaller
of ``k`` and the display's number of clicked rows. A display without clicks has AP 0 and is included
in the mean (MAP).
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    lag,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from slaterank.functions.rates import (
    is_click,
    log_loss,
    count_rows_and_clicks,
    sum_counts,
)
from slaterank.operators.joins import lookup, is_hot_key_candidate
from slaterank.operators.ordering import with_preceding_totals
from slaterank.operators.ranking import ranking_order, rank_top_k_impressions
from slaterank.operators.summaries import aggregate_cases, create_single_row_df
from slaterank.parameters import CUTOFF, SEED, check_at_least, check_fraction
from slaterank.sources.scratch import materialize

_SCORE_BUCKETS = 4096

# Up to _MAX_LARGE_DISPLAYS displays above this size, largest first, are truncated before shuffling.
_LARGE_DISPLAY_ROW_THRESHOLD = 256
_MAX_LARGE_DISPLAYS = 16384


def rank_hits(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter ``rank_top_k_impressions`` output to the rows metrics need, and add ``hit_no``.

    ``hit_no`` is j at the j-th hit. A few rows with ``hit_no`` 0 are retained, so that rankings
    without hits are still counted.
    """
    window = Window.partitionBy("display_id", *by).orderBy(*ranking_order())
    is_first_occurrence = ~lag("ad_id").over(window).eqNullSafe(col("ad_id"))
    filtered = ranked.filter("click OR rank_no = 1")
    flagged = filtered.withColumn(
        "_hit", (col("click") & is_first_occurrence).cast("int")
    )
    cumulative_hits = F.sum("_hit").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("hit_no", col("_hit") * cumulative_hits).drop("_hit")


def average_precision(
    scored: DataFrame,
    k: int = CUTOFF,
    *,
    scorings: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
    unscored: DataFrame | None = None,
) -> DataFrame:
    """Return one row per display, with its AP in ``ap`` and the per-display columns in ``keep``.

    ``scorings`` compares several scores in one pass: each produces an AP column of the same name,
    which is null for displays whose score is null.

    Each scoring is ranked separately under its own ``lane`` index, and one extra index holds only
    the clicked rows. Counting those up to ``k`` gives the denominator. With one or two scorings,
    rows are exploded and truncated before the shuffle. More would multiply the shuffle volume, so
    their scores are shuffled once, as an array.

    If every row has a display and a ``score``, ``unscored`` may provide the same rows before
    scoring. The denominator is then computed from it, and the scored rows are not exploded.
    """
    if unscored is not None:
        if scorings:
            raise ValueError("give either scorings or unscored, not both")
        return _average_precision_unsalted(scored, unscored, k, keep)
    scorings = scorings or {"ap": col("score")}
    scores = array(
        *[score.cast("double") for score in scorings.values()], when(is_click(), 0.0)
    )
    click = is_click().alias("click")
    df = scored.select("display_id", *keep, "ad_id", click, scores.alias("lanes"))
    if len(scorings) > 2:
        df = _partition_by_display(df, k)
    hits = rank_hits(_top_k_per_salt(df, k).drop("lanes"), by=["lane"])

    denominator = f"greatest(count_if(lane = {len(scorings)}), 1)"
    return hits.groupBy("display_id", *keep).agg(
        *[
            expr(f"sum(if(lane = {i}, hit_no / rank_no, NULL)) / {denominator}").alias(
                name
            )
            for i, name in enumerate(scorings)
        ]
    )


def _average_precision_unsalted(
    scored: DataFrame, unscored: DataFrame, k: int, keep: Sequence[str]
) -> DataFrame:
    df = scored.select("display_id", *keep, "ad_id", "score", is_click().alias("click"))
    # Truncating before the shuffle requires a sort, which only pays off for large displays.
    is_hot_key = is_hot_key_candidate(unscored, "display_id")
    truncated = rank_top_k_impressions(df.filter(is_hot_key), k).drop("rank_no")
    partitioned = (
        df.filter(~is_hot_key).unionByName(truncated).repartition("display_id")
    )
    hits = rank_hits(rank_top_k_impressions(partitioned, k))

    # Hits are already sorted by display, so neither the sum nor the join reshuffles or sorts them.
    precision_sum = expr("sum(hit_no / rank_no)").over(Window.partitionBy("display_id"))
    displays = hits.withColumn("_total", precision_sum).filter("rank_no = 1")
    clicks = (
        unscored.filter(is_click())
        .groupBy("display_id")
        .agg(count("*").alias("_clicks"))
    )
    joined = displays.join(clicks.filter("_clicks > 1"), "display_id", "left")
    ap = expr(f"_total / least({k}, coalesce(_clicks, 1))")
    return joined.select("display_id", *keep, ap.alias("ap"))


def _top_k_per_salt(df: DataFrame, k: int) -> DataFrame:
    exploded = df.select("*", posexplode("lanes").alias("lane", "score"))
    return rank_top_k_impressions(exploded.filter("score IS NOT NULL"), k, by=["lane"])


def _partition_by_display(df: DataFrame, k: int) -> DataFrame:
    """Repartition by display, first truncating large displays to ``k`` rows per ``lane``."""
    df = materialize(df)
    sizes = (
        df.groupBy("display_id")
        .count()
        .filter(col("count") > _LARGE_DISPLAY_ROW_THRESHOLD)
    )
    largest = broadcast(
        sizes.orderBy(desc("count"), "display_id").limit(_MAX_LARGE_DISPLAYS)
    )
    masked_scores = expr("transform(lanes, (value, i) -> if(i = lane, value, NULL))")
    truncated = _top_k_per_salt(df.join(largest, "display_id", "left_semi"), k)
    truncated = truncated.withColumn("lanes", masked_scores).select(*df.columns)
    return (
        df.join(largest, "display_id", "left_anti")
        .unionByName(truncated)
        .repartition("display_id")
    )


def mean_average_precision(
    precisions: DataFrame, k: int = CUTOFF, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_displays`` and ``map_at_<k>`` per group, or in one row if ``by`` is empty.

    Ungrouped empty input yields ``(0, null)``.
    """
    return precisions.groupBy(*by).agg(
        count("*").alias("n_displays"), avg("ap").alias(f"map_at_{k}")
    )


def compare_map_by_scorer(
    scored: DataFrame,
    scorings: Mapping[object, Column],
    label_col: str,
    k: int = CUTOFF,
) -> DataFrame:
    """Return each scoring's key (in ``label_col``), ``n_displays`` and MAP, even on empty input."""
    ap_cols = {key: f"ap_{i}" for i, key in enumerate(scorings)}
    precisions = average_precision(
        scored, k, scorings={ap_cols[key]: scorings[key] for key in ap_cols}
    )
    aggregations = {
        key: [count(name).alias("n_displays"), avg(name).alias(f"map_at_{k}")]
        for key, name in ap_cols.items()
    }
    return aggregate_cases(precisions, label_col, aggregations)


def compute_first_hit_ranks(scored: DataFrame) -> DataFrame:
    """Return each display's row and click counts and ``first_hit``, its top clicked ad's rank.

    No cut-off applies. The rank is computed by counting the preceding rows, which avoids a sort.
    """
    sort_key = struct((-col("score")).alias("negated"), "ad_id")
    top_clicked = (
        scored.filter(is_click())
        .groupBy("display_id")
        .agg(F.min(sort_key).alias("best"))
    )
    first_hit = when(count_if(is_click()) > 0, count_if(sort_key < col("best")) + 1)
    displays = lookup(scored, top_clicked, "display_id").groupBy("display_id")
    return displays.agg(*count_rows_and_clicks(), first_hit.alias("first_hit"))


def compute_metrics_by_cutoff(scored: DataFrame, max_k: int = CUTOFF) -> DataFrame:
    """Compute MAP, mean reciprocal rank, NDCG and hit rate at each cut-off from 1 to ``max_k``."""
    clicks = (
        scored.filter(is_click())
        .groupBy("display_id")
        .agg(
            count("*").alias("n_clicks"), count_distinct("ad_id").alias("n_clicked_ads")
        )
    )
    ranked = rank_hits(rank_top_k_impressions(scored, max_k))
    ideal_dcg = np.cumsum(1 / np.log2(np.arange(max_k) + 2)).tolist()
    hits = ranked.join(clicks, "display_id", "left").withColumn("ideal", lit(ideal_dcg))

    def build_aggregations(k: int) -> list[Column]:
        hit_contributions = {
            "map_at_k": f"hit_no / rank_no / least({k}, n_clicks)",
            "mrr": "if(hit_no = 1, 1 / rank_no, 0)",
            "ndcg": f"1 / log2(rank_no + 1) / ideal[int(least({k}, n_clicked_ads)) - 1]",
            "hit_rate": "if(hit_no = 1, 1, 0)",
        }
        is_hit = f"hit_no > 0 AND rank_no <= {k}"
        n_displays = "count_if(rank_no = 1)"
        return [
            expr(f"sum(if({is_hit}, {contribution}, 0)) / {n_displays}").alias(name)
            for name, contribution in hit_contributions.items()
        ]

    return aggregate_cases(
        hits, "k", {k: build_aggregations(k) for k in range(1, max_k + 1)}
    )


def compute_auc_and_log_loss(scored_counts: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting half, and the mean log loss.

    The input holds ``n_rows`` and ``n_clicks`` per ``score`` between 0 and 1, at any grain.
    Concordant pairs are counted from the number of unclicked rows below each distinct score.
    """
    counts = scored_counts.withColumn("n_others", col("n_rows") - col("n_clicks"))
    by_score = materialize(
        counts.groupBy("score").agg(*sum_counts("n_clicks", "n_others"))
    )
    score = col("score")
    clicks = col("n_clicks")
    non_clicks = col("n_others")
    cumulative = with_preceding_totals(
        by_score,
        [],
        [score],
        {"others_below": non_clicks},
        slices=floor(score * _SCORE_BUCKETS),
    )
    concordant_pairs = F.sum(clicks * (col("others_below") + non_clicks / 2))
    return cumulative.agg(
        *sum_counts("n_clicks", "n_others"),
        try_divide(
            concordant_pairs, F.sum(clicks).cast("double") * F.sum(non_clicks)
        ).alias("auc"),
        (F.sum(log_loss(score, clicks, non_clicks)) / F.sum(clicks + non_clicks)).alias(
            "log_loss"
        ),
    )


def bootstrap_confidence_interval(
    displays: DataFrame,
    column: str,
    *,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean of a per-display ``column`` and its bootstrap confidence interval.

    A resample's mean depends only on how often each value is drawn, so Spark counts the displays
    per value and the resamples are multinomial draws from those counts. Values lie between -1 and
    1 and are binned to five decimals, giving at most 200,001 bins for any number of displays.
    """
    check_at_least("resamples", resamples, 1)
    check_fraction("confidence", confidence)
    bins = displays.groupBy(floor(col(column) * 100_000))
    bin_stats = bins.agg(avg(column).alias("value"), count("*").alias("n"))
    histogram = sorted((row.value, row.n) for row in bin_stats.collect())
    n_displays = sum(n for _, n in histogram)
    mean = ci_low = ci_high = None
    if histogram:
        values, counts = np.array(histogram).T
        probabilities = counts / n_displays
        rng = np.random.default_rng(seed)
        sums = [
            rng.multinomial(n_displays, probabilities) @ values
            for _ in range(resamples)
        ]
        tail = (1 - confidence) / 2
        ci_low, ci_high = (np.quantile(sums, [tail, 1 - tail]) / n_displays).tolist()
        mean = float(probabilities @ values)
    schema = f"n_displays bigint, {column} double, ci_low double, ci_high double"
    return create_single_row_df(
        displays.sparkSession, (n_displays, mean, ci_low, ci_high), schema
    )
