"""CTR ranking experiments with alternative scorers, hyperparameters and splits.

Each experiment aggregates the log once for all of its variants and ranks them in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    date_diff,
    desc,
    expr,
    lit,
    row_number,
    when,
    zeroifnull,
)

from slaterank.functions.rates import (
    is_click,
    count_rows_and_clicks,
    smoothed_ctr,
    sum_counts,
)
from slaterank.functions.sampling import assign_fold
from slaterank.operators.ctr import ad_counts_where
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.metrics import (
    average_precision,
    compare_map_by_scorer,
    mean_average_precision,
)
from slaterank.operators.ranking import score_impressions
from slaterank.operators.splitting import (
    Split,
    split_train_validation,
    with_display_day,
)
from slaterank.operators.summaries import aggregate_cases
from slaterank.parameters import (
    CUTOFF,
    HOLDOUT,
    REG,
    SCORE_DECIMALS,
    SEED,
    check_at_least,
)
from slaterank.plans.inputs import CLICK_COLUMNS, Tables, in_small_tasks
from slaterank.sources.scratch import materialize

_FREQUENT_SCORES = 4096  # Maximum number of score rows broadcast to each executor
_FREQUENT_FOLD_SCORES = 65536  # Maximum number of broadcast score rows across all folds


def ranking_baselines(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compare the MAP of ``ctr`` with popularity, constant-score and oracle baselines."""
    counts, validation = Tables(spark, folder).counts_and_validation(split)
    join_keys = ["display_id", "ad_id"]
    clicked = (
        validation.filter(is_click()).select(*join_keys, lit(1).alias("won")).distinct()
    )
    enriched = lookup(lookup(validation, counts, "ad_id"), clicked, join_keys)
    score_exprs = {
        "ctr": smoothed_ctr(reg),
        "most_clicked": zeroifnull("n_clicks"),
        "most_shown": zeroifnull("n_rows"),
        "constant": lit(0),
        "hindsight": zeroifnull("won"),
    }
    return compare_map_by_scorer(enriched, score_exprs, "scorer", k)


def smoothing_sweep(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    regs: Sequence[int] = (0, 1, 2, 5, 10, 20, 50, 100),
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP per smoothing value. ``is_best`` flags the top MAP; ties favour lower ``reg``."""
    counts, validation = Tables(spark, folder).counts_and_validation(split)
    enriched = lookup(validation, counts, "ad_id")
    results = compare_map_by_scorer(
        enriched, {reg: smoothed_ctr(reg) for reg in regs}, "reg", k
    )
    # An unpartitioned window is safe here: there is only one row per reg value.
    rank_window = Window.orderBy(F.round(f"map_at_{k}", SCORE_DECIMALS).desc(), "reg")
    return results.withColumn("is_best", row_number().over(rank_window) == 1)


def sample_fraction_curve(
    spark: SparkSession,
    folder: str,
    *,
    percents: Sequence[int] = (1, 10, 50, 100),
    holdout: float = HOLDOUT,
    seed: int = SEED,
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP at each display sampling rate, to find the smallest adequate ``fraction``."""
    sample_flags = {
        f"in_{p}": Split(p / 100, holdout, seed).is_sampled() for p in percents
    }
    impressions = (
        Tables(spark, folder)
        .impressions()
        .select(*CLICK_COLUMNS)
        .withColumns(sample_flags)
    )
    largest_split = Split(max(percents) / 100, holdout, seed)
    train, validation = split_train_validation(
        materialize(largest_split.label(impressions))
    )
    in_sample = {percent: col(f"in_{percent}") for percent in percents}

    counts = ad_counts_where(
        train, {str(percent): in_sample[percent] for percent in percents}
    )
    score_exprs = {
        p: when(in_sample[p], smoothed_ctr(reg, f"n_{p}_clicks", f"n_{p}_rows"))
        for p in percents
    }
    results = compare_map_by_scorer(
        lookup(validation, counts, "ad_id"), score_exprs, "sample_percent", k
    )

    size_aggs = {
        percent: [count_if(flag).alias("n_train")]
        for percent, flag in in_sample.items()
    }
    train_displays = train.select("display_id", *sample_flags).distinct()
    curve = aggregate_cases(train_displays, "sample_percent", size_aggs).join(
        results, "sample_percent"
    )
    return curve.withColumnRenamed("n_displays", "n_validation")


@in_small_tasks
def cross_validate_ctr(
    spark: SparkSession,
    folder: str,
    *,
    folds: int = 5,
    seed: int = SEED,
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP for each fold of displays, using CTR scores trained on the other folds."""
    check_at_least("folds", folds, 2)
    impressions = (
        Tables(spark, folder).impressions().withColumn("fold", assign_fold(folds, seed))
    )
    counts = impressions.groupBy("ad_id", "fold").agg(*count_rows_and_clicks())
    ad_window = Window.partitionBy("ad_id")
    out_of_fold_counts = {
        name: F.sum(name).over(ad_window) - col(name) for name in ("n_rows", "n_clicks")
    }
    clicked_ad_counts = counts.withColumns(out_of_fold_counts).filter("n_clicks > 0")
    scores = materialize(clicked_ad_counts.withColumn("score", smoothed_ctr(reg)))

    # Broadcast the scores of the most frequent ads to avoid shuffling their impressions by ad.
    ads_by_frequency = (
        scores.groupBy("ad_id")
        .agg(*sum_counts("n_rows"))
        .orderBy(desc("n_rows"), "ad_id")
    )
    frequent_ads = broadcast(
        materialize(ads_by_frequency.limit(_FREQUENT_FOLD_SCORES // folds))
    )
    frequent_scores = broadcast(scores.join(frequent_ads, "ad_id", "left_semi"))
    scored = union_by_name(
        score_impressions(
            impressions.join(frequent_ads, "ad_id", how),
            score_table,
            on=["ad_id", "fold"],
        )
        for how, score_table in (("left_semi", frequent_scores), ("left_anti", scores))
    )

    # Recompute the fold from the display id instead of carrying it through the shuffle.
    precisions = average_precision(scored, k, unscored=impressions)
    precisions_with_fold = precisions.withColumn("fold", assign_fold(folds, seed))
    return mean_average_precision(precisions_with_fold, k, by=["fold"])


@in_small_tasks
def daily_backtest(
    spark: SparkSession, folder: str, *, reg: float = REG, k: int = CUTOFF
) -> DataFrame:
    """Backtest daily retraining: compute each day's MAP using the CTR of all earlier days.

    A display is dated by its earliest row. ``cold_share`` is the fraction of rows with score 0.
    """
    impressions = materialize(with_display_day(Tables(spark, folder).impressions()))

    # Each ad has one row per day after aggregation, so the window partitions are small.
    prior_days_window = (
        Window.partitionBy("ad_id")
        .orderBy("shown_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = {
        f"{name}_before": F.sum(name).over(prior_days_window)
        for name in ("n_rows", "n_clicks")
    }
    counts = (
        impressions.groupBy("ad_id", "shown_day")
        .agg(*count_rows_and_clicks())
        .withColumns(prior_counts)
    )
    score = smoothed_ctr(reg, "n_clicks_before", "n_rows_before")
    scores = materialize(
        counts.select("ad_id", "shown_day", "n_rows", score.alias("score"))
    )

    # Broadcast scores for hot keys to avoid skew: one task would otherwise sort all of a key's rows.
    join_keys = ["ad_id", "shown_day"]
    frequent_scores = broadcast(
        materialize(scores.orderBy(desc("n_rows")).limit(_FREQUENT_SCORES))
    )
    scored = union_by_name(
        score_impressions(
            impressions.join(frequent_scores, join_keys, how), score_table, on=join_keys
        )
        for how, score_table in (("left_semi", frequent_scores), ("left_anti", scores))
    )
    precisions = average_precision(scored, k, keep=["shown_day"])
    cold_share = expr("sum(if(score = 0, n_rows, 0)) / sum(n_rows) AS cold_share")
    daily_cold_share = scores.groupBy("shown_day").agg(cold_share)
    return mean_average_precision(precisions, k, by=["shown_day"]).join(
        daily_cold_share, "shown_day"
    )


@in_small_tasks
def recency_sweep(
    spark: SparkSession,
    folder: str,
    *,
    half_lives: Sequence[int] = (1, 3, 7, 30),
    last_days: int = 2,
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP on the log's final ``last_days`` days for each time-decay half-life.

    CTR scores are trained on all earlier days. An impression's weight halves for every
    ``half_life_days`` of age, measured from the last training day.
    """
    check_at_least("half_lives", min(half_lives), 1)
    check_at_least("last_days", last_days, 1)
    impressions = materialize(with_display_day(Tables(spark, folder).impressions()))
    last_day = lit(impressions.agg(F.max("shown_day")).first()[0])
    with_age = impressions.withColumn(
        "age", date_diff(last_day, "shown_day") - last_days
    )

    weighted_counts, ctr_exprs = [], {}
    for half_life in half_lives:
        weight = F.pow(lit(0.5), col("age") / half_life)
        weighted_counts.append(F.sum(weight).alias(f"rows_{half_life}"))
        weighted_counts.append(
            F.sum(when(is_click(), weight)).alias(f"clicks_{half_life}")
        )
        ctr = smoothed_ctr(reg, f"clicks_{half_life}", f"rows_{half_life}")
        ctr_exprs[f"score_{half_life}"] = F.round(ctr, SCORE_DECIMALS)
    scores = (
        with_age.filter("age >= 0")
        .groupBy("ad_id")
        .agg(*weighted_counts)
        .withColumns(ctr_exprs)
    )
    scored_validation = lookup(with_age.filter("age < 0"), scores, "ad_id")
    score_exprs = {
        half_life: zeroifnull(f"score_{half_life}") for half_life in half_lives
    }
    return compare_map_by_scorer(scored_validation, score_exprs, "half_life_days", k)
