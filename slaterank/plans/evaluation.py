"""Offline evaluation jobs: split the click log, train scorers, rank ads and compute metrics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from slaterank.functions.rates import is_click, sum_counts
from slaterank.operators.click_model import (
    CALIBRATION_FRACTION,
    fit_logistic,
    is_calibration_sample,
)
from slaterank.operators.ctr import ad_counts, scores_from_counts
from slaterank.operators.factorization import (
    AlsSettings,
    completed_rating_means,
    fit_factors,
    compute_training_rmse,
)
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.metrics import (
    average_precision,
    bootstrap_confidence_interval,
    compare_map_by_scorer,
    mean_average_precision,
)
from slaterank.operators.neighbours import impute_scores_from_neighbours
from slaterank.operators.ranking import (
    collect_ranked_items,
    score_impressions,
    rank_top_k_impressions,
)
from slaterank.operators.ratings import rating_counts
from slaterank.operators.splitting import Split, keep_displays
from slaterank.operators.summaries import union_with_labels, combine_summary_columns
from slaterank.parameters import (
    CUTOFF,
    HOLDOUT,
    NEIGHBOURS,
    REG,
    SCORE_DECIMALS,
    SEED,
    check_at_least,
)
from slaterank.plans.console import PREVIEW_ROWS, Console
from slaterank.plans.inputs import RawFeeds, Tables
from slaterank.session import run_concurrently
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import publish

_SCORERS = ("ctr", "neighbours", "als")


def evaluate_ctr(
    spark: SparkSession,
    folder: str,
    *,
    fraction: float = 1.0,
    reg: float = REG,
    holdout: float = HOLDOUT,
    seed: int = SEED,
    k: int = CUTOFF,
    quiet: bool = False,
) -> DataFrame:
    """Compute validation MAP for ranking by smoothed CTR, using the raw click feed.

    ``map_lowest_first`` is the MAP of the reversed ranking. The gap between the two indicates how
    predictive the scores are.
    """
    check_at_least("reg", reg, 0)
    console = Console(quiet)
    split = Split(fraction, holdout, seed)
    counts, validation = RawFeeds(spark, folder).counts_and_validation(split)
    scored = score_impressions(validation, scores_from_counts(counts, reg))
    score_exprs = {"highest_first": col("score"), "lowest_first": -col("score")}
    result = average_precision(scored, k, scorings=score_exprs).agg(
        count("*").alias("n_displays"),
        avg("highest_first").alias(f"map_at_{k}"),
        avg("lowest_first").alias("map_lowest_first"),
    )
    return console.report("Click-through ranking", result)


def evaluate_neighbours(
    spark: SparkSession,
    folder: str,
    *,
    fraction: float = 1.0,
    reg: float = REG,
    holdout: float = 0.01,
    seed: int = SEED,
    k: int = CUTOFF,
    n: int = NEIGHBOURS,
    descending: bool = True,
    quiet: bool = False,
) -> DataFrame:
    """Compute MAP with the CTR of cold-start ads imputed from similar ads.

    Reads the raw click and catalogue feeds. ``map_no_fallback`` scores cold-start ads as 0
    instead, and ``mean_score`` is averaged over validation rows.
    """
    console = Console(quiet)
    split = Split(fraction, holdout, seed)
    scored = _score_raw_feeds_with_fallback(RawFeeds(spark, folder), split, reg, n)
    console.preview("Ranked displays", _preview_rankings(scored, k, descending))

    score_exprs = {
        name: _signed_score(name, descending) for name in ("score", "plain_score")
    }
    metrics = average_precision(scored, k, scorings=score_exprs).agg(
        count("*").alias("n_displays"),
        avg("score").alias(f"map_at_{k}"),
        avg("plain_score").alias("map_no_fallback"),
    )
    result = combine_summary_columns(
        metrics, scored.agg(avg("exact_score").alias("mean_score"))
    )
    return console.report("Click-through ranking with similar-ad fallback", result)


def ranked_display_lists(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(holdout=0.01),
    reg: float = REG,
    n: int = NEIGHBOURS,
    quiet: bool = False,
) -> DataFrame:
    """Return all ranked ads and labels for each validation display of ``evaluate_neighbours``.

    ``first_hit`` is the position of the first clicked ad, or null if the display has no click.
    """
    scored = _score_raw_feeds_with_fallback(RawFeeds(spark, folder), split, reg, n)
    Console(quiet).preview(
        "Ranked displays", _preview_rankings(scored, CUTOFF, descending=True)
    )
    return collect_ranked_items(scored)


def evaluate_als(
    spark: SparkSession,
    folder: str,
    *,
    fraction: float = 1.0,
    holdout: float = HOLDOUT,
    seed: int = SEED,
    k: int = CUTOFF,
    als: AlsSettings = AlsSettings(),
    descending: bool = True,
    quiet: bool = False,
) -> DataFrame:
    """Compute MAP for ranking ads by their mean rating in the ALS-completed matrix.

    Reads the raw click and event feeds. Also reports the training rating count and RMSE.
    """
    console = Console(quiet)
    split = Split(fraction, holdout, seed)
    raw_feeds = RawFeeds(spark, folder)
    sampled = split.sample(raw_feeds.impressions())
    clicked_or_held_out = materialize(sampled.filter(is_click() | split.is_held_out()))
    ratings = materialize(
        rating_counts(split.train(clicked_or_held_out), raw_feeds.events())
    )
    factors = fit_factors(ratings, als)
    scores = materialize(completed_rating_means(ratings, factors))
    scored = score_impressions(split.validation(clicked_or_held_out), scores)
    console.preview("Ranked displays", _preview_rankings(scored, k, descending))

    precisions = average_precision(
        scored, k, scorings={"ap": _signed_score("score", descending)}
    )
    result = combine_summary_columns(
        mean_average_precision(precisions, k), compute_training_rmse(ratings, factors)
    )
    columns = ["n_displays", "n_ratings", "train_rmse", f"map_at_{k}"]
    return console.report("Factorization ranking", result.select(*columns))


def evaluate_on_delivery(
    spark: SparkSession,
    folder: str,
    *,
    delivery: str | None = None,
    scores: str | None = None,
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Evaluate the serving scores on a later delivery once its click labels are available.

    Unlike a random split, this captures ad churn: ``unscored_share`` is the fraction of rows
    whose ad has no score. See ``rank_new_displays`` for ``delivery`` and ``scores``.
    """
    ad_scores = (
        Tables(spark, folder).serving_scores(scores, reg).select("ad_id", "score")
    )
    impressions = RawFeeds(spark, delivery or folder).impressions()
    scored = materialize(lookup(impressions, ad_scores, "ad_id"))
    return combine_summary_columns(
        mean_average_precision(average_precision(scored.fillna({"score": 0.0}), k), k),
        scored.agg(avg(col("score").isNull().cast("int")).alias("unscored_share")),
    )


def refresh_scores(
    spark: SparkSession,
    folder: str,
    *,
    delivery: str | None = None,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Retrain the CTR scores with a new delivery and promote them only if MAP improves.

    The ``current`` model is trained on the log in ``folder``. The ``candidate`` also uses the
    training displays of the click feed in ``delivery`` (default: ``folder``). The model with the
    higher MAP on the delivery's validation displays is published as ``serving_scores``; a tie
    keeps the current model.
    """
    historical_counts, (new_counts, validation) = run_concurrently(
        spark,
        lambda: materialize(ad_counts(Tables(spark, folder).impressions())),
        partial(RawFeeds(spark, delivery or folder).counts_and_validation, split),
    )
    updated_counts = (
        union_by_name([historical_counts, new_counts])
        .groupBy("ad_id")
        .agg(*sum_counts("n_rows", "n_clicks"))
    )
    models = {
        "current": scores_from_counts(historical_counts, reg),
        "candidate": materialize(scores_from_counts(updated_counts, reg)),
    }

    def evaluate_model(scores: DataFrame) -> DataFrame:
        precisions = average_precision(score_impressions(validation, scores), k)
        scored_ad_count = scores.agg(count("*").alias("n_ads"))
        return combine_summary_columns(
            scored_ad_count, mean_average_precision(precisions, k)
        )

    results = materialize(
        union_with_labels(
            "model", {name: evaluate_model(models[name]) for name in models}
        )
    )
    map_by_model = dict(results.select("model", zeroifnull(f"map_at_{k}")).collect())
    best_model = (
        "candidate"
        if map_by_model["candidate"] > map_by_model["current"] + 1e-9
        else "current"
    )
    publish(models[best_model], output_folder(spark, output), "serving_scores")
    return results.withColumn("in_service", col("model") == best_model)


def compare_ctr_and_neighbours(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    n: int = NEIGHBOURS,
) -> DataFrame:
    """Compare MAP with and without the similar-ad fallback, and count better and worse displays."""
    gain = col("gain")
    return _compute_fallback_gains(Tables(spark, folder), split, reg, k, n).agg(
        count("*").alias("n_displays"),
        avg("plain").alias("map_plain"),
        avg("fallback").alias("map_fallback"),
        count_if(gain > 1e-9).alias("n_better"),
        count_if(gain < -1e-9).alias("n_worse"),
    )


def fallback_gain_interval(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    n: int = NEIGHBOURS,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the fallback's MAP ``gain`` with a paired bootstrap confidence interval.

    Resampling per-display differences cancels the noise common to both rankings, so this is
    much tighter than comparing their separate intervals.
    """
    gains = _compute_fallback_gains(Tables(spark, folder), split, reg, k, n)
    return bootstrap_confidence_interval(
        gains, "gain", confidence=confidence, seed=split.seed
    )


def scorer_leaderboard(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    n: int = NEIGHBOURS,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compare the CTR, similar-ad and ALS scorers on the same split.

    In addition to MAP, ``ad_coverage`` and ``row_coverage`` report the fractions of validation ads
    and impressions for which each scorer has a non-null score.
    """
    tables = Tables(spark, folder)
    counts, validation = tables.counts_and_validation(split)
    scores = _run_all_scorers(tables, split.train, counts, validation, reg, n, als)
    score_exprs = {name: zeroifnull(name) for name in _SCORERS}
    map_metrics = compare_map_by_scorer(
        lookup(validation, scores, "ad_id"), score_exprs, "scorer", k
    )

    validation_ads = validation.groupBy("ad_id").count().join(scores, "ad_id", "left")
    has_score = col("score").isNotNull().cast("int")
    coverage = (
        validation_ads.unpivot("count", list(_SCORERS), "scorer", "score")
        .groupBy("scorer")
        .agg(
            avg(has_score).alias("ad_coverage"),
            (F.sum(has_score * col("count")) / F.sum("count")).alias("row_coverage"),
        )
    )
    return map_metrics.join(coverage, "scorer", "left")


def blend_scorers(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    n: int = NEIGHBOURS,
    als: AlsSettings = AlsSettings(),
    weighing_share: float = CALIBRATION_FRACTION,
) -> DataFrame:
    """Fit a linear blend of the three scorers and compare its validation MAP with theirs.

    Each scorer's ``weight`` is fitted by logistic regression on a calibration sample
    (``weighing_share`` of the training displays), using scorers trained on the remainder. The
    scorers used for evaluation are trained on all training displays. The ``blend`` row is their
    weighted sum and has a null weight.
    """
    tables = Tables(spark, folder)
    is_calibration = is_calibration_sample(weighing_share, split.seed)
    counts, validation = tables.counts_and_validation(split)
    calibration_counts = materialize(
        ad_counts(split.train(tables.impressions()).filter(is_calibration))
    )

    def filter_base_train(df: DataFrame) -> DataFrame:
        return split.train(df).filter(~is_calibration)

    def with_scores(
        df: DataFrame, train_filter: Callable, train_counts: DataFrame
    ) -> DataFrame:
        scores = _run_all_scorers(tables, train_filter, train_counts, df, reg, n, als)
        return lookup(df, scores, "ad_id").fillna(0.0, list(_SCORERS))

    scored_calibration, scored_validation = run_concurrently(
        spark,
        partial(
            with_scores,
            calibration_counts,
            filter_base_train,
            ad_counts(filter_base_train(tables.impressions())),
        ),
        partial(with_scores, validation, split.train, counts),
    )
    blend = fit_logistic(scored_calibration, _SCORERS)
    score_exprs = {**{name: col(name) for name in _SCORERS}, "blend": blend.log_odds()}
    weights = map_from_arrays(
        lit(list(blend.weights)), lit(list(blend.weights.values()))
    )
    return compare_map_by_scorer(scored_validation, score_exprs, "scorer", k).select(
        "scorer", weights[col("scorer")].alias("weight"), "n_displays", f"map_at_{k}"
    )


def _score_raw_feeds_with_fallback(
    delivery: RawFeeds, split: Split, reg: float, n: int
) -> DataFrame:
    """Run ``_score_with_fallback`` on a delivery's raw feeds and materialize the result."""
    check_at_least("reg", reg, 0)
    (counts, validation), profiles = run_concurrently(
        delivery.spark,
        partial(delivery.counts_and_validation, split),
        lambda: materialize(delivery.profiles()),
    )
    return materialize(
        _score_with_fallback(validation, scores_from_counts(counts, reg), profiles, n)
    )


def _signed_score(score: str, descending: bool) -> Column:
    return col(score) if descending else -col(score)


def _preview_rankings(scored: DataFrame, k: int, descending: bool) -> DataFrame:
    """Return the top ``k`` ads and labels for the displays with the lowest ids."""
    preview_ids = (
        scored.select("display_id").distinct().orderBy("display_id").limit(PREVIEW_ROWS)
    )
    ranked = rank_top_k_impressions(
        keep_displays(scored, preview_ids), k, descending=descending
    )
    return collect_ranked_items(ranked, descending).orderBy("display_id")


def _score_with_fallback(
    validation: DataFrame, ctr_scores: DataFrame, profiles: DataFrame, n: int
) -> DataFrame:
    """Add ``exact_score`` and the ranking keys ``score`` and ``plain_score`` to validation rows."""
    scores = impute_scores_from_neighbours(ctr_scores, profiles, n, needed=validation)
    rounded_score = F.round("score", SCORE_DECIMALS)
    variants = scores.select(
        "ad_id",
        col("score").alias("exact_score"),
        rounded_score.alias("score"),
        when(col("n_neighbours") == 0, rounded_score).alias("plain_score"),
    )
    return lookup(validation, variants, "ad_id").fillna(0.0, variants.columns[1:])


def _compute_fallback_gains(
    tables: Tables, split: Split, reg: float, k: int, n: int
) -> DataFrame:
    """Compute ``plain`` and ``fallback`` AP, and the resulting ``gain``, per validation display."""
    counts, validation = tables.counts_and_validation(split)
    ctr_scores = materialize(scores_from_counts(counts, reg))
    scored = _score_with_fallback(validation, ctr_scores, tables.profiles(), n)
    score_exprs = {"plain": col("plain_score"), "fallback": col("score")}
    precisions = average_precision(scored, k, scorings=score_exprs)
    return precisions.withColumn("gain", col("fallback") - col("plain"))


def _run_all_scorers(
    tables: Tables,
    train_filter: Callable[[DataFrame], DataFrame],
    counts: DataFrame,
    needed: DataFrame,
    reg: float,
    n: int,
    als: AlsSettings,
) -> DataFrame:
    """Return one row per scored ad and one column per scorer, with nulls for missing scores.

    ``train_filter`` restricts a log to the training displays. ``counts`` holds the precomputed
    ``ad_counts`` of their impressions, so only clicked impressions are read here.
    """

    def compute_ctr_and_neighbour_scores() -> DataFrame:
        ctr_scores = materialize(scores_from_counts(counts, reg))
        scores = impute_scores_from_neighbours(ctr_scores, tables.profiles(), n, needed)
        ctr = when(col("n_neighbours") == 0, col("score"))
        imputed = F.round("score", SCORE_DECIMALS)
        return materialize(
            scores.select("ad_id", ctr.alias("ctr"), imputed.alias("neighbours"))
        )

    def compute_als_scores() -> DataFrame:
        ratings = materialize(
            rating_counts(
                train_filter(tables.impressions()), train_filter(tables.events())
            )
        )
        mean_ratings = completed_rating_means(ratings, fit_factors(ratings, als))
        return mean_ratings.select("ad_id", col("score").alias("als"))

    scores = union_by_name(
        run_concurrently(
            tables.spark, compute_ctr_and_neighbour_scores, compute_als_scores
        )
    )
    return materialize(
        scores.groupBy("ad_id").agg(*[F.max(name).alias(name) for name in _SCORERS])
    )
