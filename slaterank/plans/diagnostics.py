"""Diagnostics for the CTR ranking on validation displays, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, floor, least, lit, when

from slaterank.functions.rates import click_rate, smoothed_ctr, sum_counts
from slaterank.operators import metrics
from slaterank.operators.ctr import ad_counts_by_split
from slaterank.operators.profiles import get_display_context
from slaterank.operators.splitting import Split
from slaterank.parameters import CUTOFF, REG, check_at_least
from slaterank.plans.inputs import Tables
from slaterank.sources.scratch import materialize


def display_average_precision(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Return each validation display's size, first clicked position and average precision."""
    scored = _materialize_scored_validation(Tables(spark, folder), split, reg)
    return metrics.compute_first_hit_ranks(scored).join(
        metrics.average_precision(scored, k), "display_id"
    )


def metrics_by_cutoff(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP, mean reciprocal rank, NDCG and hit rate at every cutoff from 1 to ``k``."""
    return metrics.compute_metrics_by_cutoff(
        _materialize_scored_validation(Tables(spark, folder), split, reg), k
    )


def map_by_segment(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute MAP by display ``size``, by ``platform``, and by how many of the ads are ``cold``."""
    tables = Tables(spark, folder)
    scored = _materialize_scored_validation(tables, split, reg)
    n_rows = count("*")
    n_cold = count_if(col("score") == 0)
    display_buckets = scored.groupBy("display_id").agg(
        when(n_rows > k, f"{k + 1}+").otherwise(n_rows.cast("string")).alias("size"),
        when(n_cold == 0, "none")
        .when(n_cold < n_rows, "some")
        .otherwise("all")
        .alias("cold"),
    )
    platforms = get_display_context(split.validation(tables.events()), "platform")
    segments = (
        metrics.average_precision(scored, k)
        .join(display_buckets, "display_id")
        .join(platforms, "display_id", "left")
        .fillna({"platform": "(none)"})
        .unpivot("ap", ["size", "platform", "cold"], "facet", "segment")
    )
    return metrics.mean_average_precision(segments, k, by=["facet", "segment"])


def score_calibration(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    bands: int = 20,
) -> DataFrame:
    """Check calibration by comparing mean score with validation CTR in equal-width score bins."""
    check_at_least("bands", bands, 1)
    ads = _get_validation_counts(Tables(spark, folder), split, reg)
    # Multiplying before dividing keeps a score on a bin's lower edge, such as 3/20, in that bin.
    scaled = ads.withColumn("scaled_clicks", col("n_train_clicks") * bands)
    bin_index = least(
        floor(smoothed_ctr(reg, "scaled_clicks", "n_train_rows")), lit(bands - 1)
    )
    totals = scaled.groupBy(bin_index.cast("int").alias("band")).agg(
        *sum_counts("n_rows", "n_clicks"),
        expr("sum(score * n_rows) / sum(n_rows) AS mean_score"),
    )
    return totals.withColumn("click_rate", click_rate())


def score_auc(
    spark: SparkSession, folder: str, *, split: Split = Split(), reg: float = REG
) -> DataFrame:
    """Compute the exact ROC AUC and the log loss of the scores on validation impressions."""
    return metrics.compute_auc_and_log_loss(
        _get_validation_counts(Tables(spark, folder), split, reg)
    )


def map_bootstrap_interval(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
    resamples: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute MAP with a bootstrap confidence interval by resampling the validation displays."""
    scored = Tables(spark, folder).scored_validation(split, reg)
    metric_col = f"map_at_{k}"
    precisions = metrics.average_precision(scored, k).withColumnRenamed(
        "ap", metric_col
    )
    return metrics.bootstrap_confidence_interval(
        precisions,
        metric_col,
        resamples=resamples,
        confidence=confidence,
        seed=split.seed,
    )


def _materialize_scored_validation(
    tables: Tables, split: Split, reg: float
) -> DataFrame:
    return materialize(tables.scored_validation(split, reg))


def _get_validation_counts(tables: Tables, split: Split, reg: float) -> DataFrame:
    """Return each validation ad's training ``score`` and validation ``n_rows`` and ``n_clicks``.

    This is sufficient for metrics that do not group by display, and takes one scan and no join.
    """
    ads = ad_counts_by_split(tables.impressions(), split).filter(
        "n_validation_rows > 0"
    )
    scored = ads.withColumn(
        "score", smoothed_ctr(reg, "n_train_clicks", "n_train_rows")
    )
    return scored.withColumnsRenamed(
        {"n_validation_rows": "n_rows", "n_validation_clicks": "n_clicks"}
    )
