"""Statistical click models that go beyond per-ad CTR."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slaterank.operators.choice import fit_choice_strengths, build_choice_sets
from slaterank.operators.click_model import (
    CALIBRATION_FRACTION,
    prepare_click_data,
    predict_click_probabilities,
    with_display_context,
)
from slaterank.operators.ctr import ad_counts
from slaterank.operators.prior import fit_beta_prior
from slaterank.operators.ranking import rank_all_ads
from slaterank.operators.splitting import Split
from slaterank.operators.summaries import create_single_row_df
from slaterank.plans.inputs import CLICK_COLUMNS, Tables, in_small_tasks


def click_model_scores(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    weighing_share: float = CALIBRATION_FRACTION,
) -> DataFrame:
    """Rank the ads in each validation display by predicted click probability.

    The model uses ad, attribute and context features. Their weights are fitted on a fraction
    (``weighing_share``) of the training displays, with features computed from the remainder. The
    features are then recomputed from all training displays.
    """
    tables = Tables(spark, folder)
    impressions = split.sample(tables.impressions()).select(*CLICK_COLUMNS)
    enriched = with_display_context(impressions, tables.events())
    train, validation = prepare_click_data(enriched, split, weighing_share)
    scored = predict_click_probabilities(train, validation, tables.profiles())
    return rank_all_ads(
        scored.select("display_id", "ad_id", "probability"), "probability"
    )


@in_small_tasks
def ad_choice_strengths(
    spark: SparkSession, folder: str, *, iterations: int = 10
) -> DataFrame:
    """Score ads with a choice model that adjusts for the number and strength of competing ads."""
    return fit_choice_strengths(
        build_choice_sets(Tables(spark, folder).impressions()), iterations
    )


def fit_ctr_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Beta prior for CTR smoothing, with strength ``alpha + beta`` and mean ``prior_mean``."""
    prior = fit_beta_prior(ad_counts(Tables(spark, folder).impressions()))
    prior_df = create_single_row_df(
        spark, prior, "n_ads bigint, alpha double, beta double"
    )
    return prior_df.withColumn("prior_mean", expr("alpha / (alpha + beta)"))
