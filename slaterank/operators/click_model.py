"""Logistic regression models for an impression's click probability.

Ad, document and campaign ids are too high-cardinality for one coefficient each. Instead, each is
target-encoded as its *lift*: the log ratio of observed clicks to the clicks expected from its
display sizes. Lifts are simple aggregates, combined by a regression on ten features per impression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    when,
    zeroifnull,
)

from slaterank.functions.rates import (
    clip_probability,
    count_rows_and_clicks,
    sum_counts,
)
from slaterank.functions.sampling import is_drawn
from slaterank.operators.joins import lookup
from slaterank.operators.profiles import ATTRIBUTES, get_display_context
from slaterank.operators.splitting import Split
from slaterank.parameters import SEED, check_fraction
from slaterank.sources.scratch import materialize

# Fraction of training displays used to fit the weights. During fitting, features are computed from
# the remaining training displays to avoid target leakage.
CALIBRATION_FRACTION = 0.25

_LIFT_PRIOR_CLICKS = 3.0
_AD_GROUPS = [("ad_id",), *[(name,) for name in ATTRIBUTES]]
_CONTEXT_COLUMNS = ("platform", "country")
_CONTEXT_GROUPS = [("advertiser_id", name) for name in _CONTEXT_COLUMNS]


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, clipped to lie strictly between 0 and 1."""
        return clip_probability(1 / (1 + exp(-self.log_odds())))


def is_calibration_sample(
    fraction: float = CALIBRATION_FRACTION, seed: int = SEED
) -> Column:
    check_fraction("weighing_share", fraction)
    return is_drawn(fraction, "weigh", seed)


def fit_logistic(counts: DataFrame, feature_cols: Sequence[str]) -> LogisticModel:
    """Fit a logistic regression of ``n_clicks`` out of ``n_rows`` on numeric feature columns.

    Returns an intercept-only model if either class is missing.
    """
    counts = materialize(counts.select(*feature_cols, "n_rows", "n_clicks"))
    n_rows, n_clicks = counts.agg(*sum_counts("n_rows", "n_clicks")).first()
    if n_clicks in (0, n_rows):
        log_odds = math.log((n_clicks + 1) / (n_rows - n_clicks + 1))
        return LogisticModel(log_odds, dict.fromkeys(feature_cols, 0.0))
    examples = counts.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        expr("stack(2, 1D, n_clicks, 0D, n_rows - n_clicks) AS (label, weight)"),
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
    model = regression.fit(examples.filter("weight > 0"))
    weights = dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    return LogisticModel(model.intercept, weights)


def with_display_context(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Add each impression's ``display_size`` and its display's platform and country."""
    sizes = impressions.groupBy("display_id").agg(count("*").alias("display_size"))
    context = get_display_context(events, *_CONTEXT_COLUMNS)
    return lookup(impressions, sizes.join(context, "display_id", "left"), "display_id")


def prepare_click_data(
    impressions: DataFrame, split: Split, weighing_share: float = CALIBRATION_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Aggregate the output of ``with_display_context`` in one pass and materialize the result.

    Returns the training counts by ad, context, display size and calibration flag (``weighing``),
    and each validation display's distinct ads, without their labels.
    """
    split_exprs = {
        "held_out": when(split.is_held_out(), col("display_id")),
        "weighing": is_calibration_sample(weighing_share, split.seed),
    }
    group_cols = ["ad_id", *_CONTEXT_COLUMNS, "display_size"]
    grouped = impressions.withColumns(split_exprs).groupBy(*split_exprs, *group_cols)
    counts = materialize(grouped.agg(*count_rows_and_clicks()))
    validation_ads = counts.filter("held_out IS NOT NULL").selectExpr(
        "held_out AS display_id", *group_cols
    )
    return counts.filter("held_out IS NULL").drop("held_out"), validation_ads


def predict_click_probabilities(
    train: DataFrame, candidates: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Fit a model on ``train`` and add features and a click ``probability`` to ``candidates``.

    Both inputs come from ``prepare_click_data``. Inference uses lifts from all training rows.
    """
    sum_exprs = {"n_clicks": "n_clicks", "expected": "n_rows / display_size"}
    totals = train.groupBy("ad_id", *_CONTEXT_COLUMNS, "weighing").agg(
        *[expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items()]
    )
    totals = materialize(totals.join(profiles, "ad_id", "full"))
    ad_lifts = {
        group_cols: _compute_lifts(totals, group_cols) for group_cols in _AD_GROUPS
    }
    ad_features = materialize(
        _with_lifts(totals.select("ad_id", *ATTRIBUTES).distinct(), ad_lifts)
    )
    context_lifts = {
        group_cols: _compute_lifts(totals, group_cols) for group_cols in _CONTEXT_GROUPS
    }

    lift_cols = [
        _lift_column_name(group_cols) for group_cols in _AD_GROUPS + _CONTEXT_GROUPS
    ]
    size_features = {
        "log_size": log("display_size"),
        "inverse_size": 1 / col("display_size"),
    }

    def with_features(df: DataFrame, lift_field: str) -> DataFrame:
        enriched = _with_lifts(lookup(df, ad_features, "ad_id"), context_lifts)
        return enriched.withColumns(
            {name: zeroifnull(col(name)[lift_field]) for name in lift_cols}
            | size_features
        )

    model = fit_logistic(
        with_features(train.filter("weighing"), "weighed"), [*lift_cols, *size_features]
    )
    return with_features(candidates, "served").withColumn(
        "probability", model.probability()
    )


def _lift_column_name(group_cols: Sequence[str]) -> str:
    return "_".join(["lift", *group_cols])


def _compute_lifts(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's lift for fitting (``weighed``) and for inference (``served``)."""

    def build_lift_sql(condition: str) -> str:
        clicks, expected = (
            f"(sum(if({condition}, {name}, 0)) + {_LIFT_PRIOR_CLICKS}D)"
            for name in ("n_clicks", "expected")
        )
        return f"ln({clicks} / {expected})"

    lift_struct = expr(
        f"({build_lift_sql('NOT weighing')} AS weighed, {build_lift_sql('true')} AS served)"
    )
    return totals.groupBy(*group_cols).agg(
        lift_struct.alias(_lift_column_name(group_cols))
    )


def _with_lifts(df: DataFrame, lifts: Mapping[Sequence[str], DataFrame]) -> DataFrame:
    for join_keys, lift_table in lifts.items():
        df = lookup(df, lift_table, join_keys)
    return df
