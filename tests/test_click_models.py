import math

import numpy as np
import pytest

from slaterank.operators.click_model import predict_click_probabilities
from slaterank.operators.prior import HIGHEST, LOWEST, fit_beta_prior
from slaterank.plans import (
    click_models,
    evaluation,
    evaluation_sql,
    inputs_sql,
    steps_sql,
)
from slaterank.plans.inputs import Tables
from tests.builders import make_edge_case_tables, make_df, write_tables
from tests.compare import assert_ranked, assert_same_rows, query


def log_loss(probability, click):
    return -math.log(probability if click else 1 - probability)


def test_click_model_beats_global_ctr_baseline_on_held_out_rows(spark, medium):
    select = "SELECT display_id, ad_id, click, held_out FROM impressions"
    impressions = query(medium, inputs_sql.statement(inputs_sql.IMPRESSIONS, select))
    validation = [(row[:2], row[2]) for row in impressions if row[3]]
    global_ctr = np.mean([row[2] for row in impressions if not row[3]])

    rows = click_models.click_model_scores(spark, medium).collect()
    assert_same_rows([row[:2] for row in rows], dict(validation))
    assert_ranked(rows, "probability")
    probabilities = {row[:2]: row.probability for row in rows}
    model_loss = sum(log_loss(probabilities[key], click) for key, click in validation)
    assert model_loss < 0.95 * sum(
        log_loss(global_ctr, click) for _, click in validation
    )


def test_held_out_labels_do_not_affect_click_model(spark, awkward, tmp_path):
    held_out = {display for (display,) in query(awkward, steps_sql.VALIDATION_DISPLAYS)}
    tables = make_edge_case_tables()
    tables["ad_impressions"] = [
        (display, ad, 1 if display in held_out else clicked, time)
        for display, ad, clicked, time in tables["ad_impressions"]
    ]
    before, after = (
        click_models.click_model_scores(spark, folder).drop("rank_no").collect()
        for folder in (awkward, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after, before, tolerance=1e-6)


def test_click_in_weight_fitting_rows_increases_ad_lift_at_inference(spark, empty):
    ads_df = make_df(
        spark, "ad_id bigint, n_clicks bigint", [(1, 1), (2, 0)]
    ).selectExpr(
        "*",
        "'mobile' AS platform",
        "'XA' AS country",
        "2 AS display_size",
        "2 AS n_rows",
    )
    train_df = ads_df.selectExpr("*", "true AS weighing")
    predictions_df = predict_click_probabilities(
        train_df, ads_df, Tables(spark, empty).profiles()
    )
    lifts = dict(predictions_df.select("ad_id", "lift_ad_id").collect())
    assert lifts == pytest.approx({1: 0, 2: math.log(3 / 4)})


def test_click_model_handles_training_data_without_clicks(spark, tmp_path):
    folder = write_tables(
        tmp_path, ad_impressions=[(display, 5, 0) for display in range(40)]
    )
    rows = click_models.click_model_scores(spark, folder).collect()
    assert rows and all(0 < row.probability < 0.5 for row in rows)


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(c + alpha, n - c + beta) - log_beta(alpha, beta) for n, c in counts
    )


def sample_click_counts(rates, seed=4):
    rng = np.random.default_rng(seed)
    impression_counts = np.ceil(rng.lognormal(4, 3, len(rates))).astype(int)
    return list(
        zip(impression_counts.tolist(), rng.binomial(impression_counts, rates).tolist())
    )


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param(
            sample_click_counts(np.random.default_rng(5).beta(2, 9, 150)),
            id="varied rates",
        ),
        pytest.param([(100, 20)] * 30, id="one common rate"),
        pytest.param([(50, 0)] * 20 + [(50, 50)] * 5, id="all or nothing"),
        pytest.param([(1, 0)] * 9 + [(1, 1)], id="single rows"),
    ],
)
def test_fitted_prior_maximizes_likelihood(spark, counts):
    prior = fit_beta_prior(make_df(spark, "n_rows bigint, n_clicks bigint", counts))
    assert prior.n_ads == len(counts)
    global_grid = np.geomspace(LOWEST, HIGHEST, 40)
    local_multipliers = np.geomspace(0.98, 1.02, 21)
    alphas = np.clip([*global_grid, *prior.alpha * local_multipliers], LOWEST, HIGHEST)
    betas = np.clip([*global_grid, *prior.beta * local_multipliers], LOWEST, HIGHEST)
    max_log_likelihood = max(
        log_likelihood(counts, alpha, beta) for alpha in alphas for beta in betas
    )
    assert log_likelihood(counts, prior.alpha, prior.beta) >= max_log_likelihood - 1e-6


def test_fitted_prior_recovers_true_beta_parameters(spark, tmp_path):
    rng = np.random.default_rng(6)
    rates = rng.beta(2, 6, 600)
    rows = [
        (1, ad, int(rng.random() < rate))
        for ad, rate in enumerate(rates)
        for _ in range(40)
    ]
    prior = click_models.fit_ctr_prior(
        spark, write_tables(tmp_path, ad_impressions=rows)
    ).first()
    assert prior.n_ads == 600 and prior.prior_mean == pytest.approx(0.25, abs=0.015)
    assert prior.alpha + prior.beta == pytest.approx(8, rel=0.2)


@pytest.mark.parametrize("clicked, n_ads", [([], 0), ([0, None], 2), ([1, 1], 2)])
def test_prior_is_null_unless_both_classes_are_present(spark, tmp_path, clicked, n_ads):
    rows = [(1, ad, label) for ad, label in enumerate(clicked)]
    folder = write_tables(tmp_path, ad_impressions=rows)
    assert click_models.fit_ctr_prior(spark, folder).collect() == [
        (n_ads, None, None, None)
    ]


def test_leaderboard_matches_individual_scorers(spark, awkward):
    leaderboard = {
        row.scorer: row
        for row in evaluation.scorer_leaderboard(spark, awkward).collect()
    }
    ((n_displays, ctr_map, neighbours_map, _, _),) = query(
        awkward, evaluation_sql.FALLBACK_WINS_AND_LOSSES
    )
    assert {row.n_displays for row in leaderboard.values()} == {n_displays}
    assert leaderboard["ctr"].map_at_12 == pytest.approx(ctr_map)
    assert leaderboard["neighbours"].map_at_12 == pytest.approx(neighbours_map)
    scored_rows = query(awkward, steps_sql.SCORED_IMPRESSIONS)
    assert leaderboard["ctr"].row_coverage == pytest.approx(
        np.mean([row[3] > 0 for row in scored_rows])
    )
    coverage = {scorer: row.ad_coverage for scorer, row in leaderboard.items()}
    assert 0 < coverage["als"] <= coverage["ctr"] < coverage["neighbours"]


def test_blend_map_is_comparable_to_best_scorer(spark, medium):
    results = {
        row.scorer: row for row in evaluation.blend_scorers(spark, medium).collect()
    }
    blend = results.pop("blend")
    assert set(results) == {"ctr", "neighbours", "als"} and blend.weight is None
    assert results["ctr"].weight + results["neighbours"].weight > abs(
        results["als"].weight
    )
    assert blend.map_at_12 > max(row.map_at_12 for row in results.values()) - 0.005


def test_blend_learns_to_weight_accurate_scorers(spark, tmp_path):
    # The highest ad ID is always clicked, so only a learned weight can beat the ad ID tie-breaker.
    rows = [(display, ad, int(ad == 3)) for display in range(200) for ad in (1, 2, 3)]
    rows += [(None, 1, 1), (5, None, 1), (5, 1, None), (5, 1, 2)]
    results = evaluation.blend_scorers(
        spark, write_tables(tmp_path, ad_impressions=rows)
    ).collect()
    expected = {"ctr": 1, "neighbours": 1, "als": 1 / 3, "blend": 1}
    assert {row.scorer: row.map_at_12 for row in results} == pytest.approx(expected)


@pytest.mark.parametrize(
    "job", [evaluation.scorer_leaderboard, evaluation.blend_scorers]
)
def test_every_scorer_is_reported_for_empty_input(spark, empty, job):
    rows = job(spark, empty).collect()
    assert len(rows) >= 3 and {(row.n_displays, row.map_at_12) for row in rows} == {
        (0, None)
    }
