"""Compare the matrix factorization models with dense NumPy computations on the same ratings."""

from collections import Counter, defaultdict
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from slaterank.operators import factorization
from slaterank.operators.factorization import AlsSettings
from slaterank.operators.splitting import Split
from slaterank.plans import (
    evaluation,
    factor_models,
    inputs_sql,
    loading,
    steps,
    steps_sql,
)
from slaterank.plans.inputs import Tables
from slaterank.session import run_concurrently
from slaterank.sources import feeds
from slaterank.sources.scratch import materialize
from slaterank.sources.stored import StoredTable
from tests.builders import make_edge_case_tables, write_tables
from tests.compare import assert_ranked, assert_same_rows, query, compute_pairwise_auc


def rating_counts(folder, ratings_cte=inputs_sql.RATINGS):
    select = "SELECT uuid, ad_id FROM ratings"
    return Counter(
        query(folder, inputs_sql.statement(inputs_sql.IMPRESSIONS, ratings_cte, select))
    )


def vectors(factors_df):
    rows = factors_df.collect()
    user_factors = {
        row.entity: np.array(row.factors) for row in rows if row.kind == "user"
    }
    return user_factors, {
        int(row.entity): np.array(row.factors) for row in rows if row.kind == "ad"
    }


def rmse(counts, user_factors, ad_factors):
    return np.sqrt(
        np.mean(
            [
                (1 - user_factors[user] @ ad_factors[ad]) ** 2
                for user, ad in counts.elements()
            ]
        )
    )


def compute_ad_means(counts, user_factors, ad_factors):
    """Return each ad's mean rating over all users, using predictions for unobserved pairs."""
    return {
        ad: np.mean(
            [
                r
                for u in user_factors
                for r in [1] * counts[u, ad] or [user_factors[u] @ ad_factors[ad]]
            ]
        )
        for ad in ad_factors
    }


def run_jobs_concurrently(spark, folder, *jobs):
    """Collect each job's rows. Jobs run concurrently because a fit mostly waits on small stages."""
    return run_concurrently(
        spark, *[lambda job=job: job(spark, folder).collect() for job in jobs]
    )


@pytest.fixture(scope="module")
def trained(spark, awkward):
    """Return the rating counts, user factors and ad factors for the edge-case training split."""
    return rating_counts(awkward, inputs_sql.TRAIN_RATINGS), *vectors(
        steps.als_fit(spark, awkward)
    )


@pytest.mark.parametrize("implicit", [False, True], ids=["explicit", "implicit"])
def test_user_factors_minimize_regularized_loss(spark, awkward, implicit):
    settings = AlsSettings(
        rank=3, iterations=2, reg_param=0.05, implicit=implicit, alpha=4.0
    )
    ratings_df = Tables(spark, awkward).ratings()
    model = factorization.fit_factors(ratings_df, settings)
    counts, (user_factors, ad_factors) = rating_counts(awkward), vectors(
        model.as_table()
    )
    assert (set(user_factors), set(ad_factors)) == tuple(map(set, zip(*counts)))
    ad_matrix = np.array(list(ad_factors.values()))
    for user, vector in user_factors.items():
        user_counts = np.array([counts[user, ad] for ad in ad_factors])
        weights = 1 + 4 * np.log2(1 + user_counts) if implicit else user_counts
        ridge = 0.05 * (
            np.count_nonzero(user_counts) if implicit else user_counts.sum()
        )
        weighted = ad_matrix.T * weights
        expected = np.linalg.solve(
            weighted @ ad_matrix + ridge * np.eye(3), weighted @ (user_counts > 0)
        )
        assert vector == pytest.approx(expected, abs=1e-4)


def test_fit_has_low_rmse_and_is_independent_of_partitioning(spark, small, configure):
    ratings_df = Tables(spark, small).ratings()
    fitted = factorization.fit_factors(ratings_df)
    assert rmse(rating_counts(small), *vectors(fitted.as_table())) < 0.1

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    refitted = factorization.fit_factors(materialize(ratings_df.repartition(5)))
    score_dfs = (
        factorization.completed_rating_means(ratings_df, model)
        for model in (fitted, refitted)
    )
    assert_same_rows(*(df.collect() for df in score_dfs))


def test_published_factors_fit_ratings(spark, awkward):
    factors_df = factor_models.als_factors(spark, awkward)
    counts = rating_counts(awkward)
    assert rmse(counts, *vectors(factors_df)) < 0.1
    totals = Counter(
        key for u, ad in counts.elements() for key in [("user", u), ("ad", str(ad))]
    )
    assert {
        (row.kind, row.entity): row.n_ratings for row in factors_df.collect()
    } == totals


def test_published_scores_match_mean_ratings_from_published_factors(
    spark, awkward, tmp_path
):
    scores = factor_models.als_ad_scores(spark, awkward, output=str(tmp_path)).collect()
    counts = rating_counts(awkward)
    user_factors, ad_factors = vectors(
        StoredTable(spark, str(tmp_path / "als_factors")).read()
    )
    assert {row.ad_id: row.score for row in scores} == pytest.approx(
        compute_ad_means(counts, user_factors, ad_factors)
    )
    for row in scores:
        assert row.n_predicted == sum(
            (user, row.ad_id) not in counts for user in user_factors
        )


def test_new_users_are_folded_into_published_model(spark, tmp_path):
    tables = make_edge_case_tables()
    del tables["display_events"][40:]
    folder = write_tables(tmp_path / "in", **tables)
    user_factors, ad_factors = vectors(
        factor_models.als_factors(spark, folder, output=str(tmp_path))
    )
    clicks = inputs_sql.typed(feeds.CLICKS)
    events = inputs_sql.typed(feeds.EVENTS)
    statement = f"""SELECT uuid, ad_id FROM {clicks} JOIN {events} USING (display_id)
                    WHERE clicked = 1"""
    clicked_factors_by_user = defaultdict(list)
    expected = []
    for user, ad in query(folder, statement):
        if user is not None and user not in user_factors and ad in ad_factors:
            clicked_factors_by_user[user].append(ad_factors[ad])
    for user, factors in clicked_factors_by_user.items():
        matrix, n = np.array(factors), len(factors)
        vector = np.linalg.solve(
            matrix.T @ matrix + 0.01 * n * np.eye(5), matrix.sum(axis=0)
        )
        expected += [
            (user, i, weight, n) for i, weight in enumerate(vector.tolist(), 1)
        ]

    model_path = str(tmp_path / "als_factors")
    assert expected
    new_factors_df = factor_models.fold_in_new_users(spark, folder, model=model_path)
    assert_same_rows(new_factors_df.collect(), expected)
    with pytest.raises(ValueError, match="rank 5"):
        factor_models.fold_in_new_users(
            spark, folder, model=model_path, als=AlsSettings(rank=3)
        )


def test_predicts_held_out_pairs_with_known_user_and_ad(spark, awkward, trained):
    counts, user_factors, ad_factors = trained
    select = "SELECT DISTINCT uuid, ad_id FROM impressions JOIN display_events USING (display_id)"
    held_out_pairs = query(
        awkward,
        inputs_sql.statement(inputs_sql.IMPRESSIONS, f"{select} WHERE held_out"),
    )
    expected = [
        (
            user,
            ad,
            user_factors[user].tolist(),
            ad_factors[ad].tolist(),
            float(user_factors[user] @ ad_factors[ad]),
        )
        for user, ad in held_out_pairs
        if user in user_factors and ad in ad_factors and (user, ad) not in counts
    ]
    assert_same_rows(
        factor_models.als_predict_pairs(spark, awkward).collect(), expected, 1e-4
    )


def test_matrix_completion_steps_use_same_model(spark, awkward, trained):
    counts, user_factors, ad_factors = trained
    expected_ratings = [(user, ad, 1.0, True) for user, ad in counts.elements()] + [
        (user, ad, float(user_factors[user] @ ad_factors[ad]), False)
        for user, ad in query(awkward, steps_sql.SHOWN_BUT_UNRATED)
        if user in user_factors and ad in ad_factors
    ]
    jobs = steps.completed_ratings, steps.mean_rating_per_ad, steps.als_scores
    actual_ratings, actual_means, scores = run_jobs_concurrently(spark, awkward, *jobs)
    assert_same_rows(actual_ratings, expected_ratings, 1e-4)
    ratings_by_ad = {
        ad: [row[2] for row in expected_ratings if row[1] == ad] for ad in ad_factors
    }
    full_matrix_counts = {
        ad: sum(counts[user, ad] or 1 for user in user_factors) for ad in ad_factors
    }
    expected_means = [
        (
            ad,
            full_matrix_counts[ad],
            float(mean),
            len(ratings_by_ad[ad]),
            float(np.mean(ratings_by_ad[ad])),
        )
        for ad, mean in compute_ad_means(*trained).items()
    ]
    assert_same_rows(actual_means, expected_means, 1e-4)
    assert dict(scores) == pytest.approx(compute_ad_means(*trained), abs=1e-4)


def compute_validation_map(folder, scores, impressions_cte=inputs_sql.IMPRESSIONS):
    """Return the number of validation displays and their MAP for the given ad scores."""
    values = ", ".join(f"({ad}, {score}::DOUBLE)" for ad, score in scores.items())
    statement = inputs_sql.statement(
        impressions_cte,
        f"means(ad_id, mean) AS (VALUES {values})",
        """scored AS (SELECT 0 AS variant, *, coalesce(mean, 0) AS score
                      FROM impressions LEFT JOIN means USING (ad_id) WHERE held_out)""",
        inputs_sql.PRECISIONS,
        "SELECT count(*), avg(ap) FROM precisions",
    )
    return query(folder, statement)[0]


def test_parameter_search_reports_metrics_for_each_model(spark, awkward, trained):
    n_displays, expected_map = compute_validation_map(
        awkward, compute_ad_means(*trained)
    )
    rows = factor_models.als_parameter_search(spark, awkward).collect()
    results = {row[:2]: row[2:] for row in rows}
    assert set(results) == {(5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)}
    assert results[5, 0.01] == pytest.approx(
        (n_displays, rmse(*trained), expected_map), abs=1e-4
    )
    assert all(results[rank, 0.01][1] < results[rank, 0.1][1] < 0.2 for rank in (5, 10))


def test_evaluate_als_fits_on_raw_training_clicks(spark, awkward, capsys):
    statement = inputs_sql.statement(
        inputs_sql.impressions(inputs_sql.typed(feeds.CLICKS)),
        f"""SELECT count(DISTINCT display_id) FILTER (held_out),
                   count(uuid) FILTER (click AND NOT held_out)
            FROM impressions LEFT JOIN {inputs_sql.typed(feeds.EVENTS)} USING (display_id)""",
    )
    result = evaluation.evaluate_als(spark, awkward).first()
    assert [(result.n_displays, result.n_ratings)] == query(awkward, statement)
    assert result.train_rmse < 0.1
    assert capsys.readouterr().out.count("}]|") == 10


def test_evaluate_als_reports_metrics_for_both_sort_orders(spark, awkward, tmp_path):
    for load in (loading.load_click_log, loading.load_display_events):
        load(spark, awkward, output=str(tmp_path))
    rating_rows = steps.user_ad_clicks(spark, str(tmp_path)).collect()
    model = Counter({row[:2]: row[2] for row in rating_rows}), *vectors(
        steps.als_fit(spark, str(tmp_path))
    )
    raw_impressions_cte = inputs_sql.impressions(inputs_sql.typed(feeds.CLICKS))
    signs = 1, -1
    jobs = [
        partial(evaluation.evaluate_als, descending=sign > 0, quiet=True)
        for sign in signs
    ]
    for sign, (result,) in zip(signs, run_jobs_concurrently(spark, awkward, *jobs)):
        scores = {ad: sign * mean for ad, mean in compute_ad_means(*model).items()}
        assert result.map_at_12 == pytest.approx(
            compute_validation_map(awkward, scores, raw_impressions_cte)[1]
        )
        assert result.train_rmse == pytest.approx(rmse(*model))


def validate_and_get_personal_scores(spark, folder):
    """Validate the personalized ranking against the impression log.

    Return (score, label) pairs for rows whose user and ad both have training clicks.
    """
    statement = inputs_sql.statement(
        inputs_sql.IMPRESSIONS,
        inputs_sql.CONTEXT,
        "seen AS (FROM impressions LEFT JOIN context USING (display_id))",
        "learned AS (FROM seen WHERE click AND NOT held_out AND uuid IS NOT NULL)",
        """SELECT display_id, ad_id, bool_or(click),
                  coalesce(uuid IN (SELECT uuid FROM learned)
                           AND ad_id IN (SELECT ad_id FROM learned), false)
           FROM seen WHERE held_out GROUP BY display_id, ad_id, uuid""",
    )
    ground_truth = {row[:2]: row[2:] for row in query(folder, statement)}
    rows = factor_models.implicit_personal_ranking(spark, folder).collect()
    expected = [(*key, known) for key, (_, known) in ground_truth.items()]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.known or row.score == 0 for row in rows)
    assert_ranked(rows, "score")
    return [(row.score, ground_truth[row[:2]][0]) for row in rows if row.known]


def test_personalized_rankings_cover_every_held_out_ad_once(spark, awkward):
    assert validate_and_get_personal_scores(spark, awkward)


def test_personalized_rankings_exclude_held_out_events_from_training(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(
        factor_models, "rating_counts", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        factor_models.implicit_personal_ranking(spark, awkward)
    _, events_df = factor_models.rating_counts.call_args.args
    assert events_df.count() == Split().train(events_df).count() > 0


def test_personalized_scores_have_better_than_random_auc(spark, medium):
    assert compute_pairwise_auc(validate_and_get_personal_scores(spark, medium)) > 0.55


def test_recommendations_are_top_scoring_unclicked_ads(spark, awkward):
    train_counts = rating_counts(awkward, inputs_sql.TRAIN_RATINGS)
    user_factors, ad_factors = vectors(
        steps.als_fit(spark, awkward, als=factor_models.IMPLICIT_ALS)
    )
    expected = []
    for user, vector in user_factors.items():
        scores = sorted(
            (-float(vector @ ad_factors[ad]), ad)
            for ad in ad_factors
            if (user, ad) not in train_counts
        )
        expected += [
            (user, rank, ad, -score) for rank, (score, ad) in enumerate(scores[:10], 1)
        ]
    assert_same_rows(
        factor_models.recommend_ads(spark, awkward).collect(), expected, 1e-4
    )


def test_recommendations_exclude_training_clicks_and_predict_held_out_clicks(
    spark, medium
):
    train_counts = rating_counts(medium, inputs_sql.TRAIN_RATINGS)
    users, ads = map(set, zip(*train_counts))
    recs_by_user = defaultdict(list)
    for row in sorted(factor_models.recommend_ads(spark, medium).collect()):
        recs_by_user[row.uuid].append(row)
    assert set(recs_by_user) == users
    for rows in recs_by_user.values():
        assert [row.rank_no for row in rows] == list(range(1, 11))
        assert all(
            current_row.score >= next_row.score
            for current_row, next_row in zip(rows, rows[1:])
        )
    recommended_pairs = {
        (user, row.ad_id) for user, rows in recs_by_user.items() for row in rows
    }
    assert len(recommended_pairs) == 10 * len(users) and not recommended_pairs & set(
        train_counts
    )
    held_out_pairs = set(rating_counts(medium)) - set(train_counts)
    relevant_pairs = {
        (user, ad) for user, ad in held_out_pairs if user in users and ad in ads
    }
    assert len(relevant_pairs & recommended_pairs) / len(relevant_pairs) > 5 * 10 / len(
        ads
    )


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_similar_ads_are_cosine_nearest_neighbours_and_reflect_co_clicks(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    rows = factor_models.similar_ads_by_factors(spark, folder).collect()
    index_by_ad = {row.ad_id: i for i, row in enumerate(rows)}
    matrix = np.array([row.factors for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T
    for i, row in enumerate(rows):
        actual = [similarities[i, index_by_ad[ad]] for ad in row.neighbour_ids]
        expected = sorted(np.delete(similarities[i], i), reverse=True)[:10]
        assert actual == pytest.approx(expected, abs=1e-7)
        assert len(set(row.neighbour_ids) - {row.ad_id}) == 10

    clicks_by_user = defaultdict(lambda: np.zeros(len(rows)))
    for user, ad in rating_counts(folder):
        clicks_by_user[user][index_by_ad[ad]] = 1
    co_clicked = sum(np.outer(clicks, clicks) for clicks in clicks_by_user.values()) > 0
    off_diagonal = ~np.eye(len(rows), dtype=bool)
    assert (
        similarities[co_clicked & off_diagonal].mean()
        > similarities[~co_clicked].mean()
    )


def test_jobs_return_no_rows_for_empty_ratings(spark, empty):
    jobs = [
        factor_models.als_factors,
        factor_models.als_ad_scores,
        factor_models.als_predict_pairs,
        factor_models.fold_in_new_users,
        factor_models.implicit_personal_ranking,
        factor_models.recommend_ads,
        factor_models.similar_ads_by_factors,
    ]
    assert run_jobs_concurrently(spark, empty, *jobs) == [[]] * len(jobs)


def test_evaluate_als_returns_null_metrics_for_empty_ratings(spark, empty):
    assert evaluation.evaluate_als(spark, empty, quiet=True).collect() == [
        (0, 0, None, None)
    ]
