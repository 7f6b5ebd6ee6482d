"""Tests that blocked ALS matches a dense reference implementation and shuffles little data."""

import numpy as np
import pytest

from slaterank.operators import rating_blocks
from slaterank.operators.factorization import AlsSettings, fit_factors
from slaterank.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import get_total_shuffle_bytes, capture_shuffle_rows

N_USERS = 5000


def dense_half_step(counts, fixed_factors, settings):
    vectors = []
    for row in counts:
        weights = 1 + settings.alpha * np.log2(1 + row) if settings.implicit else row
        ridge = settings.reg_param * (
            np.count_nonzero(row) if settings.implicit else row.sum()
        )
        weighted = fixed_factors.T * weights
        normal_matrix = weighted @ fixed_factors + ridge * np.eye(settings.rank)
        vectors.append(np.linalg.solve(normal_matrix, weighted @ (row > 0)))
    return np.array(vectors)


@pytest.mark.parametrize("implicit", [False, True], ids=["explicit", "implicit"])
def test_factors_match_dense_fit_for_hot_and_regular_keys(spark, monkeypatch, implicit):
    monkeypatch.setattr(rating_blocks, "RATINGS_PER_BLOCK", 500)
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 4, (150, 120)) * (rng.random((150, 120)) < 0.05)
    counts[0], counts[:, 0] = 2, 1
    rows = [
        (f"{user:03}", int(ad), int(counts[user, ad]))
        for user, ad in np.argwhere(counts)
    ]
    ratings = materialize(
        make_df(spark, "uuid string, ad_id bigint, n_ratings bigint", rows)
    )
    settings = AlsSettings(
        rank=3, iterations=2, implicit=implicit, alpha=4.0, factor_seed=7
    )

    init_exprs = [f"xxhash64(7, {i}, uuid) / 1e18" for i in range(3)]
    user_factors = np.array(
        ratings.select("uuid").distinct().sort("uuid").selectExpr(*init_exprs).collect()
    )
    user_factors /= np.linalg.norm(user_factors, axis=1, keepdims=True)
    for _ in range(2):
        ad_factors = dense_half_step(counts.T, user_factors, settings)
        user_factors = dense_half_step(counts, ad_factors, settings)

    model = fit_factors(ratings, settings)
    for factors_df, expected in (model.users, user_factors), (model.ads, ad_factors):
        actual = np.array([row.factors for row in sorted(factors_df.collect())])
        assert actual == pytest.approx(expected, abs=1e-9)


def test_fit_shuffles_less_than_one_vector_per_rating_per_half_step(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = spark.range(40_000).selectExpr(
        "md5(string(id % 4000)) uuid", "id % 2003 ad_id"
    )
    ratings = materialize(pairs.selectExpr("*", "1L AS n_ratings"))
    bytes_before = get_total_shuffle_bytes(spark)
    fit_factors(ratings, AlsSettings(rank=10, iterations=3))
    assert get_total_shuffle_bytes(spark) - bytes_before < 40_000 * 80 * 6


def test_serialization_compresses_vectors_losslessly():
    vectors = np.random.default_rng(4).normal(size=(5000, 5))
    vectors[0] = np.nan, np.inf, -0.0, 5e-324, 1e308
    message = rating_blocks._serialize_row(
        {}, {"vectors": vectors, "sums": np.zeros((0, 21))}
    )
    assert message.nbytes < 0.92 * vectors.nbytes
    assert (
        rating_blocks._deserialize_arrays(message["vectors"])[0].tobytes()
        == vectors.tobytes()
    )
    assert rating_blocks._deserialize_arrays(message["sums"])[0].size == 0


@pytest.fixture
def two_ads(spark, configure):
    """Return ratings where every user rates the same two ads, making both hot keys."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = spark.range(2 * N_USERS).selectExpr(
        "string(id DIV 2) AS uuid", "id % 2 AS ad_id"
    )
    return materialize(pairs.selectExpr("*", "3L AS n_ratings"))


def test_ratings_are_partitioned_into_blocks_in_one_shuffle(spark, two_ads):
    with capture_shuffle_rows(spark) as shuffle_rows, rating_blocks.in_blocks(
        two_ads, rank=5
    ) as sides:
        totals = [
            dict(side.members.select(side.key, "n_ratings").collect()) for side in sides
        ]
    assert totals[0] == {str(user): 6 for user in range(N_USERS)}
    assert totals[1] == {0: 3 * N_USERS, 1: 3 * N_USERS}
    assert sum(shuffle_rows) < 1.1 * two_ads.count()


def test_fit_shuffles_users_only_for_initialization_and_id_lookup(spark, two_ads):
    with rating_blocks.in_blocks(two_ads, rank=5) as blocks, capture_shuffle_rows(
        spark
    ) as shuffle_rows:
        model = fit_factors(two_ads, AlsSettings(iterations=1), blocks)
    assert model.users.columns == ["uuid", "n_ratings", "factors"]
    assert model.ads.columns == ["ad_id", "n_ratings", "factors"]
    assert sum(count >= N_USERS for count in shuffle_rows) == 2


def test_user_factors_are_not_shuffled_when_all_ads_are_hot_keys(spark, two_ads):
    bytes_before = get_total_shuffle_bytes(spark)
    fit_factors(two_ads, AlsSettings(rank=20, iterations=1))
    assert get_total_shuffle_bytes(spark) - bytes_before < N_USERS * 20 * 8
