"""Rating matrix factorization by alternating least squares (ALS), and scoring from the factors.

``ratings`` always means a materialized result of ``ratings.rating_counts``.
"""

from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, when

from slaterank.functions.rates import sum_counts
from slaterank.functions.vectors import (
    dot,
    outer_product_sum,
    solve_ridge,
    l2_normalize,
    vector_sum,
)
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.rating_blocks import (
    LeastSquaresProblem,
    FactorBlocks,
    in_blocks,
)
from slaterank.operators.user_blocks import BLOCK_COLUMN, UserBlocks
from slaterank.parameters import SEED, check_at_least
from slaterank.sources.scratch import materialize

# The iterations between two checkpoints form one plan, whose shuffle files stay on disk until it ends.
_CHECKPOINT_INTERVAL = 5

# Implicit-feedback strength of repeated clicks on the same ad.
_CLICK_STRENGTH = "log2(1 + n_ratings)"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. A vector's L2 penalty weight is ``reg_param`` times its rating count.

    The explicit model fits the observed ratings only. The ``implicit`` model also treats unobserved
    pairs as 0, and gives a first click ``1 + alpha`` times their confidence (Hu, Koren and
    Volinsky, "Collaborative filtering for implicit feedback datasets", 2008).
    """

    rank: int = 5
    iterations: int = 10
    reg_param: float = 0.01
    implicit: bool = False
    alpha: float = 1.0
    factor_seed: int = SEED

    def __post_init__(self) -> None:
        check_at_least("rank", self.rank, 1)
        check_at_least("iterations", self.iterations, 1)
        check_at_least("alpha", self.alpha, 0)
        if not self.reg_param > 0:
            raise ValueError(f"reg_param must be positive, got {self.reg_param}")


@dataclass(frozen=True)
class Factors:
    """``n_ratings`` and ``factors`` of every rated user (``uuid``) and ad (``ad_id``)."""

    users: DataFrame
    ads: DataFrame
    rank: int

    def as_table(self) -> DataFrame:
        """Union the user and ad vectors into one table, keyed by their original ids."""
        return union_by_name(
            vectors.selectExpr(
                f"'{kind}' AS kind", f"string({key}) AS entity", "n_ratings", "factors"
            )
            for kind, key, vectors in (
                ("user", "uuid", self.users),
                ("ad", "ad_id", self.ads),
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame, rank: int) -> "Factors":
        """Load factors from the output of ``as_table``, to score with stored vectors."""
        first_row = table.first()
        if first_row and len(first_row.factors) != rank:
            raise ValueError(
                f"the stored vectors have rank {len(first_row.factors)}, not {rank}"
            )
        users = table.filter("kind = 'user'").selectExpr(
            "entity AS uuid", "n_ratings", "factors"
        )
        ads = table.filter("kind = 'ad'")
        ads = ads.selectExpr(
            "try_cast(entity AS bigint) AS ad_id", "n_ratings", "factors"
        )
        return cls(users, ads, rank)


def fit_factors(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    blocks: tuple[FactorBlocks, FactorBlocks] | None = None,
) -> Factors:
    """Fit user and ad vectors. User vectors are solved last, so they are optimal given the ad vectors.

    Factors are initialized from hashes of the user ids, so the model is deterministic given the
    ratings and the seed. Spark's own ALS is not used: its result changes with its number of blocks,
    it takes only 32-bit ids, and it keeps all ratings of a skewed ad or user in one task.

    Several fits can share their ``blocks``: the result of ``in_blocks`` for these ratings.
    """
    init_exprs = [
        f"xxhash64({settings.factor_seed}, {i}, uuid) / 1e18"
        for i in range(settings.rank)
    ]
    problem = LeastSquaresProblem(
        settings.rank, partial(_compute_als_weights, settings), settings.implicit
    )
    with nullcontext(blocks) if blocks else in_blocks(ratings, settings.rank) as (
        users,
        ads,
    ):
        initial_vectors = users.deal(users.members).withColumn(
            "draws", expr(f"array({', '.join(init_exprs)})")
        )
        initial_vectors = initial_vectors.withColumn(
            "factors", l2_normalize("draws", settings.rank)
        )
        messages_to_ads = users.send(initial_vectors, problem)
        for iterations_left in reversed(range(settings.iterations)):
            if iterations_left % _CHECKPOINT_INTERVAL == 0:
                ad_vectors = materialize(ads.solve(messages_to_ads, problem))
                messages_to_users = ads.send(ads.deal(ad_vectors), problem)
            else:
                messages_to_users = ads.answer(messages_to_ads, problem)
            messages_to_ads = users.answer(messages_to_users, problem)
        user_vectors = materialize(
            users.solve(messages_to_users, problem).drop("block", "slot")
        )
    return Factors(user_vectors, ad_vectors.drop("block", "slot"), settings.rank)


def _compute_als_weights(
    settings: AlsSettings, n_ratings: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each rated pair's Gram matrix, right-hand side and ridge weights, as in ``solve_vectors``."""
    if not settings.implicit:
        return n_ratings, n_ratings, settings.reg_param * n_ratings
    weight = settings.alpha * np.log2(1 + n_ratings)
    return weight, 1 + weight, np.full(len(n_ratings), settings.reg_param)


def solve_vectors(
    ratings: DataFrame,
    fixed_vectors: DataFrame,
    key: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Run half an ALS iteration: solve for each ``key``'s vector with the other side held fixed.

    With ``key="uuid"`` this folds new users into a fitted model. The normal equations are sums
    over ratings, so partial aggregation spreads even the most active user across tasks.
    """
    rank = settings.rank
    other_key = "ad_id" if key == "uuid" else "uuid"
    if settings.implicit:
        weight = f"({settings.alpha}D * {_CLICK_STRENGTH})"
        target = f"(1 + {weight})"
        n_observed = count("*")
        gram_matrix = np.array(
            fixed_vectors.agg(outer_product_sum("factors", rank)).first()[0]
        )
    else:
        weight = target = "n_ratings"
        n_observed = F.sum("n_ratings")
        gram_matrix = np.zeros(1)
    ratings_with_factors = lookup(
        ratings, fixed_vectors.select(other_key, "factors"), other_key, "inner"
    )
    equations = ratings_with_factors.groupBy(key).agg(
        *sum_counts("n_ratings"),
        outer_product_sum("factors", rank, weight).alias("matrix"),
        vector_sum("factors", rank, target).alias("right_side"),
        (n_observed * float(settings.reg_param)).alias("ridge"),
    )
    solution = solve_ridge(
        col("matrix"), col("right_side"), col("ridge"), gram_matrix, rank
    )
    return equations.select(key, "n_ratings", solution.alias("factors"))


def explode_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Explode vectors into 1-based ``component`` and ``weight`` rows, for stores without arrays."""
    exploded = vectors.select(
        key, "n_ratings", posexplode("factors").alias("position", "weight")
    )
    return exploded.select(
        key, (col("position") + 1).alias("component"), "weight", "n_ratings"
    )


def with_prediction(
    pairs: DataFrame,
    factors: Factors,
    how: str = "left",
    blocks: UserBlocks | None = None,
) -> DataFrame:
    """Add ``user_factors``, ``ad_factors`` and ``prediction``; null where a vector is missing.

    With ``blocks``, vectors are sent to the pairs' partitions. Otherwise, pairs are shuffled twice.
    """
    users = factors.users.selectExpr("uuid", "factors AS user_factors")
    ads = factors.ads.selectExpr("ad_id", "factors AS ad_factors")
    join = blocks.lookup if blocks else lookup
    # Join ads first: the first vector is shuffled with its pair, and ad vectors repeat more, so compress better.
    joined = join(join(pairs, ads, "ad_id", how), users, "uuid", how)
    joined = joined.select(*pairs.columns, "user_factors", "ad_factors").drop(
        BLOCK_COLUMN
    )
    return joined.withColumn(
        "prediction", dot("user_factors", "ad_factors", factors.rank)
    )


def predict(
    pairs: DataFrame, factors: Factors, blocks: UserBlocks | None = None
) -> DataFrame:
    """Return the user-ad pairs that the model can score, with their vectors and ``prediction``."""
    return with_prediction(pairs, factors, "inner", blocks)


def compute_training_rmse(ratings: DataFrame, factors: Factors) -> DataFrame:
    """Return one row with ``n_ratings`` and the root mean squared error over them, ``train_rmse``."""
    rmse = expr("sqrt(sum(n_ratings * pow(1 - prediction, 2)) / sum(n_ratings))")
    return predict(ratings, factors).agg(
        *sum_counts("n_ratings"), rmse.alias("train_rmse")
    )


def completed_rating_means(
    ratings: DataFrame, factors: Factors, blocks: UserBlocks | None = None
) -> DataFrame:
    """Score each rated ad by the mean of its ratings and of its predictions for all other users.

    No user-ad cross join is needed. Predictions are dot products, so their sum is the ad's vector
    times the sum of those users' vectors: the sum over all users minus the sum over the ad's raters.

    Pass ``blocks`` if the job also predicts with them, so that user vectors are shuffled only once.
    """
    rank = factors.rank
    n_users, user_vector_sum = factors.users.agg(
        count("*"), vector_sum("factors", rank)
    ).first()
    users = factors.users.selectExpr("uuid", "factors AS user_factors")
    raters = (blocks.lookup if blocks else lookup)(ratings, users, "uuid").groupBy(
        "ad_id"
    )
    per_ad = raters.agg(
        *sum_counts("n_ratings"),
        (n_users - count("user_factors")).alias("n_predicted"),
        vector_sum("user_factors", rank).alias("raters"),
    )
    non_rater_sum = array(
        *[total - col("raters")[i] for i, total in enumerate(user_vector_sum)]
    )
    predicted_sum = when(
        col("n_predicted") > 0, dot("others", "factors", rank)
    ).otherwise(0.0)
    return (
        per_ad.join(factors.ads.select("ad_id", "factors"), "ad_id")
        .withColumn("others", non_rater_sum)
        .select(
            "ad_id", "n_ratings", "n_predicted", predicted_sum.alias("predicted_sum")
        )
        .withColumn(
            "score", expr("(n_ratings + predicted_sum) / (n_ratings + n_predicted)")
        )
    )
