"""ALS jobs: fit user and ad factors on clicks, and use them to score, rank and recommend ads."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from slaterank.functions.vectors import l2_normalize
from slaterank.operators.factorization import (
    AlsSettings,
    Factors,
    explode_vectors,
    completed_rating_means,
    fit_factors,
    predict,
    solve_vectors,
    compute_training_rmse,
    with_prediction,
)
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.metrics import average_precision, mean_average_precision
from slaterank.operators.profiles import get_display_context
from slaterank.operators.ranking import rank_all_ads, score_impressions
from slaterank.operators.rating_blocks import FactorBlocks, in_blocks
from slaterank.operators.ratings import (
    rating_counts,
    get_shown_pairs,
    get_unobserved_pairs,
    get_display_users,
)
from slaterank.operators.splitting import Split
from slaterank.operators.summaries import combine_summary_columns
from slaterank.operators.vector_search import top_k_by_dot_product
from slaterank.parameters import CUTOFF, NEIGHBOURS
from slaterank.plans.inputs import CLICK_COLUMNS, RawFeeds, Tables
from slaterank.session import run_concurrently
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import StoredTable, publish

# Top-k search prunes better at a low rank; scoring known pairs can afford a higher rank.
IMPLICIT_ALS = AlsSettings(implicit=True, reg_param=0.1, alpha=5.0)
HIGH_RANK_IMPLICIT_ALS = AlsSettings(rank=10, implicit=True, reg_param=0.3, alpha=10.0)


def als_factors(
    spark: SparkSession,
    folder: str,
    *,
    als: AlsSettings = AlsSettings(),
    output: str | None = None,
) -> DataFrame:
    """Fit ALS on all clicks and publish the factors, keyed by original id, as ``als_factors``."""
    factors = fit_factors(Tables(spark, folder).ratings(), als)
    return publish(factors.as_table(), output_folder(spark, output), "als_factors")


def als_ad_scores(
    spark: SparkSession,
    folder: str,
    *,
    als: AlsSettings = AlsSettings(),
    output: str | None = None,
) -> DataFrame:
    """Publish each ad's mean of observed and predicted ratings over all users as ``als_ad_scores``.

    The factors are published first as ``als_factors``, and the scores are computed from that table.
    """
    ratings = Tables(spark, folder).ratings()
    output = output_folder(spark, output)
    factor_table = publish(fit_factors(ratings, als).as_table(), output, "als_factors")
    scores = completed_rating_means(ratings, Factors.from_table(factor_table, als.rank))
    return publish(scores, output, "als_ad_scores")


def als_predict_pairs(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Predict unrated user-ad pairs in the validation set, skipping cold-start users and ads."""
    tables = Tables(spark, folder)
    ratings = tables.ratings(split)
    blocks = tables.user_blocks()
    shown_pairs = get_shown_pairs(
        *map(split.validation, (tables.impressions(), tables.events())), blocks
    )
    return predict(
        get_unobserved_pairs(shown_pairs, ratings, blocks),
        fit_factors(ratings, als),
        blocks,
    )


def fold_in_new_users(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compute factors for new users with clicks in the raw feeds, without refitting the model.

    ``model`` is the path of a published ``als_factors`` table, and ``als`` must match its training
    settings. If ``model`` is omitted, one is first fitted on the typed log. Unknown ads are ignored.
    """
    if model:
        factors = Factors.from_table(StoredTable(spark, model).read(), als.rank)
    else:
        factors = fit_factors(Tables(spark, folder).ratings(), als)
    raw_feeds = RawFeeds(spark, folder)
    known_users = factors.users.select("uuid")
    new_user_events = materialize(
        lookup(get_display_users(raw_feeds.events()), known_users, "uuid", "left_anti")
    )
    new_user_ratings = rating_counts(raw_feeds.impressions(), new_user_events)
    return explode_vectors(
        solve_vectors(new_user_ratings, factors.ads, "uuid", als), "uuid"
    )


def als_parameter_search(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    ranks: Sequence[int] = (5, 10),
    reg_params: Sequence[float] = (0.01, 0.1),
    iterations: int = 10,
    k: int = CUTOFF,
) -> DataFrame:
    """Grid-search ALS rank and regularisation, reporting training RMSE and validation MAP."""
    tables = Tables(spark, folder)
    ratings, validation = run_concurrently(
        spark,
        partial(tables.ratings, split),
        partial(
            materialize, split.validation(tables.impressions()).select(*CLICK_COLUMNS)
        ),
    )

    def run_trial(
        blocks: tuple[FactorBlocks, FactorBlocks], rank: int, reg_param: float
    ) -> DataFrame:
        factors = fit_factors(ratings, AlsSettings(rank, iterations, reg_param), blocks)
        scored = score_impressions(validation, completed_rating_means(ratings, factors))
        map_metrics = mean_average_precision(average_precision(scored, k), k)
        metrics = combine_summary_columns(
            map_metrics, compute_training_rmse(ratings, factors)
        )
        param_cols = [lit(rank).alias("n_factors"), lit(reg_param).alias("reg_param")]
        return materialize(
            metrics.select(*param_cols, "n_displays", "train_rmse", f"map_at_{k}")
        )

    with in_blocks(ratings, max(ranks)) as blocks:
        trials = [
            partial(run_trial, blocks, *params) for params in product(ranks, reg_params)
        ]
        return union_by_name(run_concurrently(spark, *trials))


def implicit_personal_ranking(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = HIGH_RANK_IMPLICIT_ALS,
) -> DataFrame:
    """Rank the ads in each validation display by its user's predicted preference.

    ``known`` is true if both the user and the ad have a training click; otherwise the score is 0.
    """
    tables = Tables(spark, folder)
    impressions = tables.impressions()
    events = tables.events()
    train_users = materialize(get_display_context(split.train(events), "uuid"))
    factors = fit_factors(
        materialize(rating_counts(split.train(impressions), train_users)), als
    )
    validation_users = get_display_context(split.validation(events), "uuid")
    candidates = split.validation(impressions).select("display_id", "ad_id").distinct()
    scored = with_prediction(
        lookup(candidates, validation_users, "display_id"), factors
    ).select(
        "display_id",
        "ad_id",
        col("prediction").isNotNull().alias("known"),
        zeroifnull("prediction").alias("score"),
    )
    return rank_all_ads(scored, "score")


def recommend_ads(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = IMPLICIT_ALS,
    n: int = 10,
) -> DataFrame:
    """Recommend the top ``n`` unclicked ads for each user with a training click.

    Use ``holdout=0`` to train on the full log.
    """
    ratings = Tables(spark, folder).ratings(split)
    factors = fit_factors(ratings, als)
    recommendations = top_k_by_dot_product(
        queries=factors.users.selectExpr("uuid AS query_id", "factors AS vector"),
        items=factors.ads.selectExpr("ad_id AS item_id", "factors AS vector"),
        excluded=ratings.selectExpr("uuid AS query_id", "ad_id AS item_id"),
        k=n,
        rank=als.rank,
    )
    return recommendations.selectExpr(
        "query_id AS uuid", "rank_no", "item_id AS ad_id", "score"
    )


def similar_ads_by_factors(
    spark: SparkSession,
    folder: str,
    *,
    als: AlsSettings = IMPLICIT_ALS,
    n: int = NEIGHBOURS,
) -> DataFrame:
    """Return each rated ad's factors and top ``n`` neighbours by descending cosine similarity."""
    ads = fit_factors(Tables(spark, folder).ratings(), als).ads
    unit_vectors = ads.select(
        "ad_id", l2_normalize("factors", als.rank).alias("vector")
    )
    neighbours = top_k_by_dot_product(
        queries=unit_vectors.withColumnRenamed("ad_id", "query_id"),
        items=unit_vectors.withColumnRenamed("ad_id", "item_id"),
        excluded=ads.selectExpr("ad_id AS query_id", "ad_id AS item_id"),
        k=n,
        rank=als.rank,
    )
    sorted_ids = sort_array(collect_list(struct("rank_no", "item_id")))["item_id"]
    neighbour_lists = neighbours.groupBy(col("query_id").alias("ad_id")).agg(
        sorted_ids.alias("ids")
    )
    return ads.join(neighbour_lists, "ad_id", "left").select(
        "ad_id", "n_ratings", "factors", coalesce("ids", array()).alias("neighbour_ids")
    )
