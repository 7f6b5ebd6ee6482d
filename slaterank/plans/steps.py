"""Individual stages of the profiling and evaluation jobs.

Use these to debug an unexpected MAP by inspecting intermediate results anywhere between the raw
file and the final metric. None of them publishes a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slaterank.operators import (
    ctr,
    metrics,
    neighbours,
    profiling,
    ranking,
    ratings,
    splitting,
)
from slaterank.operators.factorization import (
    AlsSettings,
    Factors,
    completed_rating_means,
    fit_factors,
    predict,
)
from slaterank.operators.splitting import Split
from slaterank.operators.user_blocks import UserBlocks
from slaterank.parameters import CUTOFF, NEIGHBOURS, REG
from slaterank.plans.inputs import (
    CLICK_COLUMNS,
    DISPLAY_USER_COLUMNS,
    RawFeeds,
    Tables,
    in_small_tasks,
)
from slaterank.sources import feeds
from slaterank.sources.scratch import materialize

# Ingestion


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw click records as strings, excluding malformed and skipped lines."""
    return RawFeeds(spark, folder).feed(feeds.CLICKS).records()


def typed_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw click records as integers."""
    return RawFeeds(spark, folder).feed(feeds.CLICKS).typed(*CLICK_COLUMNS)


def typed_display_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the display ID and user ID of each raw event record."""
    return RawFeeds(spark, folder).feed(feeds.EVENTS).typed(*DISPLAY_USER_COLUMNS)


def typed_promoted_content(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ad export as integers, without deduplicating."""
    return RawFeeds(spark, folder).feed(feeds.ADS).typed(*feeds.ADS.columns)


def typed_documents_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw document export as integers, without deduplicating."""
    return RawFeeds(spark, folder).feed(feeds.DOCUMENTS).typed(*feeds.DOCUMENTS.columns)


# Profiling


def preview(
    spark: SparkSession, folder: str, *, table: str = "page_views", n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows of a typed table, sorted by all columns."""
    return profiling.preview(Tables(spark, folder).table(table), n)


def row_count(
    spark: SparkSession, folder: str, *, table: str = "page_views"
) -> DataFrame:
    """Count the rows in a typed table."""
    return Tables(spark, folder).table(table).agg(count("*").alias("n_rows"))


def distinct_count(
    spark: SparkSession, folder: str, *, table: str = "page_views", column: str = "uuid"
) -> DataFrame:
    """Return the exact distinct count of a column, counting null as a value."""
    n_distinct = profiling.count_distinct_with_null(column).alias("n_distinct")
    return Tables(spark, folder).table(table).agg(n_distinct)


def distinct_keys(
    spark: SparkSession,
    folder: str,
    *,
    table: str = "ad_impressions",
    column: str = "display_id",
) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return Tables(spark, folder).table(table).select(column).distinct()


# Train/validation split


def holdout_displays(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return the IDs of the validation displays."""
    return (
        split.validation(Tables(spark, folder).impressions())
        .select("display_id")
        .distinct()
    )


def train_displays(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return the IDs of the sampled displays that are not held out."""
    return (
        split.train(Tables(spark, folder).impressions()).select("display_id").distinct()
    )


def keep_displays(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return the events for the training displays."""
    tables = Tables(spark, folder)
    events = tables.events().select(*DISPLAY_USER_COLUMNS)
    return splitting.keep_displays(events, split.train(tables.impressions()))


def exclude_displays(spark: SparkSession, folder: str) -> DataFrame:
    """Return impressions for displays with no known user, whose clicks never become ratings."""
    tables = Tables(spark, folder)
    impressions = tables.impressions().select(*CLICK_COLUMNS)
    return splitting.exclude_displays(
        impressions, ratings.get_display_users(tables.events())
    )


# CTR scores


def clicked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the impressions that count as clicks."""
    return ctr.clicked_rows(Tables(spark, folder).impressions()).select(*CLICK_COLUMNS)


def views_per_ad(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Count training impressions per ad."""
    return ad_click_stats(spark, folder, split=split, keep_unclicked=True).drop(
        "n_clicks"
    )


def clicks_per_ad(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Count training clicks per warm ad (an ad with at least one training click)."""
    return ctr.ad_counts(split.train(clicked_rows(spark, folder))).drop("n_rows")


def ad_click_stats(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    keep_unclicked: bool = False,
) -> DataFrame:
    """Count training impressions and clicks per warm ad, or for every ad if ``keep_unclicked``."""
    counts = ctr.ad_counts(split.train(Tables(spark, folder).impressions()))
    return counts if keep_unclicked else counts.filter("n_clicks > 0")


def smoothed_ctr(
    spark: SparkSession, folder: str, *, split: Split = Split(), reg: float = REG
) -> DataFrame:
    """Score each warm ad by its smoothed click-through rate on the training set."""
    return ctr.ctr_scores(split.train(Tables(spark, folder).impressions()), reg)


# Nearest-neighbour scores


def ad_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalogue ad with its five attributes."""
    return Tables(spark, folder).profiles()


def ad_similarity(
    spark: SparkSession, folder: str, *, n: int = NEIGHBOURS
) -> DataFrame:
    """Return each catalogue ad's top ``n`` neighbours by shared attributes, with match counts."""
    profiles = ad_profiles(spark, folder)
    return neighbours.find_nearest_ads(profiles, profiles, n)


def neighbour_mean_ctr(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    n: int = NEIGHBOURS,
) -> DataFrame:
    """Impute a score for each ad with no training clicks from its neighbours' mean CTR."""
    scores = materialize(smoothed_ctr(spark, folder, split=split, reg=reg))
    cold, warm = neighbours.split_cold_and_warm(ad_profiles(spark, folder), scores)
    return neighbours.average_neighbour_scores(
        neighbours.find_nearest_ads(cold, warm, n), scores
    )


# Matrix factorization scores


def encode_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with a known user, replacing the string user ID with an integer index."""
    events = Tables(spark, folder).events()
    encoded = ratings.encode_users(events, ratings.index_users(events))
    return encoded.select("display_id", "user_idx")


def user_ad_clicks(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return the sparse training matrix of rating counts per user and ad."""
    tables = Tables(spark, folder)
    return ratings.rating_counts(split.train(tables.impressions()), tables.events())


def user_ad_grid(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return the full training matrix, with each ad's zero entries run-length encoded.

    Only users from the training displays are included, indexed consecutively from 0.
    """
    tables = Tables(spark, folder)
    user_index = materialize(
        ratings.index_users(keep_displays(spark, folder, split=split))
    )
    encoded = ratings.encode_users(
        user_ad_clicks(spark, folder, split=split), user_index
    )
    ads = split.train(tables.impressions()).select("ad_id").distinct()
    return ratings.run_length_encode_ratings(encoded, ads, user_index.count())


def unobserved_pairs(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    shown_only: bool = False,
) -> DataFrame:
    """Return the unrated entries of ``user_ad_grid``, run-length encoded by user index.

    With ``shown_only``, return only those shown in training displays, as (uuid, ad_id) pairs.
    """
    if not shown_only:
        return (
            user_ad_grid(spark, folder, split=split)
            .filter("n_ratings = 0")
            .drop("n_ratings")
        )
    tables = Tables(spark, folder)
    shown_pairs = ratings.get_shown_pairs(
        split.train(tables.impressions()), tables.events()
    )
    return ratings.get_unobserved_pairs(
        shown_pairs, user_ad_clicks(spark, folder, split=split)
    )


def als_fit(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit ALS on the training displays and return the user and ad factors."""
    return fit_factors(Tables(spark, folder).ratings(split), als).as_table()


@in_small_tasks
def als_predict(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Predict a rating for each shown but unrated training pair that the model can score."""
    tables = Tables(spark, folder)
    ratings_df = tables.ratings(split)
    return _predict_shown_pairs(
        tables, split, ratings_df, fit_factors(ratings_df, als), tables.user_blocks()
    )


@in_small_tasks
def completed_ratings(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Union the training ratings, including duplicates, with predictions from ``als_predict``."""
    tables = Tables(spark, folder)
    logs = tables.impressions(), tables.events()
    clicks = ratings.attribute_clicks(*map(split.train, logs))
    predictions = als_predict(spark, folder, split=split, als=als)
    return clicks.selectExpr(
        "uuid", "ad_id", "1D AS rating", "true AS observed"
    ).unionByName(
        predictions.selectExpr(
            "uuid", "ad_id", "prediction AS rating", "false AS observed"
        )
    )


@in_small_tasks
def mean_rating_per_ad(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Average each ad's observed ratings and its predictions for all other users with factors.

    ``score`` is that mean, over ``n_completed`` values. ``shown_score`` is the mean over only the
    ``n_shown`` values returned by ``completed_ratings``.
    """
    tables = Tables(spark, folder)
    ratings_df = tables.ratings(split)
    factors = fit_factors(ratings_df, als)
    blocks = tables.user_blocks()
    predictions_by_ad = _predict_shown_pairs(
        tables, split, ratings_df, factors, blocks
    ).groupBy("ad_id")
    totals = predictions_by_ad.agg(
        count("*").alias("n"), F.sum("prediction").alias("total")
    )
    ad_stats = (
        completed_rating_means(ratings_df, factors, blocks)
        .join(totals, "ad_id", "left")
        .fillna(0)
    )
    return ad_stats.selectExpr(
        *("ad_id", "n_ratings + n_predicted AS n_completed", "score"),
        *(
            "n_ratings + n AS n_shown",
            "(n_ratings + total) / (n_ratings + n) AS shown_score",
        ),
    )


def _predict_shown_pairs(
    tables: Tables,
    split: Split,
    ratings_df: DataFrame,
    factors: Factors,
    blocks: UserBlocks,
) -> DataFrame:
    logs = tables.impressions(), tables.events()
    shown_pairs = ratings.get_shown_pairs(*map(split.train, logs), blocks)
    predictions = predict(
        ratings.get_unobserved_pairs(shown_pairs, ratings_df, blocks), factors, blocks
    )
    return predictions.select("uuid", "ad_id", "prediction")


def als_scores(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Score each rated ad by its mean completed training rating over all users, exposed or not."""
    ratings_df = Tables(spark, folder).ratings(split)
    return completed_rating_means(ratings_df, fit_factors(ratings_df, als)).select(
        "ad_id", "score"
    )


# Ranking and evaluation


def score_impressions(
    spark: SparkSession, folder: str, *, split: Split = Split(), reg: float = REG
) -> DataFrame:
    """Return the validation impressions with each ad's CTR score, using 0 for cold ads."""
    return Tables(spark, folder).scored_validation(split, reg)


def top_k_per_display(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Return a ranked list of the top ``k`` ads for each validation display."""
    scored = score_impressions(spark, folder, split=split, reg=reg)
    return ranking.collect_ranked_lists(ranking.rank_top_k_impressions(scored, k))


def average_precision(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Compute average precision at ``k`` for each validation display."""
    return metrics.average_precision(
        score_impressions(spark, folder, split=split, reg=reg), k
    )


def mean_average_precision(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    reg: float = REG,
    k: int = CUTOFF,
) -> DataFrame:
    """Return the number of validation displays and their MAP@k."""
    precisions = average_precision(spark, folder, split=split, reg=reg, k=k)
    return metrics.mean_average_precision(precisions, k)
