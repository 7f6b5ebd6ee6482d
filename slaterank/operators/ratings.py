"""The sparse user-by-ad rating matrix.

Each click produces one *rating* of 1 per event in its display with a non-null user, so duplicates
on either side of the join multiply. Unclicked impressions produce no ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from slaterank.functions.rates import sum_counts
from slaterank.operators.ctr import clicked_rows
from slaterank.operators.joins import lookup, salted_join, union_by_name
from slaterank.operators.ordering import with_dense_index, with_rank
from slaterank.operators.user_blocks import UserBlocks
from slaterank.sources.scratch import materialize

# Displays with up to this many events are joined to their impressions without pre-aggregation.
_EVENT_SKEW_THRESHOLD = 8


def get_display_users(events: DataFrame) -> DataFrame:
    """Select ``display_id`` and ``uuid`` from events where both are non-null."""
    return events.select("display_id", "uuid").filter(
        "display_id IS NOT NULL AND uuid IS NOT NULL"
    )


def distinct_users(df: DataFrame) -> DataFrame:
    return df.select("uuid").filter("uuid IS NOT NULL").distinct()


def index_users(df: DataFrame, start: int = 0) -> DataFrame:
    """Map each distinct ``uuid`` to a dense ``user_idx``, beginning at ``start``."""
    return with_dense_index(distinct_users(df), "uuid", "user_idx", start)


def encode_users(df: DataFrame, user_index: DataFrame) -> DataFrame:
    """Add ``user_idx``, dropping rows whose user is not in ``user_index``."""
    return lookup(df, user_index.select("uuid", "user_idx"), "uuid", "inner")


def attribute_clicks(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per rating, with ``display_id``, ``ad_id`` and ``uuid``."""
    clicks = clicked_rows(impressions).select("display_id", "ad_id")
    return salted_join(clicks, get_display_users(events), ["display_id"])


def rating_counts(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for each rated (``uuid``, ``ad_id``) pair."""
    user_clicks = _join_impressions_to_users(clicked_rows(impressions), events)
    return user_clicks.groupBy("uuid", "ad_id").agg(F.sum("n").alias("n_ratings"))


def get_shown_pairs(
    impressions: DataFrame, events: DataFrame, blocks: UserBlocks | None = None
) -> DataFrame:
    """Return distinct user-ad pairs with an impression, partitioned by ``blocks`` if given."""
    pairs = _join_impressions_to_users(impressions, events).select("uuid", "ad_id")
    return blocks.distinct(pairs) if blocks else pairs.distinct()


def _join_impressions_to_users(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Return (``uuid``, ``ad_id``) rows, each representing ``n`` impression-event matches.

    Most displays have few events and are joined directly, in one shuffle. Skewed displays are
    pre-aggregated, so duplicates multiply counts instead of causing join fan-out.
    """
    display_ads = impressions.select("display_id", "ad_id")
    display_users = get_display_users(events)
    event_counts = display_users.groupBy("display_id").count()
    skewed_keys = materialize(
        event_counts.filter(col("count") > _EVENT_SKEW_THRESHOLD).drop("count")
    )

    def count_skewed_rows(df: DataFrame, count_column: str) -> DataFrame:
        grouped = lookup(df, skewed_keys, "display_id", "left_semi").groupBy(
            *df.columns
        )
        return grouped.agg(count("*").alias(count_column))

    regular_pairs = lookup(
        display_ads,
        lookup(display_users, skewed_keys, "display_id", "left_anti"),
        "display_id",
        "inner",
    )
    regular_pairs = regular_pairs.selectExpr("uuid", "ad_id", "1L AS n")
    if skewed_keys.isEmpty():
        return regular_pairs
    skewed_pairs = salted_join(
        count_skewed_rows(display_users, "n_events"),
        count_skewed_rows(display_ads, "n_rows"),
        ["display_id"],
    )
    return regular_pairs.unionByName(
        skewed_pairs.selectExpr("uuid", "ad_id", "n_rows * n_events AS n")
    )


def get_unobserved_pairs(
    pairs: DataFrame, ratings: DataFrame, blocks: UserBlocks | None = None
) -> DataFrame:
    """Return the user-ad ``pairs`` with no rating, partitioned by ``blocks`` if given."""
    rated_pairs = ratings.select("uuid", "ad_id")
    if blocks:
        pairs = blocks.deal(pairs)
        rated_pairs = blocks.deal(rated_pairs)
    return pairs.join(rated_pairs, rated_pairs.columns, "left_anti")


def run_length_encode_ratings(
    encoded_ratings: DataFrame, ads: DataFrame, n_users: int
) -> DataFrame:
    """Run-length encode the full matrix of ``n_users`` indexed users by ``ads`` in linear space.

    Each row gives one ad's ``n_ratings`` for every user from ``first_user_idx`` to
    ``last_user_idx``: either a single user who rated it, or a run of users who did not.
    """
    sentinels = ads.selectExpr("ad_id", f"explode(array(-1L, {n_users}L)) AS user_idx")
    boundaries = materialize(
        union_by_name(
            [encoded_ratings.select("ad_id", "user_idx", "n_ratings"), sentinels]
        )
    )
    # Each rated cell or sentinel starts the next run and ends the previous one.
    endpoints = with_rank(boundaries, ["ad_id"], [col("user_idx")]).selectExpr(
        "ad_id",
        "stack(2, rank_no, user_idx + 1, NULL, rank_no - 1, NULL, user_idx - 1) AS (run, a, b)",
    )
    runs = endpoints.groupBy("ad_id", "run").agg(
        F.max("a").alias("a"), F.max("b").alias("b")
    )
    unrated = runs.filter("a <= b").selectExpr("ad_id", "a", "b", "0L")
    rated = boundaries.filter("n_ratings > 0").select(
        "ad_id", "user_idx", "user_idx", "n_ratings"
    )
    return unrated.union(rated).toDF(
        "ad_id", "first_user_idx", "last_user_idx", "n_ratings"
    )


def count_rating_matrix_cells(
    users: DataFrame, ads: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count cells per ad in the full ``users`` by ``ads`` matrix, without materializing it.

    ``n_unobserved`` counts the users who have not rated the ad. ``n_predictable`` counts the subset
    for which a factor model has both a user vector and an ad vector.
    """
    ad_counts = ratings.groupBy("ad_id").agg(
        *sum_counts("n_ratings"), count("*").alias("n_clickers")
    )
    n_users = users.agg(count("*")).scalar()
    n_raters = ratings.agg(count_distinct("uuid")).scalar()
    n_clickers = zeroifnull("n_clickers")
    return ads.join(ad_counts, "ad_id", "left").select(
        "ad_id",
        zeroifnull("n_ratings").alias("n_ratings"),
        n_clickers.alias("n_clickers"),
        (n_users - n_clickers).alias("n_unobserved"),
        when(n_clickers > 0, n_raters - n_clickers).otherwise(0).alias("n_predictable"),
    )
