"""Jobs that build the user-by-ad rating matrix used to train the factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slaterank.operators import ratings
from slaterank.operators.splitting import keep_displays
from slaterank.plans.inputs import Tables
from slaterank.sources.scratch import output_folder
from slaterank.sources.stored import publish


def user_index(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Assign users contiguous zero-based indices, and publish the mapping as ``user_index``."""
    user_mapping = ratings.index_users(Tables(spark, folder).events())
    return publish(user_mapping, output_folder(spark, output), "user_index")


def click_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Join clicks to their display events, and give each row its user index and a rating of 1."""
    tables = Tables(spark, folder)
    clicks = ratings.attribute_clicks(tables.impressions(), tables.events())
    encoded = ratings.encode_users(clicks, ratings.index_users(tables.events()))
    return encoded.select(
        "display_id", "uuid", "user_idx", "ad_id", lit(1.0).alias("rating")
    )


def unobserved_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who have not clicked each ad, and how many of them a model can score."""
    tables = Tables(spark, folder)
    impressions = tables.impressions()
    users = ratings.distinct_users(keep_displays(tables.events(), impressions))
    return ratings.count_rating_matrix_cells(
        users, impressions.select("ad_id").distinct(), tables.ratings()
    )
