"""Sample displays, split them into training and validation sets, and summarize the split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    size,
    when,
)

from slaterank.functions.rates import click_rate, count_rows_and_clicks, sum_counts
from slaterank.operators.ctr import ad_counts_by_split
from slaterank.operators.joins import lookup, union_by_name
from slaterank.operators.ratings import get_display_users
from slaterank.operators.splitting import TRAIN, VALIDATION, Split
from slaterank.plans.inputs import CLICK_COLUMNS, Tables
from slaterank.sources import files
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import StoredTable


def sample_displays(
    spark: SparkSession, folder: str, *, split: Split = Split(fraction=0.1)
) -> DataFrame:
    """Return a deterministic sample of displays with their split name and unfiltered row count."""
    sampled = split.sample(Tables(spark, folder).table("ad_impressions"))
    displays = sampled.groupBy("display_id").agg(count("*").alias("n_rows"))
    return displays.select("display_id", split.name(), "n_rows")


def split_by_display(
    spark: SparkSession,
    folder: str,
    *,
    split: Split = Split(),
    output: str | None = None,
) -> DataFrame:
    """Write impressions to ``split_impressions``, partitioned by split, and return the table."""
    path = files.join(output_folder(spark, output), "split_impressions")
    table = StoredTable(spark, path, partition_by=["split_name"])
    table.replace(
        split.label(Tables(spark, folder).impressions().select(*CLICK_COLUMNS))
    )
    return table.read()


def split_summary(
    spark: SparkSession, folder: str, *, split: Split = Split()
) -> DataFrame:
    """Return each split's size, click rate, and counts of ads and users exclusive to it."""
    tables = Tables(spark, folder)
    sampled = split.sample(tables.impressions())
    displays = sampled.groupBy("display_id").agg(*count_rows_and_clicks())
    displays = materialize(displays.select("*", split.name()))
    split_sizes = displays.groupBy("split_name").agg(
        count("*").alias("n_displays"), *sum_counts("n_rows", "n_clicks")
    )
    ad_counts = _count_keys_per_split(
        sampled.select("ad_id", split.name()), "ad_id", "n_ads"
    )
    display_users = lookup(
        get_display_users(tables.events()), displays, "display_id", "inner"
    )
    user_counts = _count_keys_per_split(display_users, "uuid", "n_users")

    all_counts = union_by_name([split_sizes, ad_counts, user_counts])
    totals = all_counts.groupBy("split_name").agg(*sum_counts(*all_counts.columns[1:]))
    return totals.select(
        *["split_name", "n_displays", "n_ads", "n_rows", "n_clicks"],
        click_rate().alias("click_rate"),
        *["n_users", "n_ads_only_here", "n_users_only_here"],
    )


def cold_ads(spark: SparkSession, folder: str, *, split: Split = Split()) -> DataFrame:
    """Return ads from either split that have no training clicks, and therefore no CTR score."""
    ad_counts = ad_counts_by_split(Tables(spark, folder).impressions(), split)
    return ad_counts.filter("n_train_clicks = 0").drop("n_train_clicks")


def _count_keys_per_split(df: DataFrame, key: str, name: str) -> DataFrame:
    """Count each split's distinct keys as ``name`` and exclusive keys as ``{name}_only_here``."""
    split_names = array(
        *[
            when(bool_or(col("split_name") == label), label)
            for label in (TRAIN, VALIDATION)
        ]
    )
    splits_by_key = df.groupBy(key).agg(array_compact(split_names).alias("sets"))
    return (
        splits_by_key.withColumn("split_name", explode("sets"))
        .groupBy("split_name")
        .agg(
            count("*").alias(name),
            count_if(size("sets") == 1).alias(f"{name}_only_here"),
        )
    )
