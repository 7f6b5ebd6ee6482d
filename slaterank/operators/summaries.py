"""Helpers for building small summary reports. Summary rows are produced even for empty input."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from slaterank.operators.joins import union_by_name


def aggregate_cases(
    df: DataFrame, label_column: str, cases: Mapping[object, Iterable[Column]]
) -> DataFrame:
    """Compute one row of aggregates per case in a single pass, keyed by ``label_column``."""
    case_structs = [
        struct(lit(key).alias(label_column), *aggregates)
        for key, aggregates in cases.items()
    ]
    return df.agg(array(*case_structs).alias("results")).select(inline("results"))


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending each one's name as ``label_column``."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def combine_summary_columns(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def unpivot_counts(summary: DataFrame, label_column: str) -> DataFrame:
    """Unpivot a row of counts, putting column names in ``label_column`` and values in ``n``."""
    return summary.unpivot([], summary.columns, label_column, "n")


def create_single_row_df(
    spark: SparkSession, values: Sequence, schema: str
) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    row = struct(*map(lit, values)).cast(f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(inline(array(row)))
