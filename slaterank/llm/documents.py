"""Document table readers and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from slaterank.sources import files


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, "documents.parquet"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, "labels.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a composite key that identifies a document and sorts by ``doc_id``, nulls last.

    Rows with the same id and text share a key. Rows with the same id but different text do not.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length(text_or_empty()).cast("bigint"))


def join_document_results(
    docs: DataFrame, results_df: DataFrame, join_key: Column
) -> DataFrame:
    """Left join ``results_df`` to ``docs``, matching ``join_key`` to its unique ``doc`` column.

    A shuffle hash join avoids sorting the much larger document texts.
    """
    result_cols = [name for name in results_df.columns if name != "doc"]
    doc_cols = [name for name in docs.columns if name.lower() not in result_cols]
    keyed_df = docs.select(struct("*").alias("row"), join_key.alias("key"))
    # See ``operators.joins.lookup`` for why the join is null-safe.
    joined_df = keyed_df.join(
        results_df.hint("shuffle_hash"), expr("key <=> doc"), "left"
    )
    return joined_df.select(
        *[col("row")[name].alias(name) for name in doc_cols], *result_cols
    )


def remove_lines(line_numbers: Column) -> Column:
    """Return the text with the lines at the given zero-based indices removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    filtered_text = let(split("text", "\n"), join_remaining_lines)
    return when(size(line_numbers) > 0, filtered_text).otherwise(col("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]
