"""Exact profiling statistics for tables and raw CSV lines."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    nullif,
    when,
    zeroifnull,
)

from slaterank.functions.csv_text import is_integer_column, cast_field
from slaterank.operators.joins import union_by_name
from slaterank.operators.summaries import aggregate_cases
from slaterank.sources.feeds import CsvLines
from slaterank.sources.scratch import materialize


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate for the exact distinct count, counting null as a value if it occurs."""
    return expr(f"count(DISTINCT `{column}`) + least(count_if(`{column}` IS NULL), 1)")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the result is deterministic."""
    return df.orderBy(*[asc_nulls_last(name) for name in df.columns]).limit(n)


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and distinct values of every column in a single scan."""
    aggregations = {
        name: [
            count("*").alias("n_rows"),
            expr(f"count_if(`{name}` IS NULL) AS n_null"),
            count_distinct_with_null(name).alias("n_distinct"),
        ]
        for name in df.columns
    }
    return aggregate_cases(df, "column_name", aggregations)


def drift(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each column's distribution drift between ``old`` and ``new``.

    ``n_new_values`` and ``n_gone_values`` count the values that only one side has, and
    ``new_share`` is the share of new rows with such a value. ``distance`` is the total variation
    distance between the two distributions. Null is one value, and empty strings count as null.
    """
    string_cols = [
        nullif(col(name).cast("string"), lit("")).alias(name) for name in columns
    ]
    inputs = {False: old, True: new}
    combined = union_by_name(
        df.select(*string_cols, lit(is_new).alias("is_new"))
        for is_new, df in inputs.items()
    )
    counts = materialize(
        combined.unpivot("is_new", list(columns), "name", "value")
        .groupBy("name", "value")
        .agg(expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new"))
        .groupBy("name", "n_old", "n_new")
        .count()
    )
    row_counts = [
        zeroifnull(F.sum(col(name) * col("count"))) for name in ("n_old", "n_new")
    ]
    old_total, new_total = (
        counts.filter(col("name") == columns[0]).agg(*row_counts).first()
    )
    old_share = f"try_divide(n_old, {old_total})"
    new_share = f"try_divide(n_new, {new_total})"

    def build_metrics(name: str) -> list[Column]:
        def weighted_sum(value_expr: str) -> Column:
            return F.sum(when(col("name") == name, expr(value_expr) * col("count")))

        return [
            zeroifnull(weighted_sum("int(n_old = 0)")).alias("n_new_values"),
            zeroifnull(weighted_sum("int(n_new = 0)")).alias("n_gone_values"),
            weighted_sum(f"int(n_old = 0) * {new_share}").alias("new_share"),
            weighted_sum(f"abs({old_share} - {new_share}) / 2").alias("distance"),
        ]

    return aggregate_cases(
        counts, "column_name", {name: build_metrics(name) for name in columns}
    )


def profile_csv_lines(csv: CsvLines) -> DataFrame:
    """Return one row counting the lines by parse outcome and the records with invalid integers."""
    cast_failures = (
        csv.field(name).isNotNull() & cast_field(name, csv.field(name)).isNull()
        for name in filter(is_integer_column, csv.columns)
    )
    has_cast_failure = reduce(or_, cast_failures, lit(False))
    lines = csv.split().select(
        "skipped", csv.surplus().alias("surplus"), has_cast_failure.alias("damaged")
    )
    return lines.selectExpr(
        "count(*) AS n_lines",
        "count_if(skipped) AS n_skipped",
        "count_if(surplus < 0) AS n_short",
        "count_if(surplus > 0) AS n_long",
        "count_if(surplus = 0) AS n_records",
        "count_if(surplus = 0 AND damaged) AS n_bad_integers",
    )
