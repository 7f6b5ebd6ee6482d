"""Helpers for comparing Spark results with DuckDB queries and plain Python rows."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def query(folder: str, statement: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all completed tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def capture_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture shuffle rows written per stage in the block. The list is populated on exit."""
    return _capture_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def capture_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like ``capture_shuffle_rows``, but capture the compressed size in bytes."""
    return _capture_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _capture_stage_metric(
    spark: SparkSession, measure: Callable[..., int]
) -> Iterator[list[int]]:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    metrics = []
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    metrics += [
        measure(context.statusStore().lastStageAttempt(stage_id))
        for stage_id in stage_ids
    ]


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    """Assert that column names, scalar types and rows match the query's, ignoring row order."""
    with connect(folder) as connection:
        relation = connection.sql(statement)
        assert result.columns == relation.columns
        for (name, actual), expected in zip(result.dtypes, map(str, relation.types)):
            if not expected.endswith("[]"):
                assert actual == _SPARK_TYPES.get(expected, expected.lower()), name
        assert_same_rows(result.collect(), relation.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(map(_lists_to_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def assert_ranked(rows, score_column: str) -> None:
    """Assert that ``rank_no`` numbers each display's rows from 1 by descending score, then ad id."""
    ordered = sorted(
        rows, key=lambda row: (row.display_id, -row[score_column], row.ad_id)
    )
    for _, display_rows in groupby(ordered, key=lambda row: row.display_id):
        ranks = [row.rank_no for row in display_rows]
        assert ranks == list(range(1, len(ranks) + 1))


def compute_pairwise_auc(scored: list[tuple[float, bool]]) -> float:
    """Return the probability that a clicked row outscores an unclicked one; ties count as half."""
    positive_scores = np.array([score for score, click in scored if click])
    negative_scores = np.array([score for score, click in scored if not click])
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
