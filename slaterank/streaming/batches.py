"""Micro-batch processing with exactly-once semantics.

Spark replays an unfinished batch with the same rows and batch id. Handlers pass the batch's tag
with every write, and ``StoredTable`` skips tags that are already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaterank.sources import files
from slaterank.sources.scratch import materialize, temporary_scratch
from slaterank.sources.stored import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger options. Set ``every`` (e.g. ``"1 minute"``) to keep a job running when idle."""

    files_per_batch: int = 1000
    every: str | None = None


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    number: int

    @property
    def tag(self) -> str:
        return f"batch_{self.number}"


def run_batches(
    job_name: str,
    stream: DataFrame,
    handler: Callable[[Batch], None],
    output: str,
    pace: Pace,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> None:
    """Apply ``prepare`` to each micro-batch of ``stream`` and pass the result to ``handler``.

    Checkpoints are stored under ``job_name`` so that jobs can share an ``output``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch because handlers read it several times. Use the caller's session,
        # as the stream's own may have adaptive query execution disabled.
        with temporary_scratch(stream.sparkSession):
            handler(
                Batch(
                    materialize(prepare(batch_df), stream.sparkSession, sized=True),
                    batch_id,
                )
            )

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", files.join(output, "progress", job_name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_running_totals(totals: StoredTable, increments: DataFrame, tag: str) -> None:
    """Add ``increments`` to the running totals by key, once per tag."""
    if totals.has(tag):
        return
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in totals.key
    ]
    if totals.exists():
        increments = materialize(increments.groupBy(*totals.key).agg(*sums))
        increments = increments.unionByName(totals.read_matching(increments))
    totals.add(increments.groupBy(*totals.key).agg(*sums), tag)
