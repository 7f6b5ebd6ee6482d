"""Skew-resistant exact deduplication that never sends all copies of a frequent text to one task.

Misra-Gries summaries identify candidate heavy hitters, and an exact count verifies them and picks
the id to keep. This small result is broadcast, so copies of frequent texts are resolved map-side.
Only the remaining digests are shuffled, and each accounts for at most about ``1 / counters`` of the
rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, sha2, struct, unhex

from slaterank.llm.documents import text_or_empty
from slaterank.operators.ordering import top_k
from slaterank.parameters import check_at_least
from slaterank.sources.scratch import materialize

NUM_COUNTERS = (
    8192  # Misra-Gries summary size, which also caps the number of broadcast rows
)


def find_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    Texts are compared without normalization, and the largest id in each duplicate group is kept.
    Null ids rank lowest. Repeated rows all count toward ``group_size`` and get the same ``kept``
    flag.
    """
    digests_df = materialize(docs.select("doc_id", _hash_text()))
    heavy_hitters_df = broadcast(find_heavy_hitters(digests_df, counters))
    window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {"keep_id": F.max("doc_id").over(window), "group_size": count("*").over(window)}
    )
    resolved_df = digests_df.join(heavy_hitters_df, "digest").unionByName(infrequent_df)
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that id repeats."""
    heavy_hitters_df = find_heavy_hitters(
        materialize(docs.select("doc_id", _hash_text())), counters
    )
    candidates_df = (
        docs.select("doc_id", _hash_text(), struct("*").alias("row"))
        .join(broadcast(heavy_hitters_df), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
    )
    return top_k(candidates_df, ["digest"], [desc("doc_id")], 1).select("row.*")


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for heavy-hitter digests.

    A heavy hitter is a duplicated digest found in more than ``1 / (counters + 1)`` of the rows.
    """
    check_at_least("counters", counters, 1)
    summaries_df = digests_df.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, weight bigint"
    )
    # Merge summaries by summing weights and keeping the largest. Most entries are residual noise.
    merged_df = summaries_df.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates_df = (
        merged_df.filter("weight > 1").orderBy(desc("weight"), "digest").limit(counters)
    )
    verified_df = (
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(digests_df.count() // (counters + 1), 1))
    )
    return materialize(verified_df)


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of the digests with at most ``counters`` entries.

    For n input rows, each weight underestimates the true count by at most ``n / (counters + 1)``.
    """
    summary = []
    for batch in batches:
        weighted_batch = batch.append_column(
            "weight", pa.array(np.ones(len(batch), np.int64))
        )
        combined = pa.Table.from_batches([*summary, weighted_batch])
        totals = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        reduced = pa.table([totals["digest"], weights], schema=weighted_batch.schema)
        summary = reduced.filter(weights > 0).to_batches()
    yield from summary


def _hash_text() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")
