"""Partition user-ad pairs once so that downstream steps can reuse the partitioning.

All pairs of a user share a *block*. They are shuffled together, so the repeated user id compresses
well. The few skewed users who would dominate a block are distributed over all blocks by ad instead.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from slaterank.operators.joins import lookup
from slaterank.parameters import SEED
from slaterank.session import ROWS_PER_TASK, get_shuffle_partitions

BLOCK_COLUMN = "_block"

_SAMPLED_IMPRESSIONS = 100_000  # limits the number of displays that are broadcast
_MAX_SKEWED_USERS = 4096


@dataclass(frozen=True)
class UserBlocks:
    """Skew-aware partitioner for user-ad pairs.

    ``spread`` holds the hashes of the skewed users. Both fields only affect performance.
    """

    n_blocks: int
    spread: tuple[int, ...]

    @classmethod
    def for_log(cls, impressions: DataFrame, events: DataFrame) -> "UserBlocks":
        """Size the blocks for a log, sampling to detect users who exceed a quarter of a block."""
        spark = impressions.sparkSession
        n_rows = impressions.count()
        n_tasks = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_blocks = max(math.ceil(n_rows / ROWS_PER_TASK), n_tasks)
        n_sampled = min(n_rows, _SAMPLED_IMPRESSIONS)
        sample = impressions.select("display_id").sample(
            n_sampled / max(n_rows, 1), SEED
        )
        sampled_events = events.join(
            broadcast(sample.groupBy("display_id").count()), "display_id"
        )
        user_counts = sampled_events.groupBy(xxhash64("uuid").alias("digest")).agg(
            F.sum("count").alias("n_rows")
        )
        skewed_users = user_counts.filter(
            col("n_rows") > n_sampled / n_blocks / 4
        ).orderBy(desc("n_rows"))
        return cls(
            n_blocks,
            tuple(user.digest for user in skewed_users.take(_MAX_SKEWED_USERS)),
        )

    def deal(self, pairs: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and repartition by it, unless the column is already present."""
        if BLOCK_COLUMN in pairs.columns:
            return pairs
        block_id = when(self._is_spread(), self._block("ad_id")).otherwise(
            self._block("uuid")
        )
        return pairs.withColumn(BLOCK_COLUMN, block_id).repartitionById(
            self.n_blocks, BLOCK_COLUMN
        )

    def distinct(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs, partitioned by block.

        Skewed users' pairs are deduplicated first, as their duplicates could overload a task.
        """
        skewed_pairs = pairs.filter(self._is_spread()).distinct()
        return self.deal(
            pairs.filter(~self._is_spread()).union(skewed_pairs)
        ).distinct()

    def lookup(
        self, pairs: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
    ) -> DataFrame:
        """Join the pairs to a user or ad lookup table, co-partitioning both by block.

        Ad rows are replicated once per block that references them, so ad lookups read ``pairs``
        twice.
        """
        pairs = self.deal(pairs)
        if join_key == "uuid":
            all_blocks = sequence(lit(0), lit(self.n_blocks - 1))
            target_blocks = when(self._is_spread(), all_blocks).otherwise(
                array(self._block(join_key))
            )
            replicated = lookup_df.withColumn(BLOCK_COLUMN, explode(target_blocks))
        else:
            replicated = lookup(
                pairs.select(join_key, BLOCK_COLUMN).distinct(),
                lookup_df,
                join_key,
                "inner",
            )
        return pairs.join(
            replicated.repartitionById(self.n_blocks, BLOCK_COLUMN),
            [join_key, BLOCK_COLUMN],
            how,
        )

    def _is_spread(self) -> Column:
        return xxhash64("uuid").isin(list(self.spread))

    def _block(self, key: str) -> Column:
        # Must be non-nullable, or Spark adds null filters that prevent shuffle reuse across steps.
        return zeroifnull(pmod(xxhash64(key), lit(self.n_blocks)).cast("int"))
