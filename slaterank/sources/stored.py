"""Parquet tables with atomic, idempotent overwrites, appends and upserts.

Every write goes to a new subfolder, a *commit*, and becomes visible only once Spark has written its
``_SUCCESS`` marker there. Readers therefore never see a partial write, and no files are overwritten
or deleted. A write may carry a tag, such as a batch or delivery id; writing the same tag again is
a no-op. A table supports one writer at a time.

All metadata is encoded in the commit name, ``commit=<number>-from<first>-<key columns>-<tag>``.
A commit supersedes the earlier commits numbered ``first`` and above.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from slaterank.operators.joins import lookup, build_bloom_splitter
from slaterank.sources import files

COMMITS_PER_MERGE = 16

_COMMIT_NAME_PATTERN = re.compile(r"commit=([0-9]+)-from([0-9]+)-([\w.]*)-(.*)")
_TAG_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")


class _Commit(NamedTuple):
    number: int
    first: int
    key: list[str]
    tag: str
    name: str


class StoredTable:
    """A table stored as a sequence of commits under ``path``.

    If the writer sets a ``key``, added rows replace all earlier rows with the same key (an upsert);
    otherwise they are appended. With a ``schema``, the table reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._format = file_format

    def exists(self) -> bool:
        return bool(self._current_commits())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has completed."""
        return bool(tag and self._tagged(tag))

    def last_tag(self) -> str:
        """Return the tag of the latest completed commit."""
        return "".join(commit.tag for commit in self._current_commits()[-1:])

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table's contents with ``rows``."""
        if not self.has(tag):
            self._write(rows, tag, first=0)

    def add(self, rows: DataFrame, tag: str) -> None:
        """Upsert or append ``rows``, once per tag."""
        if not self.has(tag):
            self._write(rows, tag)
        self._merge_recent_commits()

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self._combine(self._current_commits())

    def read_in_full(self) -> DataFrame:
        """Return the same rows as ``read``, optimized for a full scan.

        A Bloom filter of the keys found in multiple commits keeps most others out of the shuffle.
        """
        commits = self._current_commits()
        rows = self._scan(commits)
        if len(commits) < 2 or not commits[-1].key or "commit" not in rows.columns:
            return rows.drop("commit")
        key = commits[-1].key
        key_flags = rows.groupBy(*key).agg(
            (F.min("commit") < F.max("commit")).alias("_rewritten")
        )
        bloom_split = build_bloom_splitter(key_flags.filter("_rewritten").select(*key))
        _, written_once = bloom_split(rows.drop("commit"))
        return written_once.unionByName(
            self._combine(commits, lambda df: bloom_split(df)[0])
        )

    def read_tag(self, tag: str) -> DataFrame:
        """Return the rows written with this tag."""
        return self._combine(self._tagged(tag))

    def read_matching(
        self, rows: DataFrame, on: Sequence[str] = (), *, scattered: bool = False
    ) -> DataFrame:
        """Semi-join the table with ``rows`` on the columns ``on``, which default to the table key.

        A range filter on the first join column is pushed down to the scan. If its values increase
        over time, a batch therefore reads only recent files, however long the table's history is.
        If they are ``scattered`` across it, a Bloom filter drops most non-matching rows before the
        shuffle.
        """
        on, commits = list(on or self.key), self._current_commits()
        if not commits:
            return self._combine(commits)
        min_key, max_key = rows.agg(F.min(on[0]), F.max(on[0])).first()
        bloom_split = (
            build_bloom_splitter(rows.to(self._scan(commits).select(*on).schema))
            if scattered
            else None
        )

        def filter_matching(stored: DataFrame) -> DataFrame:
            candidates = stored.filter(col(on[0]).between(min_key, max_key))
            if bloom_split:
                candidates, _ = bloom_split(candidates)
            return lookup(candidates, rows.select(*on).distinct(), on, "left_semi")

        if set(on) <= set(commits[-1].key):
            return self._combine(commits, filter_matching)
        return filter_matching(self._combine(commits))

    def _merge_recent_commits(self) -> None:
        """Compact the latest commits whenever enough of them cover a similar number of writes.

        Over n writes, a row is rewritten about log n times and a read opens about log n folders.
        """
        while (
            len(recent := self._current_commits()[-COMMITS_PER_MERGE:])
            == COMMITS_PER_MERGE
        ):
            oldest_span, *_, newest_span = (
                commit.number - commit.first + 1 for commit in recent
            )
            if oldest_span >= 2 * newest_span:
                return
            merged = self._combine(recent)
            compacted = merged.repartitionByRange(*self.key) if self.key else merged
            self._write(compacted, tag="", first=recent[0].first)

    def _combine(
        self,
        commits: list[_Commit],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest rows per key. ``key_filter`` may drop entire keys before the merge."""
        if len(commits) < 2 or not commits[-1].key:
            return key_filter(self._scan(commits)).drop("commit")
        # The oldest commit is usually the bulk of the table, so exclude it from the window.
        key = commits[-1].key
        changes = key_filter(self._scan(commits[1:]))
        unchanged = key_filter(self._scan(commits[:1])).join(
            changes.select(*key), key, "left_anti"
        )
        if len(commits) > 2:
            recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc("commit")))
            changes = (
                changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
            )
        return changes.unionByName(unchanged).drop("commit")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not commits:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        reader = self.spark.read.format(self._format).options(
            basePath=self.path, header=True
        )
        paths = [files.join(self.path, commit.name) for commit in commits]
        if self._schema is None:
            return reader.load(paths)
        rows = reader.schema(self._schema).load(paths)
        # An empty partitioned table has no files, and therefore no commit column.
        return rows.select(*self._schema.names, *{"commit"}.intersection(rows.columns))

    def _write(self, rows: DataFrame, tag: str, first: int | None = None) -> None:
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag may hold letters, digits, '_', '.' and '-' only, got {tag!r}"
            )
        number = max((commit.number for commit in self._attempts()), default=0) + 1
        first = number if first is None else first
        name = f"commit={number:010d}-from{first}-{'.'.join(self.key)}-{tag}"
        writer = rows.write.format(self._format).partitionBy(*self._partition_by)
        writer.option("header", True)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(files.join(self.path, name))
        self._schema = rows.schema

    def _attempts(self) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [
            _Commit(
                int(match[1]),
                int(match[2]),
                re.findall(r"\w+", match[3]),
                match[4],
                match[0],
            )
            for match in filter(None, matches)
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        return files.exists(self.spark, files.join(self.path, commit.name, "_SUCCESS"))

    def _tagged(self, tag: str) -> list[_Commit]:
        return [c for c in self._attempts() if c.tag == tag and self._is_complete(c)]

    def _current_commits(self) -> list[_Commit]:
        """List the completed commits that have not been superseded, oldest first."""
        commits = []
        for commit in reversed(self._attempts()):
            if (not commits or commit.number < commits[0].first) and self._is_complete(
                commit
            ):
                commits.insert(0, commit)
        return commits


def publish(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``rows`` and return the stored data."""
    table = StoredTable(
        rows.sparkSession, files.join(folder, name), file_format=file_format
    )
    table.replace(rows)
    return table.read()
