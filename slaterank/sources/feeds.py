"""Readers for raw CSV feeds.

A feed is a CSV file with a header (or a folder of such files), or a Parquet table of the file's
numbered lines. Each line is classified as *skipped* if it is blank or the header, a *record* if it
has as many fields as the header, and *malformed* otherwise.

Lines are parsed with column expressions instead of Spark's CSV reader. With column pruning, that
reader only detects a wrong field count in the columns a query selects, so different queries would
see different records. It also cannot return the lines that it drops.
"""

import csv
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from slaterank.functions.csv_text import split_fields, cast_field
from slaterank.operators.joins import lookup
from slaterank.sources import files
from slaterank.sources.scratch import materialize

LINE_SCHEMA = "line_no bigint, line string"
MAX_HEADERS = 16  # Limit on distinct headers across the files in a single read.


@dataclass(frozen=True)
class Feed:
    file_name: str
    line_table: str
    typed_table: str
    header: str

    @property
    def columns(self) -> list[str]:
        return self.header.split(",")


CLICKS = Feed(
    "clicks_train.csv", "click_lines", "ad_impressions", "display_id,ad_id,clicked"
)
EVENTS = Feed(
    "events.csv",
    "event_lines",
    "display_events",
    "display_id,uuid,document_id,shown_at,platform,country",
)
VIEWS = Feed(
    "page_views_sample.csv",
    "view_lines",
    "page_views",
    "uuid,document_id,viewed_at,platform,referrer",
)
ADS = Feed(
    "promoted_content.csv",
    "promoted_lines",
    "promoted_content",
    "ad_id,document_id,campaign_id,advertiser_id",
)
DOCUMENTS = Feed(
    "documents_meta.csv",
    "meta_lines",
    "documents_meta",
    "document_id,source_id,publisher_id",
)
FEEDS = (CLICKS, EVENTS, VIEWS, ADS, DOCUMENTS)


@dataclass(frozen=True)
class CsvLines:
    """The raw lines of a feed and the header used to parse them.

    If ``other_headers`` is non-empty, each line carries its own header in the ``header`` column.
    """

    lines: DataFrame
    header: str
    other_headers: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The columns common to all headers."""
        other_columns = [_parse_header(header) for header in self.other_headers]
        return [
            name
            for name in _parse_header(self.header)
            if all(name in names for names in other_columns)
        ]

    def surplus(self) -> Column:
        """Return actual minus expected field count for a ``split()`` row, or null if skipped."""
        expected_count = self._by_header(lambda header: len(_parse_header(header)))
        return when(~col("skipped"), size("fields") - expected_count)

    def split(self) -> DataFrame:
        """Return every line with a ``skipped`` flag and a parsed ``fields`` array."""
        fields = _with_optimizer_barrier(split_fields(col("line")).alias("fields"))
        return self.lines.select("*", self._is_skipped().alias("skipped"), fields)

    def field(self, name: str) -> Column:
        """Return the named field of a ``split()`` row as a string, or null if it is empty."""

        def get_field_index(header: str) -> int:
            if name not in _parse_header(header):
                raise ValueError(f"the header {header!r} has no column {name!r}")
            return _parse_header(header).index(name)

        return nullif(get("fields", self._by_header(get_field_index)), lit(""))

    def records(self, *names: str) -> DataFrame:
        """Return the named columns (all by default) of every record as strings."""
        columns = [self.field(name).alias(name) for name in names or self.columns]
        return self._record_lines().select(*columns)

    def typed(self, *names: str, with_line_no: bool = False) -> DataFrame:
        """Return the named columns (all by default) of every record, cast to their data types."""
        columns = [
            cast_field(name, self.field(name)).alias(name)
            for name in names or self.columns
        ]
        line_no_columns = ["line_no"] if with_line_no else []
        return self._record_lines().select(
            *line_no_columns, _with_optimizer_barrier(*columns)
        )

    def malformed(self) -> DataFrame:
        """Return the raw lines that have too few or too many fields."""
        return self.split().filter(self.surplus() != 0).select("line_no", "line")

    def fingerprint(self) -> str:
        """Return a content hash that is independent of path, line order and file boundaries."""
        return fingerprint(self.lines.filter(~self._is_skipped()).select("line"))

    def _by_header(self, value_fn: Callable[[str], object]) -> Column:
        result = lit(value_fn(self.header))
        for header in self.other_headers:
            result = when(col("header") == header, value_fn(header)).otherwise(result)
        return result

    def _is_skipped(self) -> Column:
        return (trim("line") == "") | (col("line") == self._by_header(str))

    def _record_lines(self) -> DataFrame:
        return self.split().filter(self.surplus() == 0)


@dataclass(frozen=True)
class StreamingFeed:
    """A feed's streaming DataFrame and a function that converts each micro-batch to CSV lines."""

    stream: DataFrame
    lines_of: Callable[[DataFrame], CsvLines]


def fingerprint(df: DataFrame) -> str:
    """Return a content hash of ``df`` that is independent of row order."""
    row_hash = xxhash64(*[expr(f"coalesce(string({name}), '')") for name in df.columns])
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> CsvLines:
    """Read the feed's CSV file from ``folder``, falling back to its Parquet line table.

    Columns are resolved from each file's header, so reordered and extra columns are allowed.
    """
    source_name = _resolve_feed_source(spark, folder, feed)
    if source_name == feed.file_name:
        return read_csv(spark, files.join(folder, source_name), feed.header)
    return CsvLines(
        spark.read.schema(LINE_SCHEMA).parquet(files.join(folder, source_name)),
        feed.header,
    )


def read_csv(
    spark: SparkSession, path: str | list[str], default_header: str = ""
) -> CsvLines:
    """Read CSV files or folders of CSV files, using each file's own header.

    Consecutive line numbers would require an extra pass over the data, so ``line_no`` is only a
    sort key: a struct that preserves file order.
    """
    line_no = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    raw_df = spark.read.text(path)
    columns = [line_no.alias("line_no"), col("value").alias("line")]
    lines = raw_df.select(*columns)
    first_block_lines = raw_df.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    ).select(*columns)
    if len(raw_df.inputFiles()) < 2:
        header_row = first_block_lines.first()
        return CsvLines(lines, header_row.line if header_row else default_header)

    first_line = min_by("line", "line_no.row").alias("header")
    file_headers = materialize(
        first_block_lines.groupBy("line_no.file").agg(first_line)
    )
    distinct_headers = (
        file_headers.select("header").distinct().limit(MAX_HEADERS + 1).collect()
    )
    header, *other_headers = sorted(row.header for row in distinct_headers) or [
        default_header
    ]
    if other_headers:
        lines = lookup(lines.select("*", "line_no.file"), file_headers, "file").drop(
            "file"
        )
    csv_lines = CsvLines(lines, header, tuple(other_headers))
    if len(distinct_headers) > MAX_HEADERS or (other_headers and not csv_lines.columns):
        raise ValueError(
            f"the files do not look like one feed: {header!r}, {other_headers[0]!r}"
        )
    return csv_lines


def stream_feed(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int
) -> StreamingFeed:
    """Stream CSV files from the folder named after the feed, falling back to its line table.

    For CSV, only file paths are streamed, so a micro-batch can read each file with its own header.
    """
    source_name = _resolve_feed_source(spark, folder, feed)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    source_glob = files.build_stream_glob(folder, source_name)
    if source_name != feed.file_name:
        lines = reader.schema(LINE_SCHEMA).parquet(source_glob)
        return StreamingFeed(lines, lambda batch_df: CsvLines(batch_df, feed.header))

    def read_batch_files(batch_df: DataFrame) -> CsvLines:
        # Deduplicate paths: Spark repeats a batch's files if any file name looks like a glob.
        paths = {files.escape_glob(row.path) for row in batch_df.collect()}
        return read_csv(spark, sorted(paths), feed.header)

    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    file_stream = (
        reader.format("binaryFile").schema(binary_file_schema).load(source_glob)
    )
    return StreamingFeed(file_stream.select("path"), read_batch_files)


def _resolve_feed_source(spark: SparkSession, folder: str, feed: Feed) -> str:
    return files.find_first_existing(
        spark, folder, feed.file_name, f"{feed.line_table}.parquet"
    )


def _with_optimizer_barrier(*columns: Column) -> Column:
    """Wrap columns in a generator so the optimizer cannot inline them into every filter."""
    return inline(array(struct(*columns)))


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))
