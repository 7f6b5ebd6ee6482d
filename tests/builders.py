"""Builders for small test input tables. All ids, users and addresses are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slaterank.sources.feeds import FEEDS, LINE_SCHEMA
from slaterank.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 9, 22)
SKEWED_DISPLAY_ID = 93  # in the validation split even at a 1% holdout fraction

_SCHEMAS = {**SCHEMAS, **{feed.line_table: LINE_SCHEMA for feed in FEEDS}}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all ten tables. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def add_stream_file(folder: Path, name: str, rows) -> None:
    """Add a Parquet file to a streaming source table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(_SCHEMAS[name], rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")


def number_lines(*lines: str) -> list[tuple[int, str]]:
    return [(3 * index + 1, line) for index, line in enumerate(lines)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows with nulls, duplicates, ties, extreme ids, and a skewed display, ad and user."""
    rng = random.Random(seed)
    ads = [*range(-3, 70), 2**31, 2**40, 2**63 - 1]
    documents = [*range(0, 30), 2**35]
    displays = [*range(-5, 400), 2**62]
    users = ["", " ", "a", "A", "a ", "a,b", "é", "é", "\U0001f600", "￮", "x" * 3000]
    users += [f"user{number}" for number in range(25)]

    def sample_or_null(values, hot_key=None):
        if rng.random() < 0.04:
            return None
        return (
            hot_key
            if hot_key is not None and rng.random() < 1 / 3
            else rng.choice(values)
        )

    def make_timestamp(display):
        offset = sample_or_null(
            [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
        )
        return (
            None
            if offset is None
            else START_TIME + timedelta(hours=(display or 0) % 60) + offset
        )

    def make_impressions(count):
        rows = []
        for _ in range(count):
            display = sample_or_null(displays, hot_key=SKEWED_DISPLAY_ID)
            ad = sample_or_null(ads[5:], hot_key=7)
            clicked = (
                0 if (ad or 0) % 3 == 0 else sample_or_null([0, 0, 0, 1, 1, -1, 2])
            )
            rows.append((display, ad, clicked, make_timestamp(display)))
        return rows + rows[:40] + [rows[0]] * 100

    def make_events(count):
        contexts = ["mobile", "Mobile", "desktop", ""], ["XA", "xa", "--", "XB"]
        rows = []
        for display in [
            SKEWED_DISPLAY_ID,
            SKEWED_DISPLAY_ID,
            *(sample_or_null(displays) for _ in range(count)),
        ]:
            user = sample_or_null(users, hot_key="robot")
            rows.append(
                (
                    display,
                    user,
                    sample_or_null(documents),
                    make_timestamp(display),
                    *map(sample_or_null, contexts),
                )
            )
        return rows + rows[:15]

    def make_views(count):
        referrers = ["https://one.example/", "https://two.example/?q=a,b"]
        return [
            (
                sample_or_null(users + ["viewer"]),
                sample_or_null(documents),
                make_timestamp(n),
                "mobile",
                sample_or_null(referrers),
            )
            for n in range(count)
        ]

    def make_promoted_content(ids):
        return [
            (
                ad,
                sample_or_null(documents),
                sample_or_null(range(60)),
                sample_or_null(range(5)),
            )
            for ad in ids
        ]

    def make_documents_meta(ids):
        return [
            (document, sample_or_null(range(6)), sample_or_null(range(4), hot_key=1))
            for document in ids
        ]

    # Synthetic values that are deliberately malformed.
    bad_numbers = ["n/a", "1.5", "７", "\t7", "1e2", "9" * 19, " ", "+", "- 7", "0x7"]
    bad_timestamps = [
        "2024-03-10",
        "2024-13-01 00:00:00.000",
        "2024-02-30 00:00:00.000",
    ]

    def to_csv_field(value):
        if value is None:
            return rng.choice(["", '""'])
        if isinstance(value, datetime):
            return rng.choice(
                bad_timestamps + [value.isoformat(" ", "milliseconds")] * 30
            )
        if isinstance(value, int) and rng.random() < 0.04:
            return rng.choice(
                [*bad_numbers, f" {value} ", f"{value:+}", f"{value:025}"]
            )
        return f'"{value}"' if "," in str(value) or rng.random() < 0.05 else str(value)

    feed_rows = [
        [row[:3] for row in make_impressions(1200)],
        make_events(300) + [(5, "newcomer", 1, START_TIME, "mobile", "XA")],
        make_views(100),
        make_promoted_content(ads[2:-2] + ads[10:20] + [None, 500]),
        make_documents_meta(documents[2:] + documents[5:10] + [None]),
    ]
    tables = {
        "ad_impressions": make_impressions(2500),
        "display_events": make_events(450),
        "page_views": make_views(200),
        "promoted_content": make_promoted_content(ads[:-6] + ads[-2:]),
        "documents_meta": make_documents_meta(documents[3:]),
    }
    for feed, rows in zip(FEEDS, feed_rows):
        lines = [",".join(map(to_csv_field, row)) for row in rows]
        bad_lines = [
            "",
            "   ",
            feed.header,
            lines[0] + ",",
            lines[1].partition(",")[0],
            "stop " * 2000,
        ]
        bad_lines += ["," * (len(feed.columns) - 1), "\t"]
        tables[feed.line_table] = number_lines(
            feed.header, *lines[:20], *bad_lines, *lines[20:]
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
