"""Tests for reading raw CSV feeds. The corrupted lines are synthetic test data."""

import gzip
import random
from datetime import datetime
from itertools import batched

import pytest

from slaterank.operators.profiling import profile_csv_lines
from slaterank.plans.inputs import RawFeeds
from slaterank.sources import feeds
from tests.builders import make_df, number_lines
from tests.compare import assert_same_rows


def lines_of(spark, header, *lines):
    return feeds.CsvLines(
        make_df(spark, feeds.LINE_SCHEMA, number_lines(header, *lines)), header
    )


def test_classifies_lines_as_skipped_malformed_or_record(spark):
    header = feeds.CLICKS.header
    csv = lines_of(
        spark, header, "1,10,1", "2,12", "3,13,0,", "", "  ", header, ",,", "2,abc,1"
    )
    assert profile_csv_lines(csv).first().asDict() == {
        "n_lines": 9,
        "n_skipped": 4,
        "n_short": 1,
        "n_long": 1,
        "n_records": 3,
        "n_bad_integers": 1,
    }
    assert [row.line for row in csv.malformed().collect()] == ["2,12", "3,13,0,"]
    assert csv.records("display_id").count() == csv.typed().count() == 3


def test_parses_integers_and_nulls_invalid_values(spark):
    cases = {" 7 ": 7, "+7": 7, "007": 7, '" 7"': 7, "-0": 0, "0" * 40 + "1": 1}
    cases |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    for invalid in [
        "",
        " ",
        "+",
        "n/a",
        "NULL",
        "1.5",
        "1.",
        "1e2",
        "７",
        "\t7",
        "7 7",
        str(2**63),
    ]:
        cases[invalid] = None
    csv = lines_of(spark, "ad_id,note", *[f"{text},x" for text in cases])
    assert (
        dict(zip(cases, [row.ad_id for row in csv.typed().collect()], strict=True))
        == cases
    )


def test_parses_labels_as_32_bit_integers(spark):
    csv = lines_of(spark, "clicked,note", f"{2**31 - 1},x", f"{2**31},x")
    assert [row.clicked for row in csv.typed().collect()] == [2**31 - 1, None]


def test_timestamp_parsing_is_strict_and_ignores_session_timezone(spark):
    invalid = ["2024-03-10", "2024-03-10 02:30:00"]
    invalid += ["2024-13-01 00:00:00.000", "2023-02-29 00:00:00.000"]
    invalid += [
        "2024-03-10 24:00:00.000",
        "2024-03-10T02:30:00.125",
        " 2024-03-10 02:30:00.125",
    ]
    csv = lines_of(
        spark,
        "shown_at,note",
        *[f"{t},x" for t in ["2024-03-10 02:30:00.125", *invalid]],
    )
    timestamps = [row.shown_at for row in csv.typed().collect()]
    assert timestamps == [datetime(2024, 3, 10, 2, 30, 0, 125000)] + [None] * len(
        invalid
    )


def test_parses_quoted_commas_without_trimming_or_truncating(spark):
    long_text = "x," * 50_000
    csv = lines_of(
        spark, "a,b", '"1,2", padded ', '"",","', f'é,"{long_text}"', '"only,one"'
    )
    assert_same_rows(
        csv.records().collect(), [("1,2", " padded "), (None, ","), ("é", long_text)]
    )


def test_random_fields_round_trip_through_csv(spark):
    rng = random.Random(6)
    alphabet = "ab, ,\t\\'#é\u2028\U0001f600"
    fields = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(6000)]
    encoded = [
        f'"{text}"' if "," in text or rng.random() < 0.3 else text for text in fields
    ]
    csv = lines_of(spark, "one,two,three", *map(",".join, batched(encoded, 3)))
    assert [
        text or "" for record in csv.records().collect() for text in record
    ] == fields


def test_resolves_columns_from_file_header(spark, tmp_path):
    text = '﻿clicked,"note",ad_id,display_id\r\n1,"a,b",10,5\r\n0,11,5\r\n'
    (tmp_path / feeds.CLICKS.file_name).write_bytes(text.encode())
    assert RawFeeds(spark, str(tmp_path)).impressions().collect() == [(5, 10, 1)]


def test_reads_directory_of_plain_and_compressed_files(spark, tmp_path):
    feed_dir = tmp_path / feeds.CLICKS.file_name
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(f"{feeds.CLICKS.header}\n1,10,1\n")
    (feed_dir / "b.csv.gz").write_bytes(
        gzip.compress(f"{feeds.CLICKS.header}\n2,11,0\n".encode())
    )
    impressions = RawFeeds(spark, str(tmp_path)).impressions()
    assert_same_rows(impressions.collect(), [(1, 10, 1), (2, 11, 0)])


def test_resolves_header_per_file_in_directory(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    feed_dir = tmp_path / feeds.CLICKS.file_name
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(f"{feeds.CLICKS.header}\n1,10,1\n")
    (feed_dir / "b.csv").write_text(
        "\nad_id,note,display_id,clicked\n" + "20,x,2,0\n" * 50 + "3,30,0"
    )
    raw_feeds = RawFeeds(spark, str(tmp_path))
    assert_same_rows(
        raw_feeds.impressions().collect(), [(1, 10, 1)] + [(2, 20, 0)] * 50
    )
    assert [row.line for row in raw_feeds.feed(feeds.CLICKS).malformed().collect()] == [
        "3,30,0"
    ]

    (feed_dir / "c.csv").write_text("4,40,1\n")
    with pytest.raises(ValueError, match="4,40,1"):
        raw_feeds.impressions()


def test_deduplication_keeps_first_record_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [feeds.DOCUMENTS.header, *[f"{n % 150},{-n},1" for n in range(1500)]]
    (tmp_path / feeds.DOCUMENTS.file_name).write_text("\n".join(lines))
    catalogue = RawFeeds(spark, str(tmp_path)).catalogue(feeds.DOCUMENTS)
    assert_same_rows(catalogue.collect(), [(n, -n, 1) for n in range(150)])


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    raw_feeds = RawFeeds(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=feeds.CLICKS.file_name):
        raw_feeds.impressions()
    (tmp_path / feeds.CLICKS.file_name).write_text("display_id,ad_id\n1,2\n")
    with pytest.raises(ValueError, match="clicked"):
        raw_feeds.impressions()


def test_fingerprint_depends_on_content_but_not_order(spark):
    original, reordered, duplicated = (
        lines_of(spark, "a", *lines).fingerprint() for lines in ("xy", "yx", "xyy")
    )
    assert original == reordered != duplicated
