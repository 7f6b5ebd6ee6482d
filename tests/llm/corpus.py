"""Helpers for small test corpora. All words, names, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    a b bucket component count digest doc ids kept key length line_no m node offset pii rank_no
    removed_lines removed_runs row score secrets sequence_id set start toxic
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " \t\r\n\v\f padded \r\n",
    "It's   they'll  I'M ~ 12 ~~ 3.5 \n\n  indented\ttab",
    "no break   em space   next\x85line \x1c \x00 end 　 ",
    "Ünïcödé é ́ İß ΟΔΟΣ 漢字かな \U0001f600\U0001f600 \U0001d7d8",
    "<|endoftext|> <|startoftext|>",
    "a" * 3000,
    " " * 500 + "x" + "!?" * 400,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "ble",
        "é",
        "en",
        "er",
        "ha",
        "ing",
        "ka",
        "lo",
        "mu",
        "nd",
        "ou",
        "sh",
        "ti",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows) -> DataFrame:
    """Build documents from (doc_id, text) pairs, with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, docs, labels=()) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet")).sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}
