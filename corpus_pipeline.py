"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from slaterank.llm.documents import read_documents
from slaterank.llm.jobs import build_document_chunks, train_toxicity_model
from slaterank.llm.line_dedup import drop_repeated_lines
from slaterank.llm.near_dedup import drop_near_duplicates
from slaterank.llm.packing import pack_chunks
from slaterank.llm.pii import fit_pii, redact_pii
from slaterank.llm.toxicity import drop_toxic
from slaterank.session import build_session
from slaterank.sources import files
from slaterank.sources.scratch import output_folder, temporary_scratch


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is scored as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words are never duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return redact_pii(docs, fit_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids and position in a sequence of at most 1,024 tokens."""
    return pack_chunks(build_document_chunks(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new ``<output_dir>/<stage>``."""
    output_dir = output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = files.join(output_dir, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.tables, arguments.output)
    pieces.selectExpr(
        "count_if(offset = 0) AS n_sequences", "sum(length) AS n_tokens"
    ).show()
