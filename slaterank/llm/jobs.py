"""Jobs that run each operator on the ``documents`` table in a directory.

Jobs return compact reports that summarize spans and token ids as counts and checksums. Call the
operators directly for the full texts, spans and ids. ``tokenizer_dir`` is the directory containing
the vocabulary files and defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from slaterank.llm.byte_bpe import encode_texts
from slaterank.llm.documents import read_documents, read_labels
from slaterank.llm.exact_dedup import find_exact_duplicates
from slaterank.llm.line_dedup import dedup_lines
from slaterank.llm.near_dedup import find_near_duplicates
from slaterank.llm.packing import tokenize_and_chunk, pack_chunks
from slaterank.llm.pii import find_pii, fit_pii
from slaterank.llm.pii_candidates import BASE_KINDS
from slaterank.llm.quality import assess_quality
from slaterank.llm.secret_scan import PATTERNS, find_secrets
from slaterank.llm.token_files import read_token_files, write_token_files
from slaterank.llm.tokenizing import read_vocabulary
from slaterank.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from slaterank.sources import files
from slaterank.sources.scratch import output_folder

END_ID = 2
_NUM_FOLDS = 5


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines and report the number of lines removed per document."""
    return dedup_lines(read_documents(spark, folder)).drop("removed_runs")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report all PII spans per document, with counts and a checksum of the base spans."""
    docs = read_documents(spark, folder)
    pii_df = find_pii(docs, fit_pii(docs))
    return _build_span_report(
        pii_df, F.col("pii"), F.filter("pii", lambda span: span.base), BASE_KINDS
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report all secret spans per document, with counts and a checksum of known-pattern matches."""
    secrets_df = find_secrets(read_documents(spark, folder))
    pattern_spans = F.filter("secrets", lambda span: span.kind.isin(*PATTERNS))
    return _build_span_report(secrets_df, F.col("secrets"), pattern_spans, PATTERNS)


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with a five-word shingle similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and whether it passes after per-source boilerplate removal."""
    quality_df = assess_quality(read_documents(spark, folder))
    return quality_df.withColumn("n_removed_lines", size("removed_lines")).drop(
        "removed_lines"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level token count and checksums of its ids and decoded bytes."""
    ranks = read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_texts(read_documents(spark, folder), ranks, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's toxicity ``score`` with a model trained without ``held_out`` rows."""
    scored_df = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the ``labels`` table, excluding null ids and a deterministic 20% holdout."""
    train_labels_df = read_labels(spark, folder).filter(~_is_held_out())
    return fit_toxicity(read_documents(spark, folder), train_labels_df)


def token_files(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ``<output>/tokens``, then read them back for a per-document report."""
    dataset_path = files.join(output_folder(spark, output), "tokens")
    tokenizer = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_documents(spark, folder), dataset_path, tokenizer, END_ID)
    return _with_crc32(read_token_files(spark, dataset_path)).drop("ids")


def sequence_packing(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and report their positions."""
    return pack_chunks(
        build_document_chunks(read_documents(spark, folder), tokenizer_dir).drop("ids")
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of byte-level tokens, with their ``ids`` and CRC32 checksum."""
    tokenizer = read_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return _with_crc32(tokenize_and_chunk(docs, tokenizer, END_ID))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the largest id and the size of each document's exact-duplicate group."""
    dedup_df = find_exact_duplicates(read_documents(spark, folder))
    return dedup_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _is_held_out() -> Column:
    return coalesce(crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(True))


def _with_crc32(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids"))


def _build_span_report(
    docs: DataFrame, spans: Column, base: Column, kinds: Iterable[str]
) -> DataFrame:
    def format_spans(col: Column) -> Column:
        formatted = transform(
            col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base, lambda span: span.kind == kind)).cast("bigint")

    return docs.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
