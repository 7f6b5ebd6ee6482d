"""Deduplicate repeated runs of lines using only Spark SQL functions.

Lines are encoded as integer ids and documents as sequences of ids. A unique line cannot be part of
a repeat, so it ends a sequence, and identical sequences are deduplicated before sorting. In the
suffix array of the sequences, each longest common prefix (LCP) interval holds all occurrences of
one repeated run. The earliest occurrence is kept.

Lines are split on ``\\n`` and compared exactly. Blank lines are ignored when matching and are
removed only when they fall inside a run. Documents are ordered by ``doc_id`` (nulls last), then by
text hash. Rows with the same id and text are treated as one document and get the same result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    first,
    flatten,
    greatest,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from slaterank.llm.documents import (
    document_key,
    join_document_results,
    with_text,
    remove_lines,
)
from slaterank.llm.suffix_array import (
    build_lcp_array,
    find_lcp_intervals,
    sort_suffixes,
)
from slaterank.operators.joins import lookup
from slaterank.parameters import check_at_least
from slaterank.sources.scratch import materialize

# A run qualifies if it meets either threshold. A single short line can easily repeat by chance.
MIN_LINES = 2
MIN_CHARS = 50


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return every row of ``docs`` with the lines reported by ``find_repeated_runs`` removed.

    Adds ``n_removed_lines`` and the ``removed_runs`` array. Texts with no repeated runs, including
    null texts, are unchanged. The first occurrence of every line is always kept.
    """
    runs = find_repeated_runs(docs, min_lines, min_chars)
    run_struct = struct(*[name for name in runs.columns if name != "doc"])
    runs_by_doc = runs.groupBy("doc").agg(
        sort_array(collect_list(run_struct)).alias("removed_runs")
    )
    annotated = join_document_results(docs, runs_by_doc, document_key())
    annotated = annotated.withColumn("removed_runs", coalesce("removed_runs", array()))
    line_ranges = transform(
        "removed_runs", lambda run: sequence(run.first_line, run.last_line)
    )
    removed_lines = flatten(line_ranges)
    return with_text(
        annotated.withColumn("n_removed_lines", size(removed_lines)),
        remove_lines(removed_lines),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply ``dedup_lines``, drop rows it makes blank, and return only the input columns."""
    other_columns = struct("*").dropFields("text").alias("row")
    deduped = dedup_lines(
        docs.select("doc_id", "text", other_columns), min_lines, min_chars
    )
    filtered = deduped.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    output_columns = [
        name if name == "text" else col("row")[name].alias(name)
        for name in docs.columns
    ]
    return with_text(filtered.select(*output_columns), col("text"))


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Find duplicates of earlier runs of at least ``min_lines`` lines or ``min_chars`` characters.

    Each row covers the zero-based lines ``first_line`` to ``last_line`` of ``doc``. This range is a
    suffix of a run with ``run_lines`` lines and ``n_copies`` occurrences. The run is right-maximal
    (no following line extends all occurrences) and first occurs at ``source_line`` of
    ``source_doc_id``. Where runs overlap, the shared lines belong to the run that starts first.
    """
    check_at_least("min_lines", min_lines, 1)
    candidate_runs = materialize(_find_candidate_runs(docs))
    sequences = materialize(_deduplicate_sequences(candidate_runs))
    repeats = _find_repeats(sequences, min_lines)

    explode_repeats_expr = """inline(transform(repeats, r -> (
        line_nos[r.offset] AS first_line,
        line_nos[r.offset + r.run_lines - 1] AS last_line,
        ends[r.offset + r.run_lines - 1] - starts[r.offset] AS run_chars,
        r.run_lines AS run_lines, r.n_copies AS n_copies, r.source AS source)))"""
    duplicates = (
        lookup(candidate_runs.drop("symbols"), repeats, "sequence", "inner")
        .selectExpr("doc", explode_repeats_expr)
        .filter(f"run_lines >= {min_lines} OR run_chars >= {min_chars}")
        .filter("doc != source.doc OR first_line != source.line_no")
    )
    doc_window = Window.partitionBy("doc").orderBy("first_line", desc("last_line"))
    last_covered_line = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn(
            "first_line", greatest("first_line", last_covered_line + 1)
        )
        .filter("first_line <= last_line")
        .selectExpr(
            *("doc", "first_line", "last_line", "run_lines", "n_copies"),
            *("source.doc.doc_id AS source_doc_id", "source.line_no AS source_line"),
        )
    )


def _find_candidate_runs(docs: DataFrame) -> DataFrame:
    """Return one row per run of consecutive lines that each occur more than once in the corpus.

    The array columns hold each line's id, line number, and cumulative character counts at its start
    and end.
    """
    explode_lines_expr = r"""posexplode(filter(
        transform(split(text, '\n'), (line, n) -> if(line RLIKE '\\S',
            (n AS line_no, length(line) AS width, unhex(md5(line)) AS digest), NULL)),
        line -> line IS NOT NULL)) AS (position, line)"""
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    lines = materialize(
        keyed_docs.selectExpr("doc", explode_lines_expr).select(
            "doc", "position", "line.*"
        )
    )
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        duplicate_digests.select(
            "digest", monotonically_increasing_id().alias("symbol")
        )
    )

    doc_window = Window.partitionBy("doc").orderBy("position")
    candidate_lines = (
        lookup(lines, line_ids, "digest", "inner")
        .distinct()
        .withColumn("stretch", col("position") - row_number().over(doc_window))
        .withColumn("end", F.sum("width").over(doc_window))
    )
    sorted_lines = expr(
        "sort_array(collect_list((line_no, symbol, end - width AS start, end)))"
    )
    runs = candidate_lines.groupBy("doc", "stretch").agg(sorted_lines.alias("lines"))
    return runs.selectExpr(
        *(
            "doc",
            "unhex(md5(string(lines.symbol))) AS sequence",
            "lines.symbol AS symbols",
        ),
        *("lines.line_no AS line_nos", "lines.start AS starts", "lines.end AS ends"),
    )


def _deduplicate_sequences(candidate_runs: DataFrame) -> DataFrame:
    return candidate_runs.groupBy("sequence").agg(
        first("symbols").alias("symbols"),
        count("*").alias("n_copies"),
        F.min(struct("doc", "line_nos")).alias("earliest"),
    )


def _find_repeats(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Return each ``sequence`` with an array of the ``repeats`` that start in it.

    LCP intervals nested more than ``min_lines`` deep are omitted because the shallower intervals
    starting at each of their lines already cover them. At least two levels are always needed to
    span blank lines.
    """
    suffixes = sort_suffixes(sequences)
    intervals = find_lcp_intervals(
        materialize(build_lcp_array(suffixes, sequences)), max(min_lines, 2)
    )
    source_lines = sequences.selectExpr(
        "sequence",
        "n_copies",
        "earliest.doc",
        "posexplode(earliest.line_nos) AS (offset, line_no)",
    )
    suffix_locations = suffixes.select("sequence", "offset", "rank").join(
        source_lines, ["sequence", "offset"]
    )
    occurrences = materialize(lookup(suffix_locations, intervals, "rank", "inner"))
    runs = occurrences.groupBy("level", "first_rank").agg(
        F.min("shared").alias("run_lines"),
        F.sum("n_copies").alias("n_copies"),
        F.min(struct("doc", "line_no")).alias("source"),
    )
    run_starts = occurrences.select("sequence", "offset", "level", "first_rank")
    repeat_struct = struct("offset", "run_lines", "n_copies", "source")
    return (
        lookup(
            run_starts, runs.filter("n_copies > 1"), ["level", "first_rank"], "inner"
        )
        .groupBy("sequence")
        .agg(collect_set(repeat_struct).alias("repeats"))
    )
