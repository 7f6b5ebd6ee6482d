import random
from bisect import bisect_left
from os.path import commonprefix

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from slaterank.llm.line_dedup import dedup_lines, drop_repeated_lines
from slaterank.llm.suffix_array import build_lcp_array, sort_suffixes
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import make_documents, make_documents_with_ids


def brute_force_line_dedup(texts, min_lines, min_chars):
    """Deduplicate by comparing every run of non-blank lines with all runs that start earlier."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        for start, first in enumerate(non_blank):
            for stop, last in enumerate(non_blank[start:], start + 1):
                run = tuple(lines[line_no] for line_no in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(first, last + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((len(results), deduped_text, len(removed)))
    return results


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(5)
    base = rng.choices([0, 1, 2**40], k=40)
    sequences = [[7] * 33, [7] * 16, [7], base, base, base[9:], [5, *base[:20], 5]]
    sequences += [rng.choices([0, 1], k=rng.randint(1, 25)) for _ in range(15)]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence int, symbols array<bigint>"
    )
    suffixes = {
        (n, i): symbols[i:]
        for n, symbols in enumerate(sequences)
        for i in range(len(symbols))
    }
    sorted_suffixes = sorted(suffixes.values())
    ranks = {
        position: bisect_left(sorted_suffixes, suffix)
        for position, suffix in suffixes.items()
    }

    ranked_df = sort_suffixes(df)
    assert {
        (row.sequence, row.offset): row.rank for row in ranked_df.collect()
    } == ranks
    expected = {
        (rank, len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
        for rank in ranks.values()
    }
    assert_same_rows(
        build_lcp_array(ranked_df, df).select("rank", "lcp").collect(), expected
    )


@pytest.mark.parametrize("min_lines, min_chars", [(1, 1), (2, 12), (5, 20)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    pool = ["a", "b", "A", "a ", "é" * 7, "a rather long line", "", " \t"]
    texts = [
        "\n".join(
            rng.choice([*pool, f"once {rng.random()}"])
            for _ in range(rng.randrange(25))
        )
        for _ in range(40)
    ]
    texts += texts[:3]
    result = dedup_lines(make_documents(spark, texts), min_lines, min_chars)
    actual = result.select("doc_id", "text", "n_removed_lines").collect()
    assert_same_rows(actual, brute_force_line_dedup(texts, min_lines, min_chars))


def test_reports_maximal_runs_and_sources_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    passage = "\n".join("pqrstuv")
    result = dedup_lines(
        make_documents(spark, [f"one\n{passage}\ntwo", f"3\n4\n{passage}", passage])
    )
    runs = {row.doc_id: row.removed_runs for row in result.collect()}
    assert runs == {0: [], 1: [(2, 8, 7, 3, 0, 1)], 2: [(0, 6, 7, 3, 0, 1)]}
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "Pandas", "InArrow")
    )


def test_orders_null_and_duplicate_ids_and_drops_emptied_documents(spark):
    rows = [
        (None, "x\ny"),
        (4, "x\ny"),
        (4, "x\ny"),
        (5, "x\n\ny\n"),
        (6, "x\ny\nz"),
        (7, None),
        (8, ""),
    ]
    docs = make_documents_with_ids(spark, rows)
    result = drop_repeated_lines(docs)
    assert result.schema.simpleString() == docs.schema.simpleString()
    expected = [(4, "x\ny"), (4, "x\ny"), (6, "z"), (7, None), (8, "")]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_deduplicates_long_document_of_identical_lines(spark):
    (row,) = dedup_lines(
        make_documents(spark, ["\n".join(["again"] * 70_000)])
    ).collect()
    assert (row.text, row.n_removed_lines) == ("again", 69_999)
