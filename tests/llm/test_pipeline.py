"""Corpus pipeline tests. The injected toxic terms and the email address are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from slaterank.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_with_ids,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_its_injected_content(spark, library_ids, tmp_path):
    rng = random.Random(20)
    texts = {n: generate_text(rng, 100) for n in range(200)}
    toxic = {
        n: f"{generate_text(rng, 50)} grobnitz {generate_text(rng, 50)} grobnitz"
        for n in range(200, 260)
    }
    unique_line = generate_text(rng, 30)
    injected = {
        300: texts[1],
        301: f"{texts[2]}\n{unique_line}",
        302: f"{texts[3]} too",
        303: "Ask jo@example.org",
        304: None,
    }
    rows = [
        (n, text, "en", "web", len(text or ""))
        for n, text in (texts | toxic | injected).items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in range(10, 250)]
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path / "in", rows, labels), str(tmp_path)
    ).collect()

    expected = texts | injected
    changes_by_stage = {
        "toxicity": ({}, []),
        "line_dedup": ({301: unique_line}, [300]),
        "near_dedup": ({}, [302]),
        "pii": ({303: "Ask [EMAIL]"}, []),
    }
    for stage, (rewritten, dropped) in changes_by_stage.items():
        expected = {
            n: text for n, text in (expected | rewritten).items() if n not in dropped
        }
        actual = [
            tuple(row.values())
            for row in pq.read_table(tmp_path / stage).sort_by("doc_id").to_pylist()
        ]
        assert actual == [
            (n, text, "en", "web", len(text or "")) for n, text in expected.items()
        ]
    ids = library_ids("byte_bpe_50k.json", [text or "" for text in expected.values()])
    assert {row.doc_id: list(memoryview(row.ids).cast("I")) for row in chunks} == dict(
        zip(expected, ids)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, medium, name, stage
):
    docs = make_documents_with_ids(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")],
    )
    result, empty_result = run_concurrently(
        spark,
        lambda: stage(spark, docs, medium),
        lambda: stage(spark, docs.limit(0), medium).collect(),
    )
    assert {row.doc_id for row in result.collect()} == {
        *range(len(EDGE_CASE_TEXTS)),
        None,
        50,
    }
    assert name == "packing" or result.dtypes == docs.dtypes
    assert empty_result == []
