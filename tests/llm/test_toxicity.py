"""Tests for the toxicity classifier. The insults and their misspellings are synthetic."""

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from slaterank.llm import jobs
from slaterank.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import assert_same_rows, compute_pairwise_auc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_texts,
    write_corpus,
)

INSULTS = ["grobnitz", "wurzelfop", "dappyscrog"]
MISSPELLED_INSULTS = ["grobnittz", "wurze1fop", "DAPPYSCROGG!"]


def generate_toxic_text(rng, insults, n_words):
    return " ".join(
        f"{generate_text(rng, 40)} {rng.choice(insults)}" for _ in range(n_words // 40)
    )


def read_labels(folder):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder, "labels.parquet")).to_pylist()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    texts = [
        (
            generate_toxic_text(rng, INSULTS, 160)
            if i % 5 == 0
            else generate_text(rng, 160)
        )
        for i in range(400)
    ]
    # A third of the examples are near-duplicates of one toxic text. The model must not learn
    # to treat that text's benign words as toxic.
    texts += [f"{texts[0]} {generate_text(rng, 5)}" for _ in range(200)]
    label_rows = [(i, int(i % 5 == 0 or i >= 400)) for i in range(len(texts))]
    labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)
    return fit_toxicity(make_documents(spark, texts), labels_df, max_examples=450)


def test_drop_toxic_detects_unseen_misspellings_and_keeps_clean_texts(spark, model):
    rng = random.Random(15)
    clean = [*EDGE_CASE_TEXTS, *(generate_text(rng, n) for n in (3, 50, 400, 400_000))]
    toxic = [generate_toxic_text(rng, [word], 200) for word in MISSPELLED_INSULTS] + [
        generate_toxic_text(rng, INSULTS, 50_000)
    ]
    docs_df = make_documents(spark, clean + toxic)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(clean))
    )


def test_toxicity_score_is_independent_of_insult_position(spark, model):
    rng = random.Random(16)
    clean_text = generate_text(rng, 5000)
    insults = " ".join(INSULTS * 20)
    scored_df = score_toxicity(
        make_documents(
            spark, [f"{insults} {clean_text}", f"{clean_text} {insults}", clean_text]
        ),
        model,
    )
    prefix_score, suffix_score, clean_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert (
        prefix_score == pytest.approx(suffix_score) and suffix_score > 5 * clean_score
    )


def test_classifier_meets_quality_thresholds_on_held_out_documents(spark, medium):
    large_folder = str(Path(medium).with_name("sf0.1"))
    rows_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, large_folder).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    held_out = [
        (rows_by_id[doc_id], toxic)
        for doc_id, _, toxic in read_labels(large_folder)
        if rows_by_id[doc_id].held_out
    ]
    assert compute_pairwise_auc([(row.score, toxic) for row, toxic in held_out]) > 0.98
    assert np.mean([row.predicted for row, toxic in held_out if toxic]) > 0.9
    assert np.mean([row.predicted for row, toxic in held_out if not toxic]) < 0.01


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, medium, tmp_path
):
    labels = [
        (doc_id, 0, 1 - toxic if crc32(b"%d" % doc_id) % 5 == 0 else toxic)
        for doc_id, _, toxic in read_labels(medium)
    ]
    modified_folder = write_corpus(tmp_path, read_texts(medium).items(), labels)
    assert_same_rows(
        *(
            jobs.toxicity_scores(spark, folder).collect()
            for folder in (modified_folder, medium)
        )
    )
