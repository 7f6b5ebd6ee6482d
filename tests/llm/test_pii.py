"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from slaterank.llm import jobs, pii
from slaterank.llm.documents import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_texts, write_corpus


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}

REDACTION_CASES = {
    "Write to jo.doe@mail.example.org soon.": "Write to [EMAIL] soon.",
    "é\U0001f600\nmail jo [at] example [dot] org": "é\U0001f600\nmail [EMAIL]",
    "Seen at 198.51.100.7 and 2001:db8::7334.": "Seen at [IP] and [IP].",
    "Card 4111 1111 1111 1111 or amex 3782 822463 10005.": "Card [CARD] or amex [CARD].",
    "Call +1 (202) 555-0147 or call 202-555-0183.": "Call [PHONE] or call [PHONE].",
    "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
    "Account DE89 3704 0044 0532 0130 00, please.": "Account [IBAN], please.",
    "Dear Maria Garcia, born 03/04/1985, lives at 12 Elm Street.": (
        "Dear [NAME], born [BIRTH_DATE], lives at [ADDRESS]."
    ),
}
NON_PII_TEXTS = [
    "The Apache License covers New York and the United States.",
    "Released 2021-03-04 as build 300.12.7.1 with order 1234567890123456.",
    "Chapter Seven begins on page 1200.",
    "",
    None,
]


def base_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_regexes(spark, small, tmp_path):
    rng = random.Random(12)
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "\n",
        "+",
        "(",
        ")",
        "_",
        "é\U0001f600",
        "٣",
        "0",
        "1",
    ]
    fragments += [
        "25",
        "255.",
        "256",
        "1.2.3",
        "4111 1111",
        "1111-1111",
        "555-0100",
        "00000000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *read_texts(small).values(),
        *("".join(rng.choices(fragments, k=80)) for _ in range(600)),
    ]
    rows = jobs.personal_data(spark, write_corpus(tmp_path, enumerate(texts))).collect()
    expected = []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(base_spans(texts[row.doc_id])) <= set(row.spans.split(",")) for row in rows
    )
    assert all(any(row[column] for row in rows) for column in range(1, 5))


@pytest.mark.parametrize("among_others", [False, True])
def test_redacts_pii_without_false_positives(spark, medium, among_others):
    docs = make_documents(spark, [*REDACTION_CASES, *NON_PII_TEXTS])
    background_docs = read_documents(spark, medium).select("text")
    corpus = docs.select("text").union(background_docs) if among_others else docs
    redacted_df = pii.redact_pii(docs, pii.fit_pii(corpus))
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_scans_long_character_runs_in_linear_time(spark):
    docs = make_documents(
        spark, ["@ (at) " + "a" * 500_000 + " " + "7" * 500_000 + " x@y.z"]
    )
    (spans,) = pii.find_pii(docs, pii.fit_pii(docs)).select("pii").first()
    assert [span[:4] for span in spans] == [("email", 1_000_009, 1_000_014, True)]


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(13)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.6])
    labels = np.where(rng.random(40_000) < 0.35, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 5)) < 0.7
    )
    vote_patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, posteriors = pii.estimate_reliabilities(
        np.zeros(len(counts), int), vote_patterns, counts
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)
    model_preds = posteriors[inverse] > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (labels[:, 0] > 0))
        > np.mean(majority_preds == (labels[:, 0] > 0)) + 0.03
    )
