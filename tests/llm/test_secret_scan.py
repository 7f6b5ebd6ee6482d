"""Secret scanning tests. All keys, tokens and passwords are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from slaterank.llm import jobs
from slaterank.llm.secret_scan import (
    ENCODINGS,
    find_secrets,
    infer_encoding,
    compute_randomness_stats,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, write_corpus

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_RULES = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
NAME_PARTS = "Abstract Buffer Client Default Factory Handler Manager Request Service Stream".split()


def base_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(matches)]


def detect_random_secrets(spark, tokens):
    rows = find_secrets(
        make_documents(spark, [f"é\U0001f600 {token}." for token in tokens])
    ).collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.secrets
        if span.kind == "random"
    }


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "paſſword",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "AKIA",
    ]
    fragments += ["ABCDEFG", "0123abcd", "deadbeef", "é\U0001f600", "x.y/z"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ]
    texts.append("\U0001f600 0123456789abcdef" * 20_000)
    result = jobs.secret_scan(spark, write_corpus(tmp_path, enumerate(texts)))
    rows, expected = result.collect(), []
    for doc_id, spans in enumerate(map(base_spans, texts)):
        counts = [
            sum(span.startswith(rule[0]) for span in spans) for rule in SECRET_RULES
        ]
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        rule_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert rule_spans == base_spans(texts[row.doc_id])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_randomness_stats_match_reference_formulas(spark):
    token = "Zq3LxP0aaK7mmmB2tYw9Rc5d"
    alphabet = ENCODINGS["base62"]
    df = make_df(spark, "token string", [(token,)])
    encoding, stats = df.select(
        infer_encoding(df.token), compute_randomness_stats(df.token, lit(alphabet))
    ).first()
    n = len(token)
    values = np.array([alphabet.index(symbol) - 30.5 for symbol in token])
    class_counts = Counter((symbol.isdigit(), symbol.isupper()) for symbol in token)
    class_probs = {
        (True, False): 10 / 62,
        (False, True): 26 / 62,
        (False, False): 26 / 62,
    }
    symbol_chi2 = sum(
        (token.count(symbol) - n / 62) ** 2 / (n / 62) for symbol in alphabet
    )
    n_runs = 1 + np.count_nonzero(np.diff(np.sign(values)))
    assert encoding == "base62"
    assert stats.asDict() == pytest.approx(
        {
            "symbols": (np.cbrt(symbol_chi2 / 61) - 1 + 2 / 549) ** 2 / (2 / 549),
            "classes": sum(
                (class_counts[c] - n * prob) ** 2 / (n * prob)
                for c, prob in class_probs.items()
            ),
            "runs": (n_runs - (n + 1) / 2) ** 2 / ((n - 1) / 4),
            "serial": (values[:-1] @ values[1:] / np.arange(62).var()) ** 2 / (n - 1),
            "freedom": 5,
        }
    )


def test_detects_random_keys_among_identifiers_with_high_precision_and_recall(spark):
    rng = random.Random(10)
    keys = {
        "".join(rng.choices(alphabet, k=rng.choice([32, 40, 64, 200])))
        for alphabet in ENCODINGS.values()
        for _ in range(40)
    }
    identifiers = {
        sep.join(rng.sample(NAME_PARTS, rng.randint(3, 6)))
        for sep in ["", "_", "/"] * 500
    }
    non_random = {
        "0123456789abcdef" * 2,
        "ab12" * 10,
        "a" * 30 + "1",
        "9" * 30,
        "Donaudampfschifffahrtsgesellschaft",
    }
    detected = detect_random_secrets(spark, keys | identifiers | non_random)
    assert len(detected & keys) >= 0.93 * len(keys)
    assert len(detected - keys) <= 0.05 * len(detected) and not detected & non_random


def test_threshold_tightens_only_for_lengths_dominated_by_non_secrets(spark):
    rng = random.Random(11)
    short_keys, long_keys = (
        {"".join(rng.choices(ENCODINGS["base62"], k=n)) for _ in range(20)}
        for n in (21, 48)
    )
    identifiers = ["".join(rng.sample(NAME_PARTS, 4))[:21] for _ in range(2000)]
    baseline = detect_random_secrets(spark, short_keys | long_keys)
    with_noise = detect_random_secrets(spark, [*short_keys, *long_keys, *identifiers])
    assert len(with_noise & short_keys) < len(baseline & short_keys)
    assert long_keys <= baseline and long_keys <= with_noise
