import random
from collections import Counter
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql.functions import encode

from slaterank.llm import exact_dedup
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_with_ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["hot"] * 300 + ["Hot"] * 90 + [None, "", "é", "é"] * 2
    texts += [str(rng.randrange(300)) for _ in range(500)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5000, "hot"),
        (5000, "hot"),
        (None, "hot"),
        (None, "only nameless"),
    ]


@pytest.mark.parametrize("counters", [1, 20, 5000])
def test_keeps_max_id_regardless_of_heavy_hitter_threshold(spark, rows, counters):
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).digest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    docs = make_documents_with_ids(spark, rows)
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs, counters).collect(), expected
    )

    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    expected_deduped = {row for row, result in zip(rows, expected) if result[3]}
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected_deduped)


def test_only_heavy_hitter_digests_are_broadcast(spark, rows):
    digests = make_documents_with_ids(spark, rows).select(
        "doc_id", encode("text", "utf-8").alias("digest")
    )
    heavy_hitters = exact_dedup.find_heavy_hitters(digests, 20).collect()
    assert {row.digest: row.group_size for row in heavy_hitters} == {
        b"hot": 303,
        b"Hot": 90,
    }


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(4)
    stream = [str(int(rng.paretovariate(0.5))).encode() for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": list(batch)}) for batch in batched(stream, 100)
    ]
    summary = pa.Table.from_batches(exact_dedup.misra_gries(batches, 15)).to_pydict()
    weights = dict(zip(summary["digest"], summary["weight"]))
    assert len(weights) <= 15
    for digest, count in Counter(stream).items():
        assert count - len(stream) / 16 <= weights.get(digest, 0) <= count
