from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from slaterank.operators import vector_search
from tests.builders import make_df
from tests.compare import get_executed_plan, capture_shuffle_rows

RANK, K = 4, 5


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


ITEM_GENERATORS = {
    "of equal length": lambda rng: l2_normalize(rng.normal(size=(900, RANK))),
    "of very unequal length": lambda rng: (
        rng.normal(size=(900, RANK)) * rng.lognormal(0, 2, (900, 1))
    ),
    "all on one side": lambda rng: rng.random((300, RANK)),
    "mostly copies and zeros": lambda rng: np.vstack(
        [np.ones((600, RANK)), np.zeros((400, RANK)), rng.normal(size=(100, RANK))]
    ),
    "fewer than asked for": lambda rng: rng.normal(size=(3, RANK)),
}


@pytest.mark.parametrize("kind", ITEM_GENERATORS)
def test_top_k_scores_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "_VISITS_PER_LANE", 40)
    rng = np.random.default_rng(3)
    items = ITEM_GENERATORS[kind](rng)
    queries = np.vstack(
        [rng.normal(size=(120, RANK)), np.zeros(RANK), -np.ones(RANK), items[:3]]
    )
    scores = queries @ items.T
    # Exclude each query's top item, nearly all items for query 0, and all items for query 1.
    excluded = {
        (query_id, int(top_item))
        for query_id, top_item in enumerate(scores.argmax(axis=1))
    }
    excluded |= {(0, item_id) for item_id in range(2, len(items))}
    excluded |= {(1, item_id) for item_id in range(len(items))}

    results = vector_search.top_k_by_dot_product(
        make_df(spark, "query_id bigint, vector array<double>", enumerate(queries)),
        make_df(spark, "item_id bigint, vector array<double>", enumerate(items)),
        make_df(spark, "query_id bigint, item_id bigint", excluded),
        K,
        RANK,
    ).collect()

    for query_id, row in enumerate(scores):
        top_k = sorted(
            (r for r in results if r.query_id == query_id), key=lambda r: r.rank_no
        )
        allowed = [
            score
            for item_id, score in enumerate(row)
            if (query_id, item_id) not in excluded
        ]
        assert [r.score for r in top_k] == pytest.approx(
            sorted(allowed, reverse=True)[:K]
        )
        assert [r.score for r in top_k] == pytest.approx(
            [row[r.item_id] for r in top_k]
        )
        assert len({(query_id, r.item_id) for r in top_k} - excluded) == len(top_k)


def test_probe_count_grows_sublinearly_with_catalogue_size(spark, monkeypatch):
    probe_counts = Counter()
    original_probe = vector_search._visit

    def count_and_probe(probes_df, *args):
        probe_counts[n_items] += probes_df.count()
        return original_probe(probes_df, *args)

    monkeypatch.setattr(vector_search, "_visit", count_and_probe)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(100, RANK))
    queries_df = make_df(
        spark, "query_id bigint, vector array<double>", enumerate(vectors)
    )
    excluded_df = make_df(spark, "query_id bigint, item_id bigint", [])
    for n_items in (2000, 32_000):
        vectors = l2_normalize(rng.normal(size=(n_items, RANK)))
        items_df = make_df(
            spark, "item_id bigint, vector array<double>", enumerate(vectors)
        )
        vector_search.top_k_by_dot_product(queries_df, items_df, excluded_df, K, RANK)
    assert probe_counts[32_000] < 1.5 * probe_counts[2000]


def test_salting_probes_adds_no_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    exprs = "int(id % 5) AS cell", "0 AS chunk", "array(double(id)) AS vector"
    probes_df = spark.range(50_000).selectExpr(
        *exprs, "id AS query_id", "1 AS wanted", "0D AS floor"
    )
    items_df = spark.range(50).selectExpr(*exprs, "id AS item_id")
    plan = get_executed_plan(vector_search._visit(probes_df, items_df, rank=1))
    assert plan.count("Exchange hashpartitioning") == 2


def test_prunes_cells_by_boundary_distance(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_visit", Mock(wraps=vector_search._visit))
    items = l2_normalize(np.random.default_rng(5).normal(size=(20_000, 5)))
    queries = items[:200]
    result_df = vector_search.top_k_by_dot_product(
        make_df(spark, "query_id bigint, vector array<double>", enumerate(queries)),
        make_df(spark, "item_id bigint, vector array<double>", enumerate(items)),
        make_df(spark, "query_id bigint, item_id bigint", []),
        K,
        rank=5,
    )
    expected = np.argsort(-queries @ items.T)[:, :K]
    assert [
        row.item_id for row in result_df.sort("query_id", "rank_no").collect()
    ] == list(expected.flat)
    n_probes = sum(call.args[0].count() for call in vector_search._visit.call_args_list)
    assert n_probes < 8 * len(queries)


def test_drops_excess_candidates_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(6)
    items = ITEM_GENERATORS["of very unequal length"](rng)
    queries = rng.normal(size=(1000, RANK))
    rankings = np.argsort(-queries @ items.T)
    excluded = [
        (query_id, int(item_id))
        for query_id, row in enumerate(rankings)
        for item_id in row[:4]
    ]
    with capture_shuffle_rows(spark) as shuffle_counts:
        results = vector_search.top_k_by_dot_product(
            make_df(spark, "query_id bigint, vector array<double>", enumerate(queries)),
            make_df(spark, "item_id bigint, vector array<double>", enumerate(items)),
            make_df(spark, "query_id bigint, item_id bigint", excluded),
            K,
            RANK,
        ).collect()
    results.sort(key=lambda row: (row.query_id, row.rank_no))
    assert [row.item_id for row in results] == list(rankings[:, 4 : 4 + K].flat)
    assert max(shuffle_counts) < (K + 1) * len(queries)
