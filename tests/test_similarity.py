"""Tests for the similarity operators against brute-force pairwise comparison in plain Python."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from slaterank.operators import co_clicks, graph, neighbours
from slaterank.operators.profiles import ATTRIBUTES
from tests.builders import make_df
from tests.compare import assert_same_rows, capture_shuffle_bytes

PROFILE_SCHEMA = ", ".join(f"{name} bigint" for name in ("ad_id", *ATTRIBUTES))
CLICK_SCHEMA = "uuid string, ad_id bigint"
AD_SCHEMA = "ad_id bigint, document_id bigint, campaign_id bigint"


def count_matching_attributes(left, right):
    return sum(a == b and a is not None for a, b in zip(left[1:], right[1:]))


@pytest.fixture(scope="module")
def profiles():
    """Return ad profiles with independent random attributes, where 0 is a frequent value."""
    rng = random.Random(1)
    values = [None, 0, 0, 1, 2, 3]
    return [(ad, *[rng.choice(values) for _ in ATTRIBUTES]) for ad in range(-20, 200)]


@pytest.mark.parametrize("n", [1, 10])
def test_nearest_ads(spark, profiles, n):
    targets = profiles[:120]
    candidates = profiles[60:]
    expected = []
    for target in targets:
        ranked = sorted(
            (-count_matching_attributes(target, ad), ad[0])
            for ad in candidates
            if ad != target
        )
        expected += [
            (target[0], rank, ad, -m) for rank, (m, ad) in enumerate(ranked[:n], 1) if m
        ]
    input_dfs = make_df(spark, PROFILE_SCHEMA, targets), make_df(
        spark, PROFILE_SCHEMA, candidates
    )
    nearest = neighbours.find_nearest_ads(*input_dfs, n)
    assert_same_rows(nearest.collect(), expected)


def test_match_counts(spark, profiles):
    targets = [(999,) + (None,) * 5, *profiles[:60]]
    candidates = profiles[60:]
    expected = []
    for target in targets:
        counts = Counter(
            count_matching_attributes(target, candidate) for candidate in candidates
        )
        expected.append((target[0], *[counts[m] for m in range(1, 6)]))
    input_dfs = make_df(spark, PROFILE_SCHEMA, targets), make_df(
        spark, PROFILE_SCHEMA, candidates
    )
    actual = neighbours.count_candidates_by_matches(*input_dfs)
    assert_same_rows(actual.collect(), expected)


def test_skewed_publisher_does_not_cause_pair_explosion(spark):
    ads = spark.range(40_000).selectExpr(
        "id AS ad_id",
        *[f"bigint(NULL) AS {name}" for name in ATTRIBUTES[:-1]],
        "1L AS publisher_id",
    )
    nearest = neighbours.find_nearest_ads(
        ads.filter("ad_id >= 20000"), ads.filter("ad_id < 20000"), 3
    )
    neighbour_counts = dict(nearest.groupBy("neighbour_id").count().collect())
    assert neighbour_counts == dict.fromkeys(range(3), 20_000)


def brute_force_co_clicks(rows, n, min_shared):
    users_by_ad, expected = defaultdict(set), []
    for user, ad in rows:
        users_by_ad[ad].add(user)
    for ad, users in users_by_ad.items():
        candidates = [
            (
                other_ad,
                len(users & other_users),
                len(users & other_users) / math.sqrt(len(users) * len(other_users)),
            )
            for other_ad, other_users in users_by_ad.items()
            if other_ad != ad and len(users & other_users) >= min_shared
        ]
        candidates.sort(key=lambda pair: (-round(pair[2], 9), pair[0]))
        expected += [(ad, rank, *pair) for rank, pair in enumerate(candidates[:n], 1)]
    return expected


@pytest.mark.parametrize(
    "page, min_shared", [(1000, 2), (20, 2), (1, 2), (20, 1), (3, 3)]
)
def test_co_clicks_are_exact_for_any_initial_page_size(spark, page, min_shared):
    rng = random.Random(2)
    click_counts = [140, 100, 90, 30] + [rng.randint(1, 6) for _ in range(100)]
    rows = [
        (f"user{i}", ad)
        for i, count in enumerate(click_counts)
        for ad in rng.sample(range(150), count)
    ]
    actual = co_clicks.find_co_click_neighbours(
        make_df(spark, CLICK_SCHEMA, rows), 4, min_shared, page
    )
    assert_same_rows(actual.collect(), brute_force_co_clicks(rows, 4, min_shared))


def test_candidate_count_is_bounded_with_overlapping_bots(spark, monkeypatch):
    pair_counts = []
    original_fn = co_clicks._with_all_shared

    def record_pair_count(pairs, bit_sets):
        pair_counts.append(pairs.count())
        return original_fn(pairs, bit_sets)

    monkeypatch.setattr(co_clicks, "_with_all_shared", record_pair_count)
    rng, n_ads, page_size = random.Random(3), 2000, 4
    # Each bot clicks about 80 ads, so a full self-join would yield about 300 candidates per ad.
    rows = [
        (f"robot{bot}", ad) for ad in range(n_ads) for bot in rng.sample(range(100), 4)
    ]
    rows += [(f"fan{ad // 4}-{user}", ad) for ad in range(n_ads) for user in range(5)]
    actual = co_clicks.find_co_click_neighbours(
        make_df(spark, CLICK_SCHEMA, rows), n=3, page=page_size
    )
    assert_same_rows(actual.collect(), brute_force_co_clicks(rows, 3, 2))
    assert sum(pair_counts) <= n_ads * 5 * page_size


def test_candidate_pairs_are_pruned_in_every_shard(spark, monkeypatch):
    pair_counts = []
    original_fn = co_clicks._with_all_shared

    def record_pair_count(pairs, bit_sets):
        pair_counts.append(pairs.count())
        return original_fn(pairs, bit_sets)

    monkeypatch.setattr(co_clicks, "_with_all_shared", record_pair_count)
    monkeypatch.setattr(co_clicks, "_CLICKERS_PER_LANE", 15)
    rng, n_ads = random.Random(4), 400
    # Each ad is co-clicked with about 200 others.
    rows = [
        (f"user{user}", ad)
        for user in range(300)
        for ad in rng.sample(range(n_ads), 20)
    ]
    actual = co_clicks.find_co_click_neighbours(make_df(spark, CLICK_SCHEMA, rows), n=3)
    assert_same_rows(actual.collect(), brute_force_co_clicks(rows, 3, 2))
    assert sum(pair_counts) <= n_ads * 12


def test_user_clicking_every_ad_does_not_prevent_pruning(spark, monkeypatch):
    spy = Mock(wraps=co_clicks._with_all_shared)
    monkeypatch.setattr(co_clicks, "_with_all_shared", spy)
    rng, n_ads = random.Random(5), 800
    # Each ad is co-clicked with about 25 others, once by a regular user and once by the bot.
    rows = [
        (f"user{user}", ad) for user in range(700) for ad in rng.sample(range(n_ads), 6)
    ]
    rows += [("robot", ad) for ad in range(n_ads)]
    actual = co_clicks.find_co_click_neighbours(
        make_df(spark, CLICK_SCHEMA, rows), n=3, page=8
    )
    assert_same_rows(actual.collect(), brute_force_co_clicks(rows, 3, 2))
    assert sum(call.args[0].count() for call in spy.call_args_list) <= n_ads * 8


def test_shuffle_bytes_per_click_are_bounded(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(6)
    ads = rng.sample(range(10**7), 1000)
    rows = [(f"user{user}", ad) for user in range(1000) for ad in rng.sample(ads, 16)]
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        actual = co_clicks.find_co_click_neighbours(
            make_df(spark, CLICK_SCHEMA, rows), n=3
        ).collect()
    assert_same_rows(actual, brute_force_co_clicks(rows, 3, 2))
    assert max(shuffle_bytes) < 60 * len(rows)


def test_co_clicks_handle_extreme_ids_and_multi_word_bitsets(spark, monkeypatch):
    monkeypatch.setattr(co_clicks, "_CLICKERS_PER_LANE", 20)
    rng = random.Random(7)
    ads = [-(2**63), 2**63 - 1, 2**32, 10**10, -100, 100, *range(-15, 15)]
    click_counts = [8] * 70 + [rng.randint(1, 5) for _ in range(60)]
    rows = [
        (f"user{i}", ad)
        for i, count in enumerate(click_counts)
        for ad in rng.sample(ads, count)
    ]
    rows += [
        (user, tied_ad) for user, ad in rows if ad == 0 for tied_ad in range(200, 206)
    ]
    actual = co_clicks.find_co_click_neighbours(
        make_df(spark, CLICK_SCHEMA, rows), n=3, page=5
    )
    assert_same_rows(actual.collect(), brute_force_co_clicks(rows, 3, 2))


def test_two_users_clicking_every_ad_do_not_cause_pair_explosion(spark):
    clicks = spark.range(50_000).selectExpr(
        "explode(array('one', 'other')) AS uuid", "id AS ad_id"
    )
    counts = (
        co_clicks.find_co_click_neighbours(clicks, n=2).groupBy("neighbour_id").count()
    )
    assert dict(counts.collect()) == {0: 49_999, 1: 49_999, 2: 2}


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = [(ad, ad // 2, (ad + 1) // 2) for ad in range(400)]
    star = [(ad, ad, 1000) for ad in range(1000, 1200)] + [(1200, 1100, None)]
    isolated = [
        (2000, None, None),
        (2001, None, None),
        (2002, 5000, None),
        (2003, None, 5000),
    ]
    components = graph.ad_components(make_df(spark, AD_SCHEMA, chain + star + isolated))
    members = defaultdict(list)
    for ad, component in sorted(components.collect()):
        members[component].append(ad)
    expected = [
        list(range(400)),
        list(range(1000, 1201)),
        [2000],
        [2001],
        [2002],
        [2003],
    ]
    assert sorted(members.values()) == expected


def test_scores_propagate_by_hop_and_count_parallel_edges_once(spark):
    ads = [
        (1, 10, 20),
        (2, 10, None),
        (3, 10, 20),
        (4, 10, 21),
        (5, 11, 21),
        (6, 11, 22),
    ]
    ads += [(7, None, 22), (8, None, None), (9, 12, 23)]
    scores = make_df(
        spark, "ad_id bigint, score double", [(1, 0.1), (2, 0.5), (99, 0.9)]
    )
    expected = [(1, 0, 0.1), (2, 0, 0.5), (99, 0, 0.9), (3, 1, 0.3), (4, 1, 0.3)]
    expected += [(5, 2, 0.3), (6, 3, 0.3), (7, 4, 0.3)]
    assert_same_rows(
        graph.propagate_scores(scores, make_df(spark, AD_SCHEMA, ads)).collect(),
        expected,
    )


@pytest.mark.parametrize("n_ads", [100, 3000])
def test_scores_propagate_to_end_of_long_cross_linked_chains(spark, n_ads):
    rng = random.Random(9)
    # Two parallel chains, cross-linked by random ads.
    ads = [
        (ad, ad // 20 * 2 + ad % 2, (ad + 10) // 20 * 2 + ad % 2) for ad in range(n_ads)
    ]
    ads = [
        (ad, document ^ (rng.random() < 0.1), campaign)
        for ad, document, campaign in ads
    ]
    ads += [(-1, None, ads[-1][2]), (-2, None, None)]
    frontier, expected = {0: 0.9, 1: 0.1}, {}
    scores = make_df(spark, "ad_id bigint, score double", frontier.items())
    for hops in range(n_ads):
        expected |= {ad: (ad, hops, score) for ad, score in frontier.items()}
        incoming_scores = defaultdict(list)
        for source, score in frontier.items():
            for ad in ads:
                if ad[0] not in expected and count_matching_attributes(ad, ads[source]):
                    incoming_scores[ad[0]].append(score)
        frontier = {
            ad: sum(values) / len(values) for ad, values in incoming_scores.items()
        }
    assert expected[-1][1] >= n_ads / 12

    propagated = graph.propagate_scores(scores, make_df(spark, AD_SCHEMA, ads))
    assert_same_rows(propagated.collect(), expected.values())
