"""Test all three scorers against hand-calculated scores and MAP for seven displays."""

import pytest

from slaterank.operators import neighbours
from slaterank.operators.ctr import clicked_ad_rates, ctr_scores
from slaterank.operators.factorization import Factors, completed_rating_means
from slaterank.operators.metrics import average_precision, mean_average_precision
from slaterank.operators.profiles import build_ad_profiles
from slaterank.operators.ranking import (
    collect_ranked_lists,
    score_impressions,
    rank_top_k_impressions,
)
from slaterank.operators.ratings import rating_counts
from slaterank.operators.splitting import Split
from slaterank.plans import steps
from slaterank.sources.tables import SCHEMAS
from tests.builders import make_df, write_tables
from tests.compare import assert_same_rows

# An asterisk marks a clicked ad.
TRAIN = {1: "10* 11 12", 2: "10* 11 12", 3: "10 11* 12", 4: "10 13*"}
VALIDATION = {5: "10* 11 13", 6: "11 12 14*", 7: "10 15"}
ADS = [
    (10, 100, 1, 7),
    (11, 101, 2, 7),
    (12, 101, 2, 8),
    (13, 102, 3, 9),
    (14, 103, 3, 9),
]
DOCUMENTS = [(100, 50, 60), (101, 51, 60)]
VIEWERS = list(enumerate("aabc", 1))
NO_HOLDOUT_SPLIT = Split(holdout=0)


def make_click_rows(displays):
    return [
        (display, int(ad.rstrip("*")), int(ad.endswith("*")))
        for display, ads in displays.items()
        for ad in ads.split()
    ]


def impressions(spark, displays):
    return make_df(
        spark, "display_id bigint, ad_id bigint, clicked int", make_click_rows(displays)
    )


def compute_map_at_12(scores_df):
    scored_df = score_impressions(
        impressions(scores_df.sparkSession, VALIDATION), scores_df
    )
    return mean_average_precision(average_precision(scored_df)).first().map_at_12


@pytest.fixture
def train(spark):
    return impressions(spark, TRAIN)


@pytest.fixture
def profiles(spark):
    return build_ad_profiles(
        make_df(spark, SCHEMAS["promoted_content"], ADS),
        make_df(spark, SCHEMAS["documents_meta"], DOCUMENTS),
    )


@pytest.fixture
def folder(tmp_path):
    logs = {"ad_impressions": make_click_rows(TRAIN), "display_events": VIEWERS}
    return write_tables(
        tmp_path, promoted_content=ADS, documents_meta=DOCUMENTS, **logs
    )


def test_computes_ctr_only_for_clicked_ads(train):
    expected = [(10, 4, 2, 2 / 8), (11, 3, 1, 1 / 7), (13, 1, 1, 1 / 5)]
    assert_same_rows(clicked_ad_rates(train, reg=4).collect(), expected)


@pytest.mark.parametrize("reg, expected", [(0, 5 / 18), (4, 4 / 9)])
def test_smoothing_downranks_ads_with_few_impressions(train, reg, expected):
    assert compute_map_at_12(ctr_scores(train, reg)) == pytest.approx(expected)


def test_breaks_ties_by_lowest_ad_id_in_both_sort_orders(spark, train):
    scored_df = score_impressions(impressions(spark, VALIDATION), ctr_scores(train, 0))
    descending = dict(collect_ranked_lists(rank_top_k_impressions(scored_df)).collect())
    ascending = dict(
        collect_ranked_lists(
            rank_top_k_impressions(scored_df, descending=False)
        ).collect()
    )
    assert descending == {5: [13, 10, 11], 6: [11, 12, 14], 7: [10, 15]}
    assert ascending == {5: [11, 10, 13], 6: [12, 14, 11], 7: [15, 10]}


def test_null_attributes_never_match(train, profiles):
    nearest_df = neighbours.find_nearest_ads(
        *neighbours.split_cold_and_warm(profiles, ctr_scores(train, 0))
    )
    assert_same_rows(
        nearest_df.collect(), [(12, 1, 11, 4), (12, 2, 10, 1), (14, 1, 13, 2)]
    )


def test_imputes_cold_start_scores_from_neighbour_mean(train, profiles):
    scores_df = neighbours.impute_scores_from_neighbours(ctr_scores(train, 0), profiles)
    assert_same_rows(
        scores_df.filter("n_neighbours > 0").collect(), [(12, 5 / 12, 2), (14, 1.0, 1)]
    )
    assert compute_map_at_12(scores_df) == pytest.approx(0.5)


def test_completed_ratings_combine_clicks_and_predictions(spark, train):
    events_df = make_df(spark, "display_id bigint, uuid string", VIEWERS)
    user_factors = [("a", [1, 0]), ("b", [0, 1]), ("c", [0.5, 0.5])]
    ad_factors = [(10, [1, 0.5]), (11, [0.25, 1]), (13, [0.5, 0.5])]
    factors = Factors(
        make_df(spark, "uuid string, factors array<double>", user_factors),
        make_df(spark, "ad_id bigint, factors array<double>", ad_factors),
        rank=2,
    )
    scores_df = completed_rating_means(rating_counts(train, events_df), factors).select(
        "ad_id", "score"
    )
    assert_same_rows(scores_df.collect(), [(10, 0.8125), (11, 0.625), (13, 2 / 3)])
    assert compute_map_at_12(scores_df) == pytest.approx(4 / 9)


def test_finds_nearest_neighbours_for_every_catalogue_ad(spark, folder):
    expected = [
        (10, 1, 11, 2),
        (10, 2, 12, 1),
        (11, 1, 12, 4),
        (11, 2, 10, 2),
        (12, 1, 11, 4),
    ]
    expected += [(12, 2, 10, 1), (13, 1, 14, 2), (14, 1, 13, 2)]
    assert_same_rows(steps.ad_similarity(spark, folder).collect(), expected)


def test_finds_unobserved_user_ad_pairs(spark, folder):
    user_ranges = steps.unobserved_pairs(
        spark, folder, split=NO_HOLDOUT_SPLIT
    ).collect()
    pairs = [
        (ad, user) for ad, first, last in user_ranges for user in range(first, last + 1)
    ]
    assert sorted(ad for ad, _ in set(pairs)) == [10, 10, 11, 11, 12, 12, 12, 13, 13]
    assert len(pairs) == 9
    shown_df = steps.unobserved_pairs(
        spark, folder, split=NO_HOLDOUT_SPLIT, shown_only=True
    )
    assert_same_rows(
        shown_df.collect(), [("a", 11), ("a", 12), ("b", 10), ("b", 12), ("c", 10)]
    )


def test_mean_ratings_count_all_users_and_repeated_clicks(spark, folder):
    means_df = steps.mean_rating_per_ad(spark, folder, split=NO_HOLDOUT_SPLIT)
    counts = means_df.select("ad_id", "n_completed", "n_shown").collect()
    assert_same_rows(counts, [(10, 4, 4), (11, 3, 2), (13, 3, 1)])
