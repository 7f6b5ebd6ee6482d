import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, lit

from slaterank.operators import metrics
from slaterank.plans import diagnostics, evaluation, evaluation_sql, steps_sql
from tests.builders import make_df
from tests.compare import query

SCORED_SCHEMA = "display_id bigint, ad_id bigint, clicked int, score double"


def make_thirteen_ads(*clicked_ids):
    return [(ad, int(ad in clicked_ids)) for ad in range(1, 14)]


# Each case holds (ad_id, clicked) rows, the expected AP and the first-hit rank. Lower IDs score higher.
CASES = {
    "hit first": ([(1, 1), (2, 0), (3, 0)], 1, 1),
    "hit third": ([(1, 0), (2, 0), (3, 1)], 1 / 3, 3),
    "two hits": ([(1, 1), (2, 0), (3, 1)], 5 / 6, 1),
    "no click": ([(1, 0), (2, 0)], 0, None),
    "hit at the cut-off": (make_thirteen_ads(12), 1 / 12, 12),
    "hit past the cut-off": (make_thirteen_ads(13), 0, 13),
    "a hit that is cut off stays in the divisor": (make_thirteen_ads(1, 13), 1 / 2, 1),
    "the divisor is at most the cut-off": (make_thirteen_ads(*range(1, 14)), 1, 1),
    "one ad clicked twice": ([(1, 1), (1, 1)], 1 / 2, 1),
    "an ad is clicked if any of its rows is": ([(1, 0)] * 30 + [(2, 0), (1, 1)], 1, 1),
    "a repeat uses up a position": ([(1, 0), (1, 0), (2, 1)], 1 / 3, 3),
    "null and stray labels are not clicks": (
        [(1, None), (2, 2), (3, -1), (4, 1)],
        1 / 4,
        4,
    ),
}


@pytest.fixture(scope="module")
def measured(spark):
    rows = [
        (display, ad, clicked, 1 / ad)
        for display, (items, _, _) in enumerate(CASES.values())
        for ad, clicked in items
    ]
    scored = make_df(spark, SCORED_SCHEMA, rows).repartition(5)
    results = metrics.average_precision(scored).join(
        metrics.compute_first_hit_ranks(scored), "display_id"
    )
    return {list(CASES)[row.display_id]: row for row in results.collect()}


@pytest.mark.parametrize("case", CASES)
def test_average_precision_and_first_hit(measured, case):
    _, ap, first_hit = CASES[case]
    assert (measured[case].ap, measured[case].first_hit) == (
        pytest.approx(ap),
        first_hit,
    )


def test_average_precision_denominator_can_use_unscored_rows(spark):
    rows = [
        (d, *item) for d, (items, _, _) in enumerate(CASES.values()) for item in items
    ]
    unscored = make_df(
        spark, "display_id bigint, ad_id bigint, clicked int", rows
    ).repartition(5)
    scored = unscored.withColumn("score", 1 / col("ad_id"))
    actual = dict(metrics.average_precision(scored, unscored=unscored).collect())
    assert actual == pytest.approx(
        {d: ap for d, (_, ap, _) in enumerate(CASES.values())}
    )
    with pytest.raises(ValueError):
        metrics.average_precision(
            scored, scorings={"ap": col("score")}, unscored=unscored
        )


@pytest.mark.parametrize("k", [1, 3, 40])
def test_average_precision_at_k_matches_reference(spark, k):
    rng = random.Random(k)
    scores = {ad: rng.choice([-1.0, 0.0, 0.5, rng.random()]) for ad in range(40)}
    displays = {
        display: [
            (rng.randrange(40), int(rng.random() < 0.3))
            for _ in range(rng.randint(1, 90))
        ]
        for display in range(60)
    }

    def compute_reference_ap(items):
        ranked_ads = sorted((ad for ad, _ in items), key=lambda ad: (-scores[ad], ad))
        hit_ranks = sorted(
            {ranked_ads.index(ad) + 1 for ad, clicked in items if clicked}
        )
        precision_sum = sum(
            j / rank for j, rank in enumerate(hit_ranks, 1) if rank <= k
        )
        return (
            precision_sum / min(k, sum(clicked for _, clicked in items))
            if hit_ranks
            else 0
        )

    rows = [
        (d, ad, clicked, scores[ad])
        for d, items in displays.items()
        for ad, clicked in items
    ]
    actual = dict(
        metrics.average_precision(
            make_df(spark, SCORED_SCHEMA, rows).repartition(3), k
        ).collect()
    )
    assert actual == pytest.approx(
        {d: compute_reference_ap(items) for d, items in displays.items()}
    )


def test_unscored_displays_are_excluded_per_scorer(spark):
    scored = make_df(
        spark, SCORED_SCHEMA, [(1, 1, 1, 0.1), (1, 2, 0, 0.2), (2, 1, 1, None)]
    )
    scorers = {"partial": col("score"), "constant": lit(0)}
    results = metrics.compare_map_by_scorer(scored, scorers, "scorer").collect()
    assert sorted(map(tuple, results)) == [("constant", 2, 1.0), ("partial", 1, 0.5)]


def test_auc_gives_half_credit_for_tied_scores(spark):
    rows = [(0.0, 3, 1), (0.5, 2, 1)]
    counts = make_df(spark, "score double, n_rows bigint, n_clicks bigint", rows)
    result = metrics.compute_auc_and_log_loss(counts).first()
    assert result.auc == pytest.approx((1 + 2 + 0.5) / 6)
    assert result.log_loss == pytest.approx(-math.log(1e-6 * 0.999999**2 * 0.25) / 5)


@pytest.mark.parametrize(
    "job, statement",
    [
        (diagnostics.map_bootstrap_interval, steps_sql.AVERAGE_PRECISION),
        (evaluation.fallback_gain_interval, evaluation_sql.FALLBACK_GAINS),
    ],
    ids=["MAP", "gain"],
)
def test_bootstrap_intervals_match_normal_approximation(spark, medium, job, statement):
    values = [row[-1] for row in query(medium, statement)]
    expected = statistics.mean(values)
    std_error = statistics.stdev(values) / math.sqrt(len(values))
    n_displays, mean, low, high = job(spark, medium).first()
    assert (n_displays, mean) == (len(values), pytest.approx(expected))
    assert low == pytest.approx(expected - 1.96 * std_error, abs=0.3 * std_error)
    assert high == pytest.approx(expected + 1.96 * std_error, abs=0.3 * std_error)


def test_bootstrap_interval_matches_resampling_with_replacement(spark, awkward):
    values = sorted(ap for _, ap in query(awkward, steps_sql.AVERAGE_PRECISION))
    rng = random.Random(8)
    means = [
        statistics.fmean(rng.choices(values, k=len(values))) for _ in range(10_000)
    ]
    low, *_, high = statistics.quantiles(means, n=40)
    result = diagnostics.map_bootstrap_interval(
        spark, awkward, resamples=10_000
    ).first()
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (low, high), abs=0.05 * (high - low)
    )


def test_bootstrap_interval_is_null_for_empty_input(spark, empty):
    assert diagnostics.map_bootstrap_interval(spark, empty).collect() == [
        (0, None, None, None)
    ]
