"""Nearest-neighbour search for ads, based on shared attributes.

Two ads' *matches* are the number of attributes that are equal and not null. Joining ads on each
attribute would be quadratic in the ads of a large publisher. Instead, each ad is exploded into the
31 non-empty *subsets* of its attributes and joined to a fixed-size summary of each subset. The
results are exact, and the cost is linear in the number of ads regardless of skew.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
)

from slaterank.operators.joins import lookup
from slaterank.operators.ordering import top_k
from slaterank.operators.profiles import ATTRIBUTES
from slaterank.parameters import NEIGHBOURS, check_at_least
from slaterank.session import get_target_parallelism
from slaterank.sources.scratch import materialize

# The hash only speeds up sorting, which mostly compares the first key. The rest keep joins exact.
_SUBSET_JOIN_KEYS = ["set_hash", "attribute_set", *ATTRIBUTES]
_SUBSET_SIZES = range(1, len(ATTRIBUTES) + 1)
_HIGH_CARDINALITY_ATTRIBUTES = ("document_id", "campaign_id")


def find_nearest_ads(
    targets: DataFrame, candidates: DataFrame, n: int = NEIGHBOURS
) -> DataFrame:
    """Find the ``n`` other candidates with the most matches (at least one) for each target profile.

    Returns ``ad_id``, ``rank_no``, ``neighbour_id`` and ``n_matches``. Ties go to the lower id.

    All ads that share a subset with a target match it on at least those attributes. A neighbour
    that matches on exactly that subset is thus among its lowest ids, so only those are kept.
    """
    check_at_least("n", n, 1)
    # Keep one extra candidate, because a target may match itself.
    lowest_ids = top_k(
        _explode_attribute_subsets(candidates), _SUBSET_JOIN_KEYS, ["ad_id"], n + 1
    )
    summaries = lowest_ids.groupBy(*_SUBSET_JOIN_KEYS).agg(
        collect_list("ad_id").alias("lowest_ids")
    )
    matches = (
        _meet(targets, summaries)
        .select("ad_id", "set_size", "lowest_ids")
        .repartition("ad_id")
        .select("ad_id", "set_size", explode("lowest_ids").alias("neighbour_id"))
        .filter("neighbour_id != ad_id")
    )
    pairs = matches.groupBy("ad_id", "neighbour_id").agg(
        F.max("set_size").alias("n_matches")
    )
    nearest = top_k(pairs, ["ad_id"], [desc("n_matches"), "neighbour_id"], n)
    return nearest.select("ad_id", "rank_no", "neighbour_id", "n_matches")


def count_candidates_by_matches(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each target's candidates by their exact number of matches, from 1 to 5.

    A candidate with m matches is in C(m, j) of the target's subsets of size j. The
    inclusion-exclusion principle recovers exact counts from the per-subset counts.
    """
    subset_counts = (
        _explode_attribute_subsets(candidates)
        .groupBy(*_SUBSET_JOIN_KEYS)
        .agg(count("*").alias("n_ads"))
    )
    counts_by_size = (
        _meet(targets, subset_counts)
        .groupBy("ad_id")
        .agg(
            *[
                expr(f"sum(if(set_size = {j}, n_ads, 0)) AS in_sets_of_{j}")
                for j in _SUBSET_SIZES
            ]
        )
    )

    def build_match_count_expr(m: int) -> str:
        terms = [
            f"{(-1) ** (j - m) * comb(j, m)} * in_sets_of_{j}"
            for j in _SUBSET_SIZES
            if j >= m
        ]
        return f"coalesce({' + '.join(terms)}, 0) AS n_match_{m}"

    all_targets = targets.select("ad_id").join(counts_by_size, "ad_id", "left")
    return all_targets.selectExpr("ad_id", *map(build_match_count_expr, _SUBSET_SIZES))


def with_neighbour_score(neighbours: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the score of each ``neighbour_id`` as ``neighbour_score``."""
    neighbour_scores = scores.selectExpr(
        "ad_id AS neighbour_id", "score AS neighbour_score"
    )
    return lookup(neighbours, neighbour_scores, "neighbour_id")


def average_neighbour_scores(neighbours: DataFrame, scores: DataFrame) -> DataFrame:
    """Score each ad by the unweighted mean score of its ``n_neighbours`` neighbours."""
    return (
        with_neighbour_score(neighbours, scores)
        .groupBy("ad_id")
        .agg(
            avg("neighbour_score").alias("score"), expr("int(count(*)) AS n_neighbours")
        )
    )


def split_cold_and_warm(
    profiles: DataFrame, scores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the profiles into unscored (cold) and scored (warm) ads."""
    scored = scores.select("ad_id")
    return profiles.join(scored, "ad_id", "left_anti"), profiles.join(
        scored, "ad_id", "left_semi"
    )


def impute_scores_from_neighbours(
    scores: DataFrame,
    profiles: DataFrame,
    n: int = NEIGHBOURS,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Impute each unscored catalogue ad's score as the mean of its nearest scored ads.

    Scored ads keep their score, with ``n_neighbours`` 0. If ``needed`` is given, only the ads in
    its ``ad_id`` column are imputed. ``scores`` is read several times, so materialize it.
    """
    cold, warm = split_cold_and_warm(profiles, scores)
    if needed is not None:
        cold = cold.join(needed.select("ad_id").distinct(), "ad_id", "left_semi")
    cold = materialize(cold)
    neighbours = find_nearest_ads(cold, _nullify_unmatched_values(warm, cold), n)
    existing_scores = scores.select("ad_id", "score", lit(0).alias("n_neighbours"))
    return existing_scores.unionByName(average_neighbour_scores(neighbours, scores))


def _nullify_unmatched_values(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Set high-cardinality attributes to null where no target has their value.

    Such values can never match, and each one removed halves a candidate's number of subsets.
    """
    for name in _HIGH_CARDINALITY_ATTRIBUTES:
        target_values = targets.select(name, col(name).alias("_matched")).distinct()
        joined = lookup(candidates, target_values, name)
        candidates = joined.withColumn(name, col("_matched")).drop("_matched")
    return candidates


def _explode_attribute_subsets(profiles: DataFrame) -> DataFrame:
    """Return one row per ad and non-empty subset of its non-null attributes.

    ``attribute_set`` is a bitmask of the attributes. Attributes outside the subset are set to 0.
    The profiles are repartitioned first, as the explode multiplies the row count by up to 31.
    """
    bits = {name: 2**i for i, name in enumerate(ATTRIBUTES)}
    null_mask = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in bits.items()
    )
    values = [
        f"if(attribute_set & {bit} > 0, {name}, 0) AS {name}"
        for name, bit in bits.items()
    ]
    return (
        profiles.repartition(get_target_parallelism(profiles.sparkSession), "ad_id")
        .withColumn(
            "attribute_set", expr(f"explode(sequence(1, {sum(bits.values())}))")
        )
        .filter(f"attribute_set & ({null_mask}) = 0")
        .selectExpr("ad_id", "attribute_set", *values)
        .withColumn("set_hash", F.hash(*_SUBSET_JOIN_KEYS[1:]))
    )


def _meet(targets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each target's attribute subsets to their summaries, and add ``set_size``."""
    # Hint a sort-merge join: Spark's size estimate misses the 31x growth and may pick a broadcast.
    joined = lookup(
        _explode_attribute_subsets(targets),
        summaries.hint("merge"),
        _SUBSET_JOIN_KEYS,
        "inner",
    )
    return joined.withColumn("set_size", bit_count("attribute_set"))
