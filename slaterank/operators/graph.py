"""Algorithms on the ad graph, where two ads are linked if they share a document or a campaign.

The edges are never enumerated, since their number is quadratic in campaign size. Everything
here works on per-document and per-campaign aggregates.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from slaterank.operators.joins import lookup, union_by_name
from slaterank.sources.scratch import materialize

# A star graph contracts in two passes under a fixed node ordering, but a path is only guaranteed
# to keep shrinking if the ordering changes.
_PASSES_PER_ORDERING = 4

# The groups that link ads, with inclusion-exclusion signs: the first two double-count an ad that
# shares both the document and the campaign, and the third subtracts it once.
_LINK_GROUPS = """stack(3,
    document_id IS NOT NULL, array(document_id, NULL), 1,
    campaign_id IS NOT NULL, array(NULL, campaign_id), 1,
    document_id IS NOT NULL AND campaign_id IS NOT NULL, array(document_id, campaign_id), -1
) AS (known, link, sign)"""


def ad_components(ads: DataFrame) -> DataFrame:
    """Label each ``ad_id`` with its connected ``component``.

    Each document and each campaign is first contracted to its lowest ``ad_id``.
    """
    edges = ads
    for group_key, endpoint in (("document_id", "a"), ("campaign_id", "b")):
        edges = lookup(
            edges, ads.groupBy(group_key).agg(F.min("ad_id").alias(endpoint)), group_key
        )
    edges = materialize(edges.select("ad_id", "a", "b"))
    initial_labels = edges.select(
        "ad_id", coalesce("a", "b", "ad_id").alias("component")
    )
    return relabel(initial_labels, "component", connected_components(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on the edges ``(a, b)`` with a representative node of its ``component``.

    In each pass every node merges into its neighbour of lowest hash, until no edge is left. That
    shrinks any graph by a constant fraction on average, so even a long path takes logarithmically
    many passes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merge_history = []
    while not (edges := materialize(_deduplicate_edges(edges))).isEmpty():
        salt = len(merge_history) // _PASSES_PER_ORDERING
        min_endpoint = f"if(xxhash64({salt}, a) < xxhash64({salt}, b), a, b)"
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
        )
        representative = expr(f"min_by(offer, xxhash64({salt}, offer)) AS component")
        merges = materialize(candidates.groupBy("node").agg(representative))
        merge_history.append(merges)
        edges = relabel(relabel(edges, "a", merges), "b", merges)

    labels = edges.toDF("node", "component")
    for merges in reversed(merge_history):
        labels = relabel(merges, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by their component, where they have one."""
    relabelled = lookup(
        df, labels.selectExpr(f"node AS {column}", "component AS _label"), column
    )
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")


def propagate_scores(scores: DataFrame, ads: DataFrame) -> DataFrame:
    """Propagate ``scores`` breadth-first to every reachable ad in the catalogue ``ads``.

    Scored ads have ``hops`` 0. Any other ad gets the mean score of its distinct neighbours that are
    one hop closer. Each hop looks up the groups of the current frontier and writes only newly
    visited ads, so unreachable ads are never matched or rewritten.
    """
    scores = materialize(scores.select("ad_id", "score"))
    id_columns = ["ad_id", "document_id", "campaign_id"]
    catalogue = materialize(ads.select(*id_columns).join(scores, "ad_id", "left"))
    unscored = _explode_link_groups(catalogue.filter("score IS NULL"))

    levels = [scores.withColumn("hops", lit(0))]
    frontier = catalogue.filter("score IS NOT NULL")
    for hops in count(1):
        groups = _explode_link_groups(frontier).groupBy("link")
        group_totals = groups.agg(
            F.sum("score").alias("total"), F.count("*").alias("n")
        )
        # A neighbour of the frontier can only have been visited in the last two levels.
        frontier = materialize(
            lookup(unscored, group_totals, "link", "inner")
            .groupBy(*id_columns)
            .agg(expr("sum(sign * total) / sum(sign * n) AS score"))
            .join(union_by_name(levels[-2:]), "ad_id", "left_anti")
        )
        if frontier.isEmpty():
            return union_by_name(
                level.select("ad_id", "hops", "score") for level in levels
            )
        levels.append(frontier.withColumn("hops", lit(hops)))


def _explode_link_groups(ads: DataFrame) -> DataFrame:
    return ads.selectExpr("*", _LINK_GROUPS).filter("known")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
