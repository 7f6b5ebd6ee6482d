"""Jobs that find similar ads by attributes, co-clicks or graph edges, and impute their scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from slaterank.functions.rates import smoothed_ctr, sum_counts
from slaterank.operators import co_clicks, graph, neighbours
from slaterank.operators.ctr import ad_counts, clicked_rows, ctr_scores
from slaterank.operators.joins import lookup
from slaterank.operators.summaries import aggregate_cases
from slaterank.parameters import NEIGHBOURS, REG
from slaterank.plans.inputs import Tables, in_small_tasks
from slaterank.sources.scratch import materialize, output_folder
from slaterank.sources.stored import publish


def nearest_ads(
    spark: SparkSession, folder: str, *, reg: float = REG, n: int = NEIGHBOURS
) -> DataFrame:
    """Return each cold catalogue ad's top ``n`` warm ads by shared attributes, with their CTRs."""
    tables = Tables(spark, folder)
    scores = materialize(ctr_scores(tables.impressions(), reg))
    nearest = neighbours.find_nearest_ads(
        *neighbours.split_cold_and_warm(tables.profiles(), scores), n
    )
    scored = neighbours.with_neighbour_score(nearest, scores)
    return scored.withColumnRenamed("neighbour_score", "neighbour_ctr")


def approx_nearest_ads(
    spark: SparkSession, folder: str, *, n: int = NEIGHBOURS
) -> DataFrame:
    """Find the cold ads' nearest neighbours cheaply, reading only clicks and computing no CTRs.

    The results are exact: the search is already linear in the number of ads when the data is
    skewed towards one value, so no approximation is needed.
    """
    return neighbours.find_nearest_ads(
        *_load_cold_and_warm_profiles(Tables(spark, folder)), n
    )


def neighbour_scores(
    spark: SparkSession,
    folder: str,
    *,
    reg: float = REG,
    n: int = NEIGHBOURS,
    output: str | None = None,
) -> DataFrame:
    """Publish ``neighbour_scores``: observed CTRs for warm ads, neighbour averages for cold ads."""
    tables = Tables(spark, folder)
    observed_scores = materialize(ctr_scores(tables.impressions(), reg))
    scores = neighbours.impute_scores_from_neighbours(
        observed_scores, tables.profiles(), n
    )
    return publish(scores, output_folder(spark, output), "neighbour_scores")


def neighbour_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each cold catalogue ad, count warm ads by number of shared attributes (one to five)."""
    return neighbours.count_candidates_by_matches(
        *_load_cold_and_warm_profiles(Tables(spark, folder))
    )


def neighbour_count_sweep(
    spark: SparkSession,
    folder: str,
    *,
    reg: float = REG,
    counts: Sequence[int] = (1, 3, 5, 10, 20),
) -> DataFrame:
    """Compute the leave-one-out CTR prediction error on warm ads for each neighbour count."""
    tables = Tables(spark, folder)
    scores = materialize(ctr_scores(tables.impressions(), reg))
    _, warm = neighbours.split_cold_and_warm(tables.profiles(), scores)
    nearest = neighbours.find_nearest_ads(warm, warm, max(counts))
    nearest = neighbours.with_neighbour_score(nearest, scores)
    estimates = nearest.groupBy("ad_id").agg(
        *[
            expr(f"avg(if(rank_no <= {n}, neighbour_score, NULL)) AS from_{n}")
            for n in counts
        ]
    )
    error_metrics = {
        n: [
            count("*").alias("n_ads"),
            expr(f"avg(abs(from_{n} - score))").alias("mae"),
            expr(f"sqrt(avg(pow(from_{n} - score, 2)))").alias("rmse"),
        ]
        for n in counts
    }
    return aggregate_cases(
        estimates.join(scores, "ad_id"), "n_neighbours", error_metrics
    )


@in_small_tasks
def co_click_neighbours(
    spark: SparkSession, folder: str, *, n: int = NEIGHBOURS, min_shared: int = 2
) -> DataFrame:
    """Return each ad's top ``n`` neighbours by co-click cosine similarity."""
    return co_clicks.find_co_click_neighbours(
        Tables(spark, folder).ratings(), n, min_shared
    )


def ad_families(spark: SparkSession, folder: str, *, reg: float = REG) -> DataFrame:
    """Group ads into connected components by shared document or campaign, with a pooled CTR.

    ``family_id`` is the smallest ``ad_id`` in the component.
    """
    tables = Tables(spark, folder)
    components = materialize(graph.ad_components(tables.ads()))
    component_stats = (
        components.join(ad_counts(tables.impressions()), "ad_id", "left")
        .groupBy("component")
        .agg(
            F.min("ad_id").alias("family_id"),
            count("*").alias("family_size"),
            *sum_counts("n_rows", "n_clicks"),
        )
    )
    return lookup(components, component_stats, "component").select(
        "ad_id", "family_id", "family_size", smoothed_ctr(reg).alias("family_ctr")
    )


def propagate_ctr_scores(
    spark: SparkSession, folder: str, *, reg: float = REG
) -> DataFrame:
    """Propagate warm ads' CTRs to every ad reachable through shared documents and campaigns."""
    tables = Tables(spark, folder)
    return graph.propagate_scores(ctr_scores(tables.impressions(), reg), tables.ads())


def _load_cold_and_warm_profiles(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the profiles of cold (unclicked) and warm (clicked) ads. Only clicks are read."""
    clicked_ads = clicked_rows(tables.impressions()).select("ad_id").distinct()
    return neighbours.split_cold_and_warm(tables.profiles(), clicked_ads)
