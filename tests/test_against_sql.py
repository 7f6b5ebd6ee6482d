"""Every batch job with an exact result against its DuckDB statement."""

from functools import partial

import pytest

from slaterank.plans import (
    click_models,
    click_models_sql,
    click_rates,
    click_rates_sql,
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    rankings,
    rankings_sql,
    rating_matrix,
    rating_matrix_sql,
    similarity,
    similarity_sql,
    splits,
    splits_sql,
    steps,
    steps_sql,
)
from slaterank.session import run_concurrently
from tests.compare import assert_matches_sql, get_executed_plan

CASES = {
    quality.profile_inputs: quality_sql.INPUT_COUNTS,
    evaluation.evaluate_ctr: evaluation_sql.MAP_IN_BOTH_DIRECTIONS,
    evaluation.evaluate_neighbours: evaluation_sql.MAP_WITH_FALLBACK,
    evaluation.compare_ctr_and_neighbours: evaluation_sql.FALLBACK_WINS_AND_LOSSES,
    evaluation.evaluate_on_delivery: evaluation_sql.MAP_ON_RAW_FEEDS,
    evaluation.refresh_scores: evaluation_sql.CURRENT_AND_CANDIDATE,
    evaluation.ranked_display_lists: evaluation_sql.RANKED_ITEMS,
    loading.load_click_log: loading_sql.TYPED_CLICKS,
    loading.load_display_events: loading_sql.TYPED_DISPLAY_USERS,
    loading.load_ad_profiles: loading_sql.RAW_FEED_PROFILES,
    loading.load_delivery: loading_sql.STORED_AND_QUARANTINED,
    loading.merge_ad_catalogue: loading_sql.MERGED_CATALOGUE,
    loading.merge_ad_stats: loading_sql.MERGED_AD_STATS,
    quality.csv_quality_report: quality_sql.LINE_PROFILE,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.delivery_drift: quality_sql.VALUE_DRIFT,
    quality.click_landings: quality_sql.LANDINGS,
    quality.integrity_report: quality_sql.INTEGRITY_VIOLATIONS,
    quality.display_shapes: quality_sql.DISPLAY_SHAPES,
    quality.user_overlap: quality_sql.USER_OVERLAP,
    splits.sample_displays: splits_sql.SAMPLED_DISPLAYS,
    splits.split_by_display: splits_sql.SPLIT_IMPRESSIONS,
    splits.split_summary: splits_sql.SPLIT_SUMMARY,
    splits.cold_ads: splits_sql.COLD_ADS,
    click_rates.ad_ctr_scores: click_rates_sql.WARM_AD_RATES,
    click_rates.ad_profiles_with_ctr: click_rates_sql.WARM_PROFILES,
    click_rates.attribute_ctr: click_rates_sql.ATTRIBUTE_RATES,
    click_rates.context_ctr: click_rates_sql.CONTEXT_RATES,
    click_rates.top_ads_per_publisher: click_rates_sql.BEST_ADS_PER_PUBLISHER,
    click_rates.point_in_time_ctr: click_rates_sql.PRIOR_RATES,
    click_rates.backoff_scores: click_rates_sql.BACKOFF_SCORES,
    click_rates.prior_view_ctr: click_rates_sql.RATES_BY_FAMILIARITY,
    click_rates.ad_fatigue: click_rates_sql.RATES_BY_PRIOR_IMPRESSIONS,
    rankings.display_items: rankings_sql.NESTED_DISPLAYS,
    rankings.rank_displays: rankings_sql.HELD_OUT_POSITIONS,
    rankings.rank_new_displays: rankings_sql.NEW_RANKINGS,
    rankings.user_affinity_ranking: rankings_sql.AFFINITY_RANKING,
    diagnostics.display_average_precision: diagnostics_sql.DISPLAY_PRECISIONS,
    diagnostics.metrics_by_cutoff: diagnostics_sql.METRICS_BY_CUTOFF,
    diagnostics.map_by_segment: diagnostics_sql.MAP_BY_SEGMENT,
    diagnostics.score_calibration: diagnostics_sql.CALIBRATION_BANDS,
    diagnostics.score_auc: diagnostics_sql.AUC_AND_LOG_LOSS,
    experiments.ranking_baselines: experiments_sql.MAP_OF_BASELINES,
    experiments.smoothing_sweep: experiments_sql.MAP_BY_SMOOTHING,
    experiments.sample_fraction_curve: experiments_sql.MAP_BY_SAMPLE_SIZE,
    experiments.cross_validate_ctr: experiments_sql.MAP_BY_FOLD,
    experiments.daily_backtest: experiments_sql.MAP_WITH_DAILY_RETRAINING,
    experiments.recency_sweep: experiments_sql.MAP_BY_HALF_LIFE,
    similarity.nearest_ads: similarity_sql.NEAREST_ADS,
    similarity.approx_nearest_ads: similarity_sql.NEAREST_ADS_WITHOUT_RATES,
    similarity.neighbour_scores: similarity_sql.OBSERVED_AND_IMPUTED_SCORES,
    similarity.neighbour_match_counts: similarity_sql.MATCH_COUNTS,
    similarity.neighbour_count_sweep: similarity_sql.ERRORS_BY_NEIGHBOUR_COUNT,
    similarity.co_click_neighbours: similarity_sql.CO_CLICK_NEIGHBOURS,
    similarity.ad_families: similarity_sql.AD_FAMILIES,
    similarity.propagate_ctr_scores: similarity_sql.PROPAGATED_SCORES,
    rating_matrix.user_index: rating_matrix_sql.USER_DICTIONARY,
    rating_matrix.click_ratings: rating_matrix_sql.ENCODED_RATINGS,
    rating_matrix.unobserved_pair_counts: rating_matrix_sql.RATING_MATRIX_COUNTS,
    click_models.ad_choice_strengths: click_models_sql.CHOICE_STRENGTHS,
    steps.csv_scan: steps_sql.CLICK_RECORDS,
    steps.typed_clicks: loading_sql.TYPED_CLICKS,
    steps.typed_display_events: loading_sql.TYPED_DISPLAY_USERS,
    steps.typed_promoted_content: steps_sql.TYPED_ADS,
    steps.typed_documents_meta: steps_sql.TYPED_DOCUMENTS,
    steps.preview: steps_sql.FIRST_VIEWS,
    steps.row_count: steps_sql.VIEW_COUNT,
    steps.distinct_count: steps_sql.VIEWER_COUNT,
    steps.distinct_keys: steps_sql.DISPLAY_IDS,
    steps.holdout_displays: steps_sql.VALIDATION_DISPLAYS,
    steps.train_displays: steps_sql.TRAINING_DISPLAYS,
    steps.keep_displays: steps_sql.TRAINING_EVENTS,
    steps.exclude_displays: steps_sql.IMPRESSIONS_WITHOUT_USER,
    steps.clicked_rows: steps_sql.CLICKS,
    steps.views_per_ad: steps_sql.VIEWS_PER_AD,
    steps.clicks_per_ad: steps_sql.CLICKS_PER_AD,
    steps.ad_click_stats: steps_sql.WARM_AD_COUNTS,
    steps.smoothed_ctr: steps_sql.CTR_SCORES,
    steps.ad_profiles: steps_sql.AD_PROFILES,
    steps.ad_similarity: steps_sql.CLOSEST_CATALOGUE_ADS,
    steps.neighbour_mean_ctr: steps_sql.IMPUTED_SCORES,
    steps.encode_users: steps_sql.ENCODED_EVENTS,
    steps.user_ad_clicks: steps_sql.TRAINING_RATING_COUNTS,
    steps.user_ad_grid: steps_sql.RATING_MATRIX_RUNS,
    steps.unobserved_pairs: steps_sql.UNRATED_RUNS,
    steps.score_impressions: steps_sql.SCORED_IMPRESSIONS,
    steps.top_k_per_display: steps_sql.RANKED_LISTS,
    steps.average_precision: steps_sql.AVERAGE_PRECISION,
    steps.mean_average_precision: steps_sql.MEAN_AVERAGE_PRECISION,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_its_statement(spark, small, awkward, empty, job):
    def check(folder):
        result = job(spark, folder)
        assert_matches_sql(result, folder, CASES[job])
        for unwanted in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert unwanted not in get_executed_plan(result)

    run_concurrently(
        spark, *[partial(check, folder) for folder in (small, awkward, empty)]
    )


@pytest.mark.parametrize(
    "job", [evaluation.evaluate_neighbours, rankings.rank_displays]
)
def test_rankings_can_put_the_lowest_score_first(spark, awkward, job):
    reversed_order = CASES[job].replace("ORDER BY score DESC", "ORDER BY score")
    assert_matches_sql(job(spark, awkward, descending=False), awkward, reversed_order)
