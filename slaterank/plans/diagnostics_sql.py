"""DuckDB reference queries for the diagnostic jobs."""

from slaterank.plans import inputs_sql as sql

DISPLAY_PRECISIONS = sql.statement(
    sql.CTR_RANKING,
    "SELECT display_id, n_rows, n_clicks, first_hit, ap FROM precisions",
)

METRICS_BY_CUTOFF = sql.statement(
    sql.CTR_RANKING,
    "cutoffs AS (SELECT unnest(range(1, 13))::INT AS k)",
    """measured AS (
        SELECT k, sum(j / hit_at) / least(k, n_clicks) AS ap, 1 / min(hit_at) AS rr,
               sum(1 / log2(hit_at + 1))
                   / list_sum([1 / log2(i + 2) FOR i IN range(least(k, n_clicked_ads))]) AS ndcg
        FROM hits JOIN precisions USING (display_id) JOIN cutoffs ON hit_at <= k
        GROUP BY k, display_id, n_clicks, n_clicked_ads)""",
    """SELECT k, coalesce(sum(ap), 0) / n AS map_at_k, coalesce(sum(rr), 0) / n AS mrr,
              coalesce(sum(ndcg), 0) / n AS ndcg, count(ap) / n AS hit_rate
       FROM (SELECT k, (SELECT nullif(count(*), 0) FROM precisions) AS n FROM cutoffs)
       LEFT JOIN measured USING (k) GROUP BY k, n""",
)

MAP_BY_SEGMENT = sql.statement(
    sql.CTR_RANKING,
    sql.CONTEXT,
    """segments AS (
        SELECT 'size' AS facet, if(n_rows > 12, '13+', n_rows::VARCHAR) AS segment, ap
        FROM precisions
        UNION ALL
        SELECT 'platform', coalesce(platform, '(none)'), ap
        FROM precisions LEFT JOIN context USING (display_id)
        UNION ALL
        SELECT 'cold', CASE n_cold WHEN 0 THEN 'none' WHEN n_rows THEN 'all' ELSE 'some' END, ap
        FROM precisions)""",
    """SELECT facet, segment, count(*) AS n_displays, avg(ap) AS map_at_12
       FROM segments GROUP BY ALL""",
)

CALIBRATION_BANDS = sql.statement(
    sql.CTR_RANKING,
    """SELECT coalesce(20 * r.n_clicks // (r.n_rows + 10), 0)::INT AS band, count(*) AS n_rows,
              count(*) FILTER (click) AS n_clicks, avg(score) AS mean_score,
              avg(click::INT) AS click_rate
       FROM scored LEFT JOIN rates r USING (ad_id) GROUP BY 1""",
)

# AUC is computed as the normalized Mann-Whitney U statistic, using mid-ranks for ties.
AUC_AND_LOG_LOSS = sql.statement(
    sql.CTR_RANKING,
    """ranked AS (
        SELECT click, least(greatest(score, 0.000001), 0.999999) AS q,
               rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2
                   AS mid_rank
        FROM scored)""",
    """SELECT count(*) FILTER (click) AS n_clicks, count(*) FILTER (NOT click) AS n_others,
              (sum(mid_rank) FILTER (click) - n_clicks * (n_clicks + 1) / 2)
                  / nullif(n_clicks * n_others, 0) AS auc,
              avg(-ln(if(click, q, 1 - q))) AS log_loss
       FROM ranked""",
)
