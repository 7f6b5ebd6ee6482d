"""DuckDB SQL reference queries for the evaluation jobs."""

from slaterank.plans import inputs_sql as sql
from slaterank.sources import feeds

_FALLBACK_COMPARISON_CTES = f"""{sql.TRAIN_RATES}, {sql.CANDIDATES},
borrowed AS (
    SELECT ad_id, avg(neighbour_ctr) AS lent FROM candidates WHERE rank_no <= 10 GROUP BY ad_id),
scored AS (
    SELECT variant, display_id, ad_id, clicked, click,
           coalesce(if(variant = 'fallback', lent, NULL), ctr, 0) AS exact, round(exact, 9) AS score
    FROM (SELECT *, unnest(['plain', 'fallback']) AS variant FROM impressions WHERE held_out)
    LEFT JOIN rates USING (ad_id) LEFT JOIN borrowed USING (ad_id)),
{sql.PRECISIONS}"""

MAP_IN_BOTH_DIRECTIONS = sql.statement(
    sql.impressions(sql.typed(feeds.CLICKS)),
    sql.TRAIN_RATES,
    """scored AS (
        SELECT variant, display_id, ad_id, click, variant * coalesce(ctr, 0) AS score
        FROM (SELECT *, unnest([1, -1]) AS variant FROM impressions WHERE held_out)
        LEFT JOIN rates USING (ad_id))""",
    sql.PRECISIONS,
    """SELECT count(DISTINCT display_id) AS n_displays, avg(ap) FILTER (variant = 1) AS map_at_12,
              avg(ap) FILTER (variant = -1) AS map_lowest_first
       FROM precisions""",
)

_RAW_FEED_FALLBACK_CTES = (
    sql.impressions(sql.typed(feeds.CLICKS), held_out_below="028f5c28"),
    sql.profiles(sql.catalogue(feeds.ADS), sql.catalogue(feeds.DOCUMENTS)),
    _FALLBACK_COMPARISON_CTES,
)

RANKED_ITEMS = sql.statement(
    *_RAW_FEED_FALLBACK_CTES,
    """SELECT display_id,
              list(struct_pack(ad_id, clicked) ORDER BY score DESC, ad_id, clicked NULLS FIRST)
                  AS ranked_items,
              min(p) FILTER (relevant) AS first_hit
       FROM positions WHERE variant = 'fallback' GROUP BY display_id""",
)

MAP_WITH_FALLBACK = sql.statement(
    *_RAW_FEED_FALLBACK_CTES,
    """SELECT count(DISTINCT display_id) AS n_displays,
              avg(ap) FILTER (variant = 'fallback') AS map_at_12,
              avg(ap) FILTER (variant = 'plain') AS map_no_fallback,
              (SELECT avg(exact) FROM scored WHERE variant = 'fallback') AS mean_score
       FROM precisions""",
)

MAP_ON_RAW_FEEDS = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    f"""scored AS (
        SELECT 0 AS variant, display_id, ad_id, coalesce(clicked = 1, false) AS click,
               coalesce(ctr, 0) AS score
        FROM {sql.typed(feeds.CLICKS)} LEFT JOIN rates USING (ad_id)
        WHERE display_id IS NOT NULL AND ad_id IS NOT NULL)""",
    sql.PRECISIONS,
    """SELECT count(*) AS n_displays, avg(ap) AS map_at_12,
              sum(n_cold) / sum(n_rows) AS unscored_share
       FROM precisions""",
)

CURRENT_AND_CANDIDATE = sql.statement(
    sql.impressions(
        f"""(SELECT display_id, ad_id, clicked, false AS is_new FROM ad_impressions
             UNION ALL SELECT display_id, ad_id, clicked, true FROM {sql.typed(feeds.CLICKS)})"""
    ),
    "variants AS (SELECT *, unnest(['current', 'candidate']) AS variant FROM impressions)",
    """rates AS (
        SELECT variant, ad_id, count(*) FILTER (click) / (count(*) + 10) AS ctr FROM variants
        WHERE NOT is_new OR variant = 'candidate' AND NOT held_out GROUP BY ALL)""",
    """scored AS (
        SELECT variant, display_id, ad_id, click, coalesce(ctr, 0) AS score
        FROM variants LEFT JOIN rates USING (variant, ad_id) WHERE is_new AND held_out)""",
    sql.PRECISIONS,
    """models AS (
        SELECT model, (SELECT count(*) FROM rates WHERE variant = model AND ctr > 0) AS n_ads,
               count(ap) AS n_displays, avg(ap) AS map_at_12
        FROM (SELECT unnest(['current', 'candidate']) AS model)
        LEFT JOIN precisions ON variant = model GROUP BY model)""",
    """SELECT *, (model = 'candidate') = coalesce(
           sum(if(model = 'candidate', 1, -1) * map_at_12) OVER () > 1e-9, false) AS in_service
       FROM models""",
)

FALLBACK_GAINS = sql.statement(
    sql.IMPRESSIONS,
    sql.PROFILES,
    _FALLBACK_COMPARISON_CTES,
    """SELECT p.ap AS plain, f.ap AS fallback, f.ap - p.ap AS gain
       FROM precisions p JOIN precisions f USING (display_id)
       WHERE p.variant = 'plain' AND f.variant = 'fallback'""",
)

FALLBACK_WINS_AND_LOSSES = f"""
    SELECT count(*) AS n_displays, avg(plain) AS map_plain, avg(fallback) AS map_fallback,
           count(*) FILTER (gain > 1e-9) AS n_better, count(*) FILTER (gain < -1e-9) AS n_worse
    FROM ({FALLBACK_GAINS})
"""
