"""DuckDB reference queries for the CTR jobs."""

from slaterank.operators.profiles import ATTRIBUTES
from slaterank.plans import inputs_sql as sql

_ATTRIBUTE_RATES_CTE = "pools AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS attribute_name, {name} AS attribute_value,
                   count(DISTINCT ad_id) AS n_ads, count(*) AS n_rows,
                   count(*) FILTER (click) AS n_clicks, n_clicks / (n_rows + 10) AS ctr
            FROM impressions JOIN profiles USING (ad_id) WHERE {name} IS NOT NULL GROUP BY {name}"""
        for name in ATTRIBUTES
    )
)

WARM_AD_RATES = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    "SELECT *, n_clicks / n_rows AS raw_ctr FROM rates WHERE n_clicks > 0",
)

WARM_PROFILES = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    sql.PROFILES,
    f"""SELECT ad_id, {", ".join(ATTRIBUTES)}, ctr
        FROM rates LEFT JOIN profiles USING (ad_id) WHERE n_clicks > 0""",
)

ATTRIBUTE_RATES = sql.statement(
    sql.IMPRESSIONS, sql.PROFILES, _ATTRIBUTE_RATES_CTE, "SELECT * FROM pools"
)

CONTEXT_RATES = sql.statement(
    sql.IMPRESSIONS,
    sql.CONTEXT,
    """placed AS (
        SELECT display_id, click,
               coalesce(platform, '(none)') AS p, coalesce(country, '(none)') AS c,
               unnest(['both', 'platform', 'country', 'total']) AS grain
        FROM impressions LEFT JOIN context USING (display_id))""",
    """SELECT grain, if(grain IN ('both', 'platform'), p, '(all)') AS platform,
              if(grain IN ('both', 'country'), c, '(all)') AS country,
              count(DISTINCT display_id) AS n_displays, count(*) AS n_rows,
              count(*) FILTER (click) AS n_clicks, n_clicks / n_rows AS click_rate
       FROM placed GROUP BY 1, 2, 3""",
)

BEST_ADS_PER_PUBLISHER = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    sql.PROFILES,
    """SELECT publisher_id,
              row_number() OVER (PARTITION BY publisher_id ORDER BY ctr DESC, ad_id)::INT
                  AS rank_no,
              ad_id, n_rows, ctr
       FROM rates JOIN profiles USING (ad_id)
       WHERE n_clicks > 0 AND publisher_id IS NOT NULL QUALIFY rank_no <= 10""",
)

PRIOR_RATES = sql.statement(
    sql.IMPRESSIONS,
    """SELECT display_id, ad_id, clicked, count(*) OVER earlier AS prior_rows,
              count(*) FILTER (click) OVER earlier AS prior_clicks,
              prior_clicks / (prior_rows + 10) AS prior_ctr
       FROM impressions WHERE shown_at IS NOT NULL
       WINDOW earlier AS (PARTITION BY ad_id ORDER BY epoch_us(shown_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)

BACKOFF_SCORES = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    sql.PROFILES,
    _ATTRIBUTE_RATES_CTE,
    "offers AS (SELECT ad_id, 0 AS width, 'ad' AS basis, ctr AS score FROM rates WHERE n_clicks > 0"
    + "".join(
        f""" UNION ALL SELECT ad_id, {level}, '{name.removesuffix("_id")}', ctr FROM profiles
             JOIN pools ON attribute_name = '{name}' AND attribute_value = {name}
             WHERE n_clicks > 0"""
        for level, name in enumerate(ATTRIBUTES, 1)
    )
    + """ UNION ALL SELECT ad_id, 6, 'none', 0
          FROM (SELECT ad_id FROM rates UNION SELECT ad_id FROM profiles))""",
    "SELECT ad_id, basis, score FROM offers QUALIFY width = min(width) OVER (PARTITION BY ad_id)",
)

RATES_BY_FAMILIARITY = sql.statement(
    sql.IMPRESSIONS,
    sql.CONTEXT,
    sql.PROFILES,
    "seen AS (SELECT * FROM page_views LEFT JOIN documents_meta USING (document_id))",
    """classed AS (
        SELECT click,
               CASE WHEN c.uuid IS NULL THEN 'no_user'
                    WHEN EXISTS (FROM seen s WHERE s.uuid = c.uuid AND s.viewed_at < i.shown_at
                                 AND s.document_id = p.document_id) THEN 'document'
                    WHEN EXISTS (FROM seen s WHERE s.uuid = c.uuid AND s.viewed_at < i.shown_at
                                 AND s.publisher_id = p.publisher_id) THEN 'publisher'
                    ELSE 'none' END AS familiarity
        FROM impressions i LEFT JOIN context c USING (display_id) LEFT JOIN profiles p USING (ad_id)
        WHERE i.shown_at IS NOT NULL)""",
    """SELECT familiarity, count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
              n_clicks / n_rows AS click_rate
       FROM classed GROUP BY familiarity""",
)

RATES_BY_PRIOR_IMPRESSIONS = sql.statement(
    sql.IMPRESSIONS,
    sql.CONTEXT,
    """counted AS (
        SELECT click, rank() OVER (PARTITION BY uuid, ad_id ORDER BY shown_at) - 1 AS n
        FROM impressions JOIN context USING (display_id)
        WHERE uuid IS NOT NULL AND shown_at IS NOT NULL)""",
    """SELECT least(n, 10) AS n_seen_before, count(*) AS n_rows,
              count(*) FILTER (click) AS n_clicks, n_clicks / n_rows AS click_rate
       FROM counted GROUP BY 1""",
)
