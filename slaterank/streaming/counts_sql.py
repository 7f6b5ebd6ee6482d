"""DuckDB reference queries for the expected final output of the streaming count jobs."""

from slaterank.plans import inputs_sql as sql
from slaterank.sources import feeds

AD_RATES = sql.statement(sql.IMPRESSIONS, sql.RATES, "SELECT * FROM rates")

HOURLY_CAMPAIGN_RATES = sql.statement(
    sql.IMPRESSIONS,
    """SELECT campaign_id, shown_at::DATE AS shown_day, hour(shown_at)::INT AS shown_hour,
              count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
              n_clicks / n_rows AS click_rate
       FROM impressions JOIN promoted_content USING (ad_id)
       WHERE shown_at IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2, 3""",
)

DAILY_VIEWS = sql.statement(
    f"""views AS (
        SELECT uuid, try_cast(viewed_at AS TIMESTAMP) AS parsed,
               if(strftime(parsed, '%Y-%m-%d %H:%M:%S.%g') = viewed_at,
                  left(viewed_at, 10), 'unknown') AS view_day
        FROM {sql.records(feeds.VIEWS)})""",
    "SELECT view_day, count(*) AS n_views, count(DISTINCT [uuid]) AS n_users FROM views GROUP BY 1",
)
