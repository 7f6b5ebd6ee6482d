"""DuckDB reference queries for the loading jobs."""

from slaterank.plans import inputs_sql as sql
from slaterank.sources import feeds

TYPED_CLICKS = f"SELECT display_id, ad_id, clicked FROM {sql.typed(feeds.CLICKS)}"

TYPED_DISPLAY_USERS = f"SELECT display_id, uuid FROM {sql.typed(feeds.EVENTS)}"

RAW_FEED_PROFILES = sql.statement(
    sql.profiles(sql.catalogue(feeds.ADS), sql.catalogue(feeds.DOCUMENTS)),
    "SELECT * FROM profiles",
)

STORED_AND_QUARANTINED = " UNION ALL ".join(
    f"""SELECT '{feed.typed_table}' AS table_name,
               (SELECT count(*) FROM {build_subquery(feed)}) AS n_stored,
               count(*) - (SELECT count(*) FROM {sql.records(feed)}) AS n_quarantined
        FROM {feed.line_table} WHERE trim(line, ' ') <> '' AND line <> '{feed.header}'"""
    for feed, build_subquery in (
        (feeds.CLICKS, sql.records),
        (feeds.EVENTS, sql.records),
        (feeds.VIEWS, sql.records),
        (feeds.ADS, sql.catalogue),
        (feeds.DOCUMENTS, sql.catalogue),
    )
)

MERGED_CATALOGUE = sql.statement(
    f"exported AS {sql.catalogue(feeds.ADS)}",
    """SELECT e.*,
              CASE WHEN s.ad_id IS NULL THEN 'inserted'
                   WHEN e.document_id IS DISTINCT FROM s.document_id
                     OR e.campaign_id IS DISTINCT FROM s.campaign_id
                     OR e.advertiser_id IS DISTINCT FROM s.advertiser_id THEN 'updated'
                   ELSE 'unchanged' END AS outcome
       FROM exported e LEFT JOIN promoted_content s ON e.ad_id = s.ad_id
       UNION ALL
       SELECT *, 'kept' FROM promoted_content ANTI JOIN exported USING (ad_id)""",
)

MERGED_AD_STATS = sql.statement(
    sql.impressions(
        f"""(SELECT display_id, ad_id, clicked, false AS is_new FROM ad_impressions
             UNION ALL SELECT *, true FROM ({TYPED_CLICKS}))"""
    ),
    """SELECT ad_id, count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
              n_clicks / (n_rows + 10) AS ctr, count(*) FILTER (is_new) AS n_new_rows
       FROM impressions GROUP BY ad_id""",
)
