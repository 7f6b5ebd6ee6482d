"""DuckDB reference queries for the data quality jobs."""

from slaterank.functions.csv_text import is_integer_column
from slaterank.plans import inputs_sql as sql
from slaterank.plans.quality import MONITORED_COLUMNS
from slaterank.sources import feeds
from slaterank.sources.tables import SCHEMAS

INPUT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, '{metric}' AS metric, count(*) AS n
        FROM (SELECT {select_expr} FROM {sql.records(feed)})"""
    for name, metric, select_expr, feed in (
        ("views", "rows", "*", feeds.VIEWS),
        ("views", "distinct_uuid", "DISTINCT uuid", feeds.VIEWS),
        ("clicks", "distinct_display_id", "DISTINCT display_id", feeds.CLICKS),
        ("clicks", "distinct_ad_id", "DISTINCT ad_id", feeds.CLICKS),
        ("events", "distinct_display_id", "DISTINCT display_id", feeds.EVENTS),
    )
)


def _build_line_profile_query(feed: feeds.Feed) -> str:
    cast_failed = " OR ".join(
        f"(r.{name} IS NOT NULL AND t.{name} IS NULL)"
        for name in filter(is_integer_column, feed.columns)
    )
    return f"""
        SELECT '{feed.line_table}' AS table_name, count(*) AS n_lines,
               count(*) FILTER (skipped) AS n_skipped,
               count(*) FILTER (NOT skipped AND n_fields < {len(feed.columns)}) AS n_short,
               count(*) FILTER (NOT skipped AND n_fields > {len(feed.columns)}) AS n_long,
               (SELECT count(*) FROM {sql.records(feed)}) AS n_records,
               (SELECT count(*) FROM {sql.records(feed)} r JOIN {sql.typed(feed)} t USING (line_no)
                WHERE {cast_failed}) AS n_bad_integers
        FROM (SELECT trim(line, ' ') = '' OR line = '{feed.header}' AS skipped,
                     len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) AS n_fields
              FROM {feed.line_table})"""


LINE_PROFILE = " UNION ALL ".join(map(_build_line_profile_query, feeds.FEEDS))

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null,
               (SELECT count(*) FROM (SELECT DISTINCT {column} FROM {table})) AS n_distinct
        FROM {table}"""
    for table, schema in SCHEMAS.items()
    for column, _ in map(str.split, schema.split(","))
)

INTEGRITY_VIOLATIONS = """
    SELECT 'repeated_impressions' AS check_name,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_impressions)) AS n
    FROM ad_impressions
    UNION ALL SELECT 'bad_labels', count(*) FROM ad_impressions
        WHERE clicked IS NULL OR clicked NOT IN (0, 1)
    UNION ALL SELECT 'conflicting_labels', count(*)
        FROM (SELECT display_id, ad_id FROM ad_impressions WHERE clicked = 0
              INTERSECT SELECT display_id, ad_id FROM ad_impressions WHERE clicked = 1)
        WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
    UNION ALL SELECT 'displays_without_event', count(display_id)
        FROM (SELECT display_id FROM ad_impressions EXCEPT SELECT display_id FROM display_events)
    UNION ALL SELECT 'displays_without_impression', count(display_id)
        FROM (SELECT display_id FROM display_events EXCEPT SELECT display_id FROM ad_impressions)
    UNION ALL SELECT 'displays_with_several_users', count(display_id)
        FROM (SELECT display_id FROM display_events GROUP BY 1 HAVING min(uuid) <> max(uuid))
    UNION ALL SELECT 'ads_not_in_catalogue', count(ad_id)
        FROM (SELECT ad_id FROM ad_impressions EXCEPT SELECT ad_id FROM promoted_content)
    UNION ALL SELECT 'documents_without_meta', count(document_id)
        FROM (SELECT document_id FROM promoted_content
              EXCEPT SELECT document_id FROM documents_meta)
"""

DISPLAY_SHAPES = sql.statement(
    sql.IMPRESSIONS,
    """displays AS (
        SELECT count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
               count(DISTINCT ad_id) < count(*) AS repeats
        FROM impressions GROUP BY display_id)""",
    """SELECT n_rows, n_clicks, count(*) AS n_displays,
              count(*) FILTER (repeats) AS n_with_repeated_ad,
              count(*) / (SELECT count(*) FROM displays) AS display_share
       FROM displays GROUP BY n_rows, n_clicks""",
)

USER_OVERLAP = sql.statement(
    sql.IMPRESSIONS,
    sql.RATINGS,
    """flags AS (
        SELECT EXISTS (FROM page_views v WHERE v.uuid = u.uuid) AS has_view,
               EXISTS (FROM display_events e WHERE e.uuid = u.uuid) AS has_display,
               EXISTS (FROM ratings r WHERE r.uuid = u.uuid) AS has_click
        FROM (SELECT uuid FROM page_views UNION SELECT uuid FROM display_events) u
        WHERE uuid IS NOT NULL)""",
    "SELECT *, count(*) AS n_users FROM flags GROUP BY ALL",
)

VALUE_DRIFT = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, '{column}' AS column_name,
               count(*) FILTER (n_old = 0) AS n_new_values,
               count(*) FILTER (n_new = 0) AS n_gone_values,
               sum(if(n_old = 0, n_new, 0)) / nullif(sum(n_new), 0) AS new_share,
               sum(gap) / 2 AS distance
        FROM (SELECT *, abs(n_old / nullif(sum(n_old) OVER (), 0)
                            - n_new / nullif(sum(n_new) OVER (), 0)) AS gap
              FROM (SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
                    FROM (SELECT {column}, false AS is_new FROM {feed.typed_table}
                          UNION ALL SELECT {column}, true FROM {sql.typed(feed)})
                    GROUP BY nullif({column}::VARCHAR, '')))"""
    for name, (feed, columns) in MONITORED_COLUMNS.items()
    for column in columns
)

LANDINGS = sql.statement(
    sql.IMPRESSIONS,
    """clicks AS (
        SELECT display_id, ad_id, min(shown_at) AS clicked_at
        FROM impressions WHERE click GROUP BY ALL)""",
    """SELECT c.display_id, c.ad_id,
              CASE WHEN least(count(clicked_at), count(e.uuid), count(a.document_id)) = 0
                   THEN 'unknown' WHEN count(viewed_at) > 0 THEN 'landed' ELSE 'not_seen'
              END AS outcome,
              min(epoch_us(viewed_at) - epoch_us(clicked_at)) AS delay_us
       FROM clicks c LEFT JOIN display_events e USING (display_id)
       LEFT JOIN promoted_content a USING (ad_id)
       LEFT JOIN page_views v ON v.uuid = e.uuid AND v.document_id = a.document_id
            AND viewed_at BETWEEN clicked_at AND clicked_at + INTERVAL 1 HOUR
       GROUP BY c.display_id, c.ad_id""",
)
