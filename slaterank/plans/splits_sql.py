"""DuckDB reference queries for the train/validation split jobs."""

from slaterank.plans import inputs_sql as sql

_LABELLED_CTE = """labelled AS (
    SELECT *, if(held_out, 'validation', 'train') AS split_name FROM impressions)"""

SAMPLED_DISPLAYS = """
    SELECT display_id,
           if(md5('123:holdout:' || display_id) < '33333333', 'validation', 'train') AS split_name,
           count(*) AS n_rows
    FROM ad_impressions WHERE md5('123:sample:' || display_id) < '19999999' GROUP BY display_id
"""

SPLIT_IMPRESSIONS = sql.statement(
    sql.IMPRESSIONS,
    _LABELLED_CTE,
    "SELECT display_id, ad_id, clicked, split_name FROM labelled",
)

SPLIT_SUMMARY = sql.statement(
    sql.IMPRESSIONS,
    _LABELLED_CTE,
    """users AS (
        SELECT split_name, count(*) OVER (PARTITION BY uuid) AS n_sets
        FROM (SELECT DISTINCT split_name, uuid FROM labelled JOIN display_events USING (display_id)
              WHERE uuid IS NOT NULL))""",
    """ads AS (
        SELECT split_name, count(*) OVER (PARTITION BY ad_id) AS n_sets
        FROM (SELECT DISTINCT split_name, ad_id FROM labelled))""",
    """SELECT split_name, count(DISTINCT display_id) AS n_displays, count(DISTINCT ad_id) AS n_ads,
              count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
              n_clicks / n_rows AS click_rate,
              (SELECT count(*) FROM users WHERE split_name = l.split_name) AS n_users,
              (SELECT count(*) FROM ads WHERE split_name = l.split_name AND n_sets = 1)
                  AS n_ads_only_here,
              (SELECT count(*) FROM users WHERE split_name = l.split_name AND n_sets = 1)
                  AS n_users_only_here
       FROM labelled l GROUP BY split_name""",
)

COLD_ADS = sql.statement(
    sql.IMPRESSIONS,
    """SELECT ad_id, count(*) FILTER (NOT held_out) AS n_train_rows,
              count(*) FILTER (held_out) AS n_validation_rows,
              count(*) FILTER (held_out AND click) AS n_validation_clicks
       FROM impressions
       WHERE ad_id NOT IN (SELECT ad_id FROM impressions WHERE click AND NOT held_out)
       GROUP BY ad_id""",
)
