"""DuckDB reference queries for the rating matrix jobs."""

from slaterank.plans import inputs_sql as sql

USER_DICTIONARY = sql.statement(sql.DICTIONARY, "SELECT * FROM dictionary")

ENCODED_RATINGS = sql.statement(
    sql.IMPRESSIONS,
    sql.RATINGS,
    sql.DICTIONARY,
    """SELECT display_id, uuid, user_idx, ad_id, 1::DOUBLE AS rating
       FROM ratings JOIN dictionary USING (uuid)""",
)

RATING_MATRIX_COUNTS = sql.statement(
    sql.IMPRESSIONS,
    sql.RATINGS,
    "users AS (SELECT uuid FROM display_events SEMI JOIN impressions USING (display_id))",
    """SELECT ad_id, count(uuid) AS n_ratings, count(DISTINCT uuid) AS n_clickers,
              (SELECT count(DISTINCT uuid) FROM users) - n_clickers AS n_unobserved,
              if(n_ratings = 0, 0, (SELECT count(DISTINCT uuid) FROM ratings) - n_clickers)
                  AS n_predictable
       FROM (SELECT DISTINCT ad_id FROM impressions) LEFT JOIN ratings USING (ad_id)
       GROUP BY ad_id""",
)
