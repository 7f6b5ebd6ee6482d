"""DuckDB reference query for the choice model, with its ten iterations unrolled."""

from slaterank.plans import inputs_sql as sql

CHOICE_STRENGTHS = sql.statement(
    sql.IMPRESSIONS,
    """entries AS (
        SELECT display_id, ad_id, bool_or(click) AS won FROM impressions GROUP BY display_id, ad_id
        WINDOW display AS (PARTITION BY display_id)
        QUALIFY count(*) OVER display >= 2 AND sum(won::INT) OVER display = 1)""",
    "step_0 AS (SELECT DISTINCT ad_id, 1::DOUBLE AS strength FROM entries)",
    *[f"""step_{step + 1} AS (
            SELECT ad_id, count(*) AS n_contests, count(*) FILTER (won) AS n_wins,
                   (n_wins + 1) / (1 + sum(1 / field)) AS strength
            FROM (SELECT ad_id, won, sum(strength) OVER (PARTITION BY display_id) AS field
                  FROM entries JOIN step_{step} USING (ad_id))
            GROUP BY ad_id)""" for step in range(10)],
    "SELECT * FROM step_10",
)
