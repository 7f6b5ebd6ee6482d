"""DuckDB reference queries for the expected final output of the streaming ranking jobs."""

from slaterank.plans import inputs_sql as sql

NEW_POSITIONS = sql.statement(
    sql.NEW_POSITIONS, "SELECT display_id, rank_no, ad_id, score FROM new_positions"
)

DAILY_MAP = sql.statement(
    sql.CTR_RANKING,
    "days AS (SELECT display_id, min(shown_at)::DATE AS shown_day FROM scored GROUP BY display_id)",
    """SELECT shown_day, count(*) AS n_displays, avg(ap) AS map_at_12
       FROM precisions JOIN days USING (display_id)
       WHERE shown_day IS NOT NULL GROUP BY shown_day""",
)
