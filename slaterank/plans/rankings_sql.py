"""DuckDB reference queries for the ranking jobs."""

from slaterank.plans import inputs_sql as sql

NESTED_DISPLAYS = sql.statement(
    sql.IMPRESSIONS,
    """SELECT display_id, count(*) AS n_items,
              list(struct_pack(ad_id, clicked) ORDER BY ad_id, clicked NULLS FIRST) AS items
       FROM impressions GROUP BY display_id""",
)

HELD_OUT_POSITIONS = sql.statement(
    sql.CTR_RANKING,
    "SELECT display_id, p::INT AS rank_no, ad_id, score, relevant FROM positions WHERE p <= 12",
)

NEW_RANKINGS = sql.statement(
    sql.NEW_POSITIONS,
    """SELECT display_id, string_agg(ad_id::VARCHAR, ' ' ORDER BY rank_no) AS ad_ids
       FROM new_positions GROUP BY display_id""",
)

AFFINITY_RANKING = sql.statement(
    sql.IMPRESSIONS,
    sql.TRAIN_RATES,
    sql.CONTEXT,
    sql.PROFILES,
    """history AS (
        SELECT DISTINCT uuid, profiles.*
        FROM impressions JOIN context USING (display_id) JOIN profiles USING (ad_id)
        WHERE click AND NOT held_out)""",
    f"""affinities AS (
        SELECT s.display_id, s.ad_id, sum({sql.MATCH_COUNT_EXPR})::BIGINT AS affinity
        FROM (SELECT DISTINCT display_id, ad_id FROM impressions WHERE held_out) s
        LEFT JOIN context c USING (display_id)
        LEFT JOIN profiles a ON a.ad_id = s.ad_id LEFT JOIN history b ON b.uuid = c.uuid
        GROUP BY s.display_id, s.ad_id)""",
    """SELECT display_id, ad_id, affinity, coalesce(r.ctr, 0) AS ctr,
              row_number() OVER (PARTITION BY display_id
                                 ORDER BY affinity DESC, coalesce(r.ctr, 0) DESC, ad_id)::INT
                  AS rank_no
       FROM affinities LEFT JOIN rates r USING (ad_id)""",
)
