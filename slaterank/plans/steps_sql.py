"""DuckDB reference queries for the individual pipeline stages."""

from slaterank.plans import inputs_sql as sql
from slaterank.sources import feeds

CLICK_RECORDS = f"SELECT * EXCLUDE (line_no) FROM {sql.records(feeds.CLICKS)}"
TYPED_ADS = f"SELECT * EXCLUDE (line_no) FROM {sql.typed(feeds.ADS)}"
TYPED_DOCUMENTS = f"SELECT * EXCLUDE (line_no) FROM {sql.typed(feeds.DOCUMENTS)}"

FIRST_VIEWS = "SELECT * FROM page_views ORDER BY ALL NULLS LAST LIMIT 10"
VIEW_COUNT = "SELECT count(*) AS n_rows FROM page_views"
VIEWER_COUNT = (
    "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT uuid FROM page_views)"
)
DISPLAY_IDS = "SELECT DISTINCT display_id FROM ad_impressions"

VALIDATION_DISPLAYS = sql.statement(
    sql.IMPRESSIONS, "SELECT DISTINCT display_id FROM impressions WHERE held_out"
)
TRAINING_DISPLAYS = sql.statement(
    sql.IMPRESSIONS,
    "SELECT display_id FROM impressions EXCEPT SELECT display_id FROM impressions WHERE held_out",
)
TRAINING_EVENTS = f"SELECT display_id, uuid FROM display_events WHERE display_id IN ({TRAINING_DISPLAYS})"
IMPRESSIONS_WITHOUT_USER = sql.statement(
    sql.IMPRESSIONS,
    sql.CONTEXT,
    """SELECT display_id, ad_id, clicked FROM impressions LEFT JOIN context USING (display_id)
       WHERE uuid IS NULL""",
)

CLICKS = sql.statement(
    sql.IMPRESSIONS, "SELECT display_id, ad_id, clicked FROM impressions WHERE click"
)

_TRAIN_RATE_CTES = f"{sql.IMPRESSIONS}, {sql.TRAIN_RATES}"
VIEWS_PER_AD = sql.statement(_TRAIN_RATE_CTES, "SELECT ad_id, n_rows FROM rates")
CLICKS_PER_AD = sql.statement(
    _TRAIN_RATE_CTES, "SELECT ad_id, n_clicks FROM rates WHERE n_clicks > 0"
)
WARM_AD_COUNTS = sql.statement(
    _TRAIN_RATE_CTES, "SELECT ad_id, n_rows, n_clicks FROM rates WHERE n_clicks > 0"
)
CTR_SCORES = sql.statement(
    _TRAIN_RATE_CTES, "SELECT ad_id, ctr AS score FROM rates WHERE n_clicks > 0"
)

AD_PROFILES = sql.statement(sql.PROFILES, "SELECT * FROM profiles")
CLOSEST_CATALOGUE_ADS = sql.statement(
    sql.PROFILES,
    f"""pairs AS (
        SELECT a.ad_id, b.ad_id AS neighbour_id, {sql.MATCH_COUNT_EXPR} AS n_matches
        FROM profiles a, profiles b WHERE a.ad_id <> b.ad_id AND n_matches > 0)""",
    """SELECT ad_id,
              row_number() OVER (PARTITION BY ad_id ORDER BY n_matches DESC, neighbour_id)::INT
                  AS rank_no,
              neighbour_id, n_matches
       FROM pairs QUALIFY rank_no <= 10""",
)
IMPUTED_SCORES = sql.statement(
    _TRAIN_RATE_CTES,
    sql.PROFILES,
    sql.CANDIDATES,
    """SELECT ad_id, avg(neighbour_ctr) AS score, count(*)::INT AS n_neighbours
       FROM candidates WHERE rank_no <= 10 GROUP BY ad_id""",
)

ENCODED_EVENTS = sql.statement(
    sql.DICTIONARY,
    "SELECT display_id, user_idx FROM display_events JOIN dictionary USING (uuid)",
)
TRAINING_RATING_COUNTS = sql.statement(
    sql.IMPRESSIONS,
    sql.TRAIN_RATINGS,
    "SELECT uuid, ad_id, count(*) AS n_ratings FROM ratings GROUP BY uuid, ad_id",
)
# Build the dense user-ad matrix, then run-length encode it.
RATING_MATRIX_RUNS = sql.statement(
    sql.IMPRESSIONS,
    f"""users AS (
        SELECT uuid, row_number() OVER (ORDER BY left(md5(uuid), 3), uuid) - 1 AS user_idx
        FROM (SELECT DISTINCT uuid FROM ({TRAINING_EVENTS}) WHERE uuid IS NOT NULL))""",
    f"""cells AS (
        SELECT ad_id, user_idx, coalesce(n_ratings, 0) AS n,
               count(n_ratings) OVER (PARTITION BY ad_id ORDER BY user_idx) AS raters_so_far
        FROM (FROM users, (SELECT DISTINCT ad_id FROM impressions WHERE NOT held_out))
        LEFT JOIN ({TRAINING_RATING_COUNTS}) USING (uuid, ad_id))""",
    """SELECT ad_id, min(user_idx) AS first_user_idx, max(user_idx) AS last_user_idx, n AS n_ratings
       FROM cells GROUP BY ad_id, raters_so_far, n""",
)
UNRATED_RUNS = (
    f"SELECT * EXCLUDE (n_ratings) FROM ({RATING_MATRIX_RUNS}) WHERE n_ratings = 0"
)
SHOWN_BUT_UNRATED = sql.statement(
    sql.IMPRESSIONS,
    """SELECT uuid, ad_id FROM impressions JOIN display_events USING (display_id)
       WHERE NOT held_out AND uuid IS NOT NULL GROUP BY uuid, ad_id HAVING NOT bool_or(click)""",
)

SCORED_IMPRESSIONS = sql.statement(
    sql.CTR_RANKING, "SELECT display_id, ad_id, clicked, score FROM scored"
)
RANKED_LISTS = sql.statement(
    sql.CTR_RANKING,
    "SELECT display_id, list(ad_id ORDER BY p) AS ad_ids FROM positions WHERE p <= 12 GROUP BY 1",
)
AVERAGE_PRECISION = sql.statement(
    sql.CTR_RANKING, "SELECT display_id, ap FROM precisions"
)
MEAN_AVERAGE_PRECISION = sql.statement(
    sql.CTR_RANKING,
    "SELECT count(*) AS n_displays, avg(ap) AS map_at_12 FROM precisions",
)
