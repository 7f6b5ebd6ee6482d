"""DuckDB reference queries for the similarity jobs, using pairwise ad comparisons."""

from slaterank.plans import inputs_sql as sql

_CANDIDATE_CTES = ", ".join([sql.IMPRESSIONS, sql.RATES, sql.PROFILES, sql.CANDIDATES])

_EDGES_CTE = """links AS (
    SELECT a.ad_id, b.ad_id AS other
    FROM promoted_content a JOIN promoted_content b USING (document_id)
    UNION
    SELECT a.ad_id, b.ad_id FROM promoted_content a JOIN promoted_content b USING (campaign_id))"""

NEAREST_ADS = sql.statement(
    _CANDIDATE_CTES,
    """SELECT ad_id, rank_no, neighbour_id, n_matches, neighbour_ctr
       FROM candidates WHERE rank_no <= 10""",
)

NEAREST_ADS_WITHOUT_RATES = f"SELECT * EXCLUDE (neighbour_ctr) FROM ({NEAREST_ADS})"

OBSERVED_AND_IMPUTED_SCORES = sql.statement(
    _CANDIDATE_CTES,
    """SELECT ad_id, ctr AS score, 0 AS n_neighbours FROM rates WHERE n_clicks > 0
       UNION ALL
       SELECT ad_id, avg(neighbour_ctr), count(*)::INT
       FROM candidates WHERE rank_no <= 10 GROUP BY ad_id""",
)

_MATCH_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (n_matches = {m}) AS n_match_{m}" for m in range(1, 6)
)
MATCH_COUNTS = sql.statement(
    _CANDIDATE_CTES,
    f"""SELECT ad_id, {_MATCH_COUNT_COLUMNS}
        FROM profiles LEFT JOIN candidates USING (ad_id)
        WHERE ad_id NOT IN (SELECT ad_id FROM rates WHERE n_clicks > 0) GROUP BY ad_id""",
)

ERRORS_BY_NEIGHBOUR_COUNT = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    sql.PROFILES,
    "warm AS (FROM profiles JOIN rates USING (ad_id) WHERE n_clicks > 0)",
    "counts AS (SELECT unnest([1, 3, 5, 10, 20]) AS n_neighbours)",
    f"""pairs AS (
        SELECT a.ad_id, a.ctr AS own, b.ctr AS theirs,
               row_number() OVER (PARTITION BY a.ad_id ORDER BY {sql.MATCH_COUNT_EXPR} DESC, b.ad_id)
                   AS rank_no
        FROM warm a JOIN warm b ON a.ad_id <> b.ad_id AND {sql.MATCH_COUNT_EXPR} > 0)""",
    """errors AS (
        SELECT n_neighbours, avg(theirs) - own AS miss
        FROM pairs JOIN counts ON rank_no <= n_neighbours
        GROUP BY n_neighbours, ad_id, own)""",
    """SELECT n_neighbours, count(miss) AS n_ads, avg(abs(miss)) AS mae,
              sqrt(avg(miss * miss)) AS rmse
       FROM counts LEFT JOIN errors USING (n_neighbours) GROUP BY n_neighbours""",
)

CO_CLICK_NEIGHBOURS = sql.statement(
    sql.IMPRESSIONS,
    sql.RATINGS,
    """clickers AS (
        SELECT *, count(*) OVER (PARTITION BY ad_id) AS n
        FROM (SELECT DISTINCT uuid, ad_id FROM ratings))""",
    """pairs AS (
        SELECT a.ad_id, b.ad_id AS neighbour_id, count(*) AS n_shared,
               n_shared / sqrt(a.n * b.n) AS cosine
        FROM clickers a JOIN clickers b ON a.uuid = b.uuid AND a.ad_id <> b.ad_id
        GROUP BY a.ad_id, b.ad_id, a.n, b.n HAVING count(*) >= 2)""",
    """SELECT ad_id,
              row_number() OVER (PARTITION BY ad_id
                                 ORDER BY round(cosine, 9) DESC, neighbour_id)::INT AS rank_no,
              neighbour_id, n_shared, cosine
       FROM pairs QUALIFY rank_no <= 10""",
)

AD_FAMILIES = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    _EDGES_CTE,
    """reached(origin, ad_id) AS (
        SELECT ad_id, ad_id FROM promoted_content
        WHERE ad_id NOT IN (SELECT ad_id FROM links WHERE other < ad_id)
        UNION
        SELECT origin, other FROM reached JOIN links USING (ad_id))""",
    """SELECT ad_id, family_id, count(*) OVER family AS family_size,
              coalesce(sum(n_clicks) OVER family / (sum(n_rows) OVER family + 10), 0) AS family_ctr
       FROM (SELECT ad_id, min(origin) AS family_id FROM reached GROUP BY ad_id)
       LEFT JOIN rates USING (ad_id) WINDOW family AS (PARTITION BY family_id)""",
)

# Each recursive step holds the ads reached at that hop, plus the unreached ads with a null score.
PROPAGATED_SCORES = sql.statement(
    sql.IMPRESSIONS,
    sql.RATES,
    _EDGES_CTE,
    """steps(ad_id, hops, score) AS (
        SELECT ad_id, 0, ctr
        FROM (FROM rates WHERE n_clicks > 0) FULL JOIN promoted_content USING (ad_id)
        UNION ALL
        SELECT s.ad_id, s.hops + 1, avg(t.score)
        FROM steps s JOIN links USING (ad_id) JOIN steps t ON t.ad_id = other
        WHERE s.score IS NULL GROUP BY s.ad_id, s.hops
        QUALIFY count(avg(t.score)) OVER () > 0)""",
    "SELECT * FROM steps WHERE score IS NOT NULL",
)
