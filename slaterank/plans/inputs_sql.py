"""Common table expressions shared by the DuckDB reference queries for the jobs.

The queries use the jobs' default options, and favour the most direct formulation over speed, so
that they verify the Spark code independently. They are meant for test-sized data.
"""

from slaterank.functions.csv_text import is_integer_column
from slaterank.operators.profiles import ATTRIBUTES
from slaterank.sources import feeds


def statement(*parts: str) -> str:
    """Join common table expressions and the final SELECT into one statement."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def records(feed: feeds.Feed) -> str:
    """Build a subquery that parses the feed's well-formed records into string columns."""
    pattern = ",".join(['("[^"]*"|[^,"]*)'] * len(feed.columns))
    fields = ", ".join(
        f"""nullif(trim(regexp_extract(line, '^{pattern}$', {i}), '"'), '') AS {name}"""
        for i, name in enumerate(feed.columns, 1)
    )
    return f"""(
        SELECT line_no, {fields} FROM {feed.line_table}
        WHERE regexp_full_match(line, '{pattern}') AND line <> '{feed.header}')"""


def typed(feed: feeds.Feed) -> str:
    """Build a subquery that parses the feed's records and casts their integer columns."""
    integer_casts = ", ".join(
        f"""try_cast(nullif(regexp_extract({name}, '^ *([+-]?[0-9]+) *$', 1), '')
                     AS {'INT' if name == 'clicked' else 'BIGINT'}) AS {name}"""
        for name in filter(is_integer_column, feed.columns)
    )
    return f"(SELECT * REPLACE ({integer_casts}) FROM {records(feed)})"


def catalogue(feed: feeds.Feed) -> str:
    """Build a subquery that deduplicates typed records, keeping the first per non-null key."""
    key = feed.columns[0]
    return f"""(
        SELECT * EXCLUDE (line_no) FROM {typed(feed)} WHERE {key} IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY {key}))"""


def impressions(
    source: str = "ad_impressions", held_out_below: str = "33333333"
) -> str:
    return f"""impressions AS (
        SELECT *, coalesce(clicked = 1, false) AS click,
               md5('123:holdout:' || display_id) < '{held_out_below}' AS held_out
        FROM {source} WHERE display_id IS NOT NULL AND ad_id IS NOT NULL)"""


def rates(condition: str = "true") -> str:
    return f"""rates AS (
        SELECT ad_id, count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
               n_clicks / (n_rows + 10) AS ctr
        FROM impressions WHERE {condition} GROUP BY ad_id)"""


def profiles(ads: str = "promoted_content", documents: str = "documents_meta") -> str:
    return f"""profiles AS (
        SELECT ad_id, {", ".join(ATTRIBUTES)}
        FROM {ads} AS a LEFT JOIN {documents} AS d USING (document_id))"""


def ratings(condition: str = "true") -> str:
    return f"""ratings AS (
        SELECT display_id, uuid, ad_id FROM impressions JOIN display_events USING (display_id)
        WHERE click AND uuid IS NOT NULL AND {condition})"""


IMPRESSIONS = impressions()
RATES = rates()
TRAIN_RATES = rates("NOT held_out")
PROFILES = profiles()
RATINGS = ratings()
TRAIN_RATINGS = ratings("NOT held_out")

# The number of equal, non-null attributes of the profiles a and b.
MATCH_COUNT_EXPR = (
    "(" + " + ".join(f"if(a.{name} = b.{name}, 1, 0)" for name in ATTRIBUTES) + ")"
)

CONTEXT = """context AS (
    SELECT display_id, min(uuid) AS uuid, min(platform) AS platform, min(country) AS country
    FROM display_events GROUP BY display_id)"""

DICTIONARY = """dictionary AS (
    SELECT uuid, row_number() OVER (ORDER BY left(md5(uuid), 3), uuid) - 1 AS user_idx
    FROM (SELECT DISTINCT uuid FROM display_events WHERE uuid IS NOT NULL))"""

# Ranks each cold ad's matching warm ads by match count. Requires the rates and profiles CTEs.
CANDIDATES = f"""candidates AS (
    SELECT a.ad_id, b.ad_id AS neighbour_id, {MATCH_COUNT_EXPR} AS n_matches, ctr AS neighbour_ctr,
           row_number() OVER (PARTITION BY a.ad_id ORDER BY n_matches DESC, b.ad_id)::INT AS rank_no
    FROM profiles a JOIN profiles b ON {MATCH_COUNT_EXPR} > 0 JOIN rates ON rates.ad_id = b.ad_id
    WHERE n_clicks > 0 AND a.ad_id NOT IN (SELECT ad_id FROM rates WHERE n_clicks > 0))"""

# Ranks, hits and average precision. Requires scored (variant, display_id, ad_id, click, score).
PRECISIONS = """positions AS (
    SELECT *,
           row_number() OVER (PARTITION BY variant, display_id ORDER BY score DESC, ad_id) AS p,
           bool_or(click) OVER (PARTITION BY variant, display_id, ad_id) AS relevant
    FROM scored),
hits AS (
    SELECT variant, display_id, min(p) AS hit_at,
           row_number() OVER (PARTITION BY variant, display_id ORDER BY min(p)) AS j
    FROM positions WHERE relevant GROUP BY variant, display_id, ad_id),
precisions AS (
    SELECT variant, display_id, n_rows, n_clicks, n_clicked_ads, n_cold, first_hit,
           coalesce(gain / least(12, n_clicks), 0) AS ap
    FROM (SELECT variant, display_id, count(*) AS n_rows, count(*) FILTER (click) AS n_clicks,
                 count(DISTINCT ad_id) FILTER (click) AS n_clicked_ads,
                 count(*) FILTER (score = 0) AS n_cold
          FROM scored GROUP BY ALL)
    LEFT JOIN (SELECT variant, display_id, min(hit_at) AS first_hit,
                      sum(j / hit_at) FILTER (hit_at <= 12) AS gain
               FROM hits GROUP BY ALL) USING (variant, display_id))"""

# The held-out displays ranked by training click-through rate.
CTR_RANKING = f"""{IMPRESSIONS}, {TRAIN_RATES},
scored AS (
    SELECT 'ctr' AS variant, impressions.*, coalesce(ctr, 0) AS score
    FROM impressions LEFT JOIN rates USING (ad_id) WHERE held_out),
{PRECISIONS}"""

# The displays of the raw click file ranked by the typed log's click-through rates.
NEW_POSITIONS = f"""{IMPRESSIONS}, {RATES},
new_positions AS (
    SELECT display_id, ad_id, coalesce(ctr, 0) AS score,
           row_number() OVER (PARTITION BY display_id ORDER BY score DESC, ad_id)::INT AS rank_no
    FROM {typed(feeds.CLICKS)} LEFT JOIN rates USING (ad_id)
    WHERE display_id IS NOT NULL AND ad_id IS NOT NULL QUALIFY rank_no <= 12)"""
