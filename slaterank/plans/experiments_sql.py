"""DuckDB SQL reference queries for the experiments."""

from slaterank.plans import inputs_sql as sql

_MAP_BY_VARIANT_CTE = """means AS (
    SELECT variant, count(ap) AS n_displays, avg(ap) AS map_at_12
    FROM variants LEFT JOIN precisions USING (variant) GROUP BY variant)"""

_SCORERS = "['ctr', 'most_clicked', 'most_shown', 'constant', 'hindsight']"
MAP_OF_BASELINES = sql.statement(
    sql.IMPRESSIONS,
    sql.TRAIN_RATES,
    f"variants AS (SELECT unnest({_SCORERS}) AS variant)",
    f"""scored AS (
        SELECT variant, display_id, ad_id, click,
               coalesce(CASE variant WHEN 'ctr' THEN ctr WHEN 'most_clicked' THEN n_clicks
                            WHEN 'most_shown' THEN n_rows
                            WHEN 'hindsight'
                                THEN max(click::INT) OVER (PARTITION BY display_id, ad_id)
                        END, 0) AS score
        FROM (SELECT *, unnest({_SCORERS}) AS variant FROM impressions WHERE held_out)
        LEFT JOIN rates USING (ad_id))""",
    sql.PRECISIONS,
    _MAP_BY_VARIANT_CTE,
    "SELECT variant AS scorer, n_displays, map_at_12 FROM means",
)

_REG_VALUES = "[0, 1, 2, 5, 10, 20, 50, 100]"
MAP_BY_SMOOTHING = sql.statement(
    sql.IMPRESSIONS,
    sql.TRAIN_RATES,
    f"variants AS (SELECT unnest({_REG_VALUES}) AS variant)",
    f"""scored AS (
        SELECT variant, display_id, ad_id, click,
               coalesce(n_clicks / (n_rows + variant), 0) AS score
        FROM (SELECT *, unnest({_REG_VALUES}) AS variant FROM impressions WHERE held_out)
        LEFT JOIN rates USING (ad_id))""",
    sql.PRECISIONS,
    _MAP_BY_VARIANT_CTE,
    """SELECT variant AS reg, n_displays, map_at_12,
              variant = (SELECT variant FROM means
                         ORDER BY round(map_at_12, 9) DESC, variant LIMIT 1) AS is_best
       FROM means""",
)

MAP_BY_SAMPLE_SIZE = sql.statement(
    sql.IMPRESSIONS,
    """variants(variant, below) AS (
        VALUES (1, '028f5c28'), (10, '19999999'), (50, '80000000'), (100, 'g'))""",
    "sampled AS (FROM impressions JOIN variants ON md5('123:sample:' || display_id) < below)",
    """scored AS (
        SELECT *, count(*) FILTER (click AND NOT held_out) OVER ad
                      / (count(*) FILTER (NOT held_out) OVER ad + 10) AS score
        FROM sampled WINDOW ad AS (PARTITION BY variant, ad_id) QUALIFY held_out)""",
    sql.PRECISIONS,
    _MAP_BY_VARIANT_CTE,
    """SELECT variant AS sample_percent,
              (SELECT count(DISTINCT display_id) FROM sampled
               WHERE variant = m.variant AND NOT held_out) AS n_train,
              n_displays AS n_validation, map_at_12
       FROM means m""",
)

MAP_BY_FOLD = sql.statement(
    sql.IMPRESSIONS,
    """folded AS (
        SELECT *, (('0x' || left(md5('123:fold:' || display_id), 8))::BIGINT % 5)::INT AS variant
        FROM impressions)""",
    """rates AS (
        SELECT other AS variant, ad_id, count(*) FILTER (click) / (count(*) + 10) AS ctr
        FROM (SELECT *, unnest(range(5)) AS other FROM folded) f WHERE other <> f.variant
        GROUP BY other, ad_id)""",
    """scored AS (
        SELECT *, coalesce(ctr, 0) AS score FROM folded LEFT JOIN rates USING (variant, ad_id))""",
    sql.PRECISIONS,
    """SELECT variant AS fold, count(*) AS n_displays, avg(ap) AS map_at_12
       FROM precisions GROUP BY 1""",
)

MAP_WITH_DAILY_RETRAINING = sql.statement(
    sql.IMPRESSIONS,
    """dated AS (
        SELECT *, (min(shown_at) OVER (PARTITION BY display_id))::DATE AS variant
        FROM impressions QUALIFY variant IS NOT NULL)""",
    """rates AS (
        SELECT today.variant, ad_id, count(*) FILTER (click) / (count(*) + 10) AS ctr
        FROM (SELECT DISTINCT variant FROM dated) today JOIN dated ON dated.variant < today.variant
        GROUP BY today.variant, ad_id)""",
    """scored AS (
        SELECT *, coalesce(ctr, 0) AS score FROM dated LEFT JOIN rates USING (variant, ad_id))""",
    sql.PRECISIONS,
    """SELECT variant AS shown_day, count(*) AS n_displays, avg(ap) AS map_at_12,
              sum(n_cold) / sum(n_rows) AS cold_share
       FROM precisions GROUP BY 1""",
)

_HALF_LIVES = "[1, 3, 7, 30]"
MAP_BY_HALF_LIFE = sql.statement(
    sql.IMPRESSIONS,
    f"variants AS (SELECT unnest({_HALF_LIVES}) AS variant)",
    """dated AS (
        SELECT *, (min(shown_at) OVER (PARTITION BY display_id))::DATE AS day FROM impressions)""",
    f"""aged AS (
        SELECT *, (SELECT max(day) FROM dated) - day - 2 AS age, unnest({_HALF_LIVES}) AS variant
        FROM dated)""",
    """rates AS (
        SELECT variant, ad_id, sum(weight * click::INT) / (sum(weight) + 10) AS ctr
        FROM (SELECT *, pow(2, -age / variant) AS weight FROM aged WHERE age >= 0)
        GROUP BY variant, ad_id)""",
    """scored AS (
        SELECT *, round(coalesce(ctr, 0), 9) AS score
        FROM aged LEFT JOIN rates USING (variant, ad_id) WHERE age < 0)""",
    sql.PRECISIONS,
    _MAP_BY_VARIANT_CTE,
    "SELECT variant AS half_life_days, n_displays, map_at_12 FROM means",
)
