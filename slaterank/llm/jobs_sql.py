"""DuckDB reference queries for the corpus jobs that can be expressed in SQL.

The queries favor clarity over performance and are intended for test-sized data.
"""

_WORDS_EXPR = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DEDUP_SQL = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_EXPR)} AS words FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
        FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
        WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY i = 1 OR i + 4 <= n),
    sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Remove a line if it duplicates an earlier long line, or if it and an adjacent line duplicate an
# earlier pair of lines.
LINE_DEDUP_SQL = r"""
    WITH
    lines AS (
        SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)),
    filled AS (
        SELECT *, lead(line) OVER in_order AS next_line, lead(line_no) OVER in_order AS next_no
        FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)),
    copies AS (
        (SELECT doc_id, line_no, line_no AS last_no FROM filled WHERE length(line) >= 50
         QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1)
        UNION
        (SELECT doc_id, line_no, next_no FROM filled WHERE next_no IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, line_no) > 1)),
    removed AS (
        SELECT DISTINCT doc_id, unnest(generate_series(line_no, last_no)) AS line_no, true AS gone
        FROM copies),
    rest AS (
        SELECT doc_id, count(gone) AS n_gone,
               coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '')
                   AS kept
        FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id)
    SELECT doc_id, kept AS text, lang, source, coalesce(length(kept), 0) AS n_chars,
           coalesce(n_gone, 0)::INT AS n_removed_lines
    FROM documents LEFT JOIN rest USING (doc_id)
"""
