"""Brute-force DuckDB reference queries that the tests use to validate the corpus jobs."""


def _connected_components_sql(id_table: str) -> str:
    """Build CTEs that label each id with its component's minimum id over ``links (one, other)``."""
    return f"""
    reached (id, other) AS (
        SELECT id, id FROM {id_table}
        UNION SELECT id, links.other FROM reached JOIN links ON links.one = reached.other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS x FROM embeddings),
usable AS (
    SELECT * FROM vectors
    WHERE list_bool_and([coalesce(isfinite(c), false) FOR c IN x])
      AND list_bool_or([c <> 0 FOR c IN x])
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND len(a.x) = len(b.x) AND a.id <> b.id
    WHERE list_cosine_similarity(a.x, b.x) >= 0.93
),
{_connected_components_sql("vectors")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id,
       id = component_id AS kept
FROM components"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT id, unnest(w[:-2]) || ' ' || unnest(w[2:]) AS shingle FROM words)
    UNION ALL SELECT id, w[1] FROM words WHERE len(w) = 1
),
sizes AS (SELECT id, count(shingle) AS n FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id AS one, b.id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes AS a ON a.id = one JOIN sizes AS b ON b.id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
{_connected_components_sql("sizes")}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM components JOIN sizes USING (id)"""

# The licence report columns that depend only on licence name matches.
LICENCE_NAME_POSITIONS = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM documents
),
phrases (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(w)) IF w[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM words JOIN phrases ON list_has_all(w, phrase)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY doc_id"""
