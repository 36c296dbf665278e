"""Brute-force reference implementations of selected reports in DuckDB SQL."""

_WORDS_EXPR = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Finds the smallest id in each component. `links` (one, other) must contain both edge directions.
_CONNECTED_COMPONENTS_CTE = """
reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
),
components AS (SELECT one, min(other) AS smallest FROM reached GROUP BY one)
"""

WORD_PAIR_GROUPS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_EXPR.format(text=_LOWERCASE_EXPR)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i:i + 1] FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON one = doc_id
"""

COSINE_GROUPS_SQL = f"""
WITH RECURSIVE
vectors AS (
    SELECT vec_id, label, embedding::double[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
degrees AS (SELECT one AS vec_id, count(*) - 1 AS n FROM links GROUP BY one),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components ON one = vec_id
"""

REPEATED_BYTES_SQL = """
WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, octet_length(bytes) + 1)) AS place,
        unnest([bytes[i:i + 49] FOR i IN range(1, octet_length(bytes) + 1)]) AS content
    FROM texts
),
judged AS (
    SELECT *, octet_length(content) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content)
        AS is_repeat
    FROM windows
),
covered AS (
    SELECT doc_id, place, hex(content[1:1]) AS byte,
        bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS goes,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
            AS previous_goes
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
