"""Simple DuckDB SQL reference implementations that define the expected query results."""

EXACT_NEIGHBOURS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS level
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.level * c.level)::BIGINT AS score
    FROM components q JOIN components c ON q.axis = c.axis AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TRIMMED_LINE_EXPR = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, {_ASCII_LOWER_TEMPLATE.format(_TRIMMED_LINE_EXPR)} AS key FROM lines
), marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
        AS kept_sha256
FROM marked
GROUP BY doc_id
"""
