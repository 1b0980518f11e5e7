"""Brute-force DuckDB reference queries for the jobs whose output can be expressed in SQL."""


def _shingles_sql(table: str, key: str, words_expr: str, width: int) -> str:
    """Build a query for each row's distinct shingles. Fewer than ``width`` words form one shingle."""
    return f"""
    SELECT DISTINCT {key}, shingle FROM (
        SELECT {key}, position, count(*) OVER (PARTITION BY {key}) AS words,
               string_agg(word, ' ') OVER (
                   PARTITION BY {key} ORDER BY position
                   ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
               ) AS shingle
        FROM (
            SELECT {key}, unnest(list) AS word, generate_subscripts(list, 1) AS position
            FROM (SELECT {key}, {words_expr} AS list FROM {table})
        )
    ) WHERE position <= greatest(words - {width - 1}, 1)"""


_ALPHANUMERIC_WORDS_SQL = (
    r"regexp_extract_all(lower(text), '[0-9a-z\x{c0}-\x{1fff}\x{2070}-\x{2fff}"
    r"\x{3004}-\x{10ffff}]+')"
)
_WHITESPACE_SPLIT_SQL = (
    "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',"
    r" 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"
)

BENCHMARK_LEAKS = f"""
WITH held AS ({_shingles_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL, 5)}),
     wanted AS ({_shingles_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS_SQL, 5)}),
     sizes AS (SELECT item_id, count(*) AS item_shingles FROM wanted GROUP BY ALL)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles,
       count(*) / item_shingles AS containment
FROM held JOIN wanted USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, item_shingles HAVING 100 * count(*) >= 80 * item_shingles
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
    held AS MATERIALIZED ({_shingles_sql("documents", "doc_id", _WHITESPACE_SPLIT_SQL, 4)}),
    sizes AS (SELECT doc_id, count(*) AS n FROM held GROUP BY ALL),
    pairs AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT p.doc_id, other
        FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n + b.n - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
    )
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY ALL) USING (doc_id)
"""
