"""DuckDB reference queries for the jobs in ``exclusions``."""

from rehearsal.plans.common_sql import (
    COMMANDS,
    IS_PREPARED_INSERT,
    LEADING_TRIVIA_PATTERN,
    EXCLUSION_MATCH_CTES,
    is_transaction_control,
    mentions_transaction,
    select_replayable,
)

EXCLUSION_LIST_RELOAD = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT query_pattern, count(*) AS copies,
       query_pattern IN (SELECT query_pattern FROM patterns) AS usable
FROM exclusion_patterns WHERE query_pattern IS NOT NULL GROUP BY query_pattern
"""

EXCLUDE_BY_PATTERN = f"""
WITH {EXCLUSION_MATCH_CTES} SELECT sql, records, sql IN (SELECT sql FROM matches) AS excluded FROM texts
"""

FILTER_FUNNEL = f"""
WITH {EXCLUSION_MATCH_CTES},
judged AS (
    SELECT database_name, debug_query_string AS sql,
           CASE WHEN event_message IS NULL OR sql IS NULL THEN 'no_text'
                WHEN starts_with(event_message, 'duration:') THEN 'duration'
                WHEN {IS_PREPARED_INSERT} THEN 'prepared_insert'
                WHEN {mentions_transaction("sql")} THEN 'transaction_word'
                WHEN debug_query_string IN (SELECT sql FROM matches) THEN 'excluded'
                ELSE 'kept' END AS verdict
    FROM server_log)
SELECT database_name, verdict, count(*) AS records, count(DISTINCT sql) AS statements,
       count(*) / sum(count(*)) OVER (PARTITION BY database_name) AS share
FROM judged GROUP BY database_name, verdict
"""

EXCLUSION_PATTERN_HITS = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT query_pattern, coalesce(sum(records), 0)::BIGINT AS records, count(sql) AS statements,
       count(*) FILTER (sole) AS sole_statements, min(sql) AS example
FROM translated
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY sql) = 1 AS sole FROM matches)
    USING (query_pattern)
GROUP BY query_pattern
"""

EXCLUSION_NEAR_MISSES = f"""
WITH {EXCLUSION_MATCH_CTES},
escaped AS MATERIALIZED (
    SELECT *, regexp_replace(sql, '{LEADING_TRIVIA_PATTERN}', '') AS remainder
    FROM texts WHERE sql NOT IN (SELECT sql FROM matches) AND remainder NOT IN ('', sql))
SELECT sql, min(query_pattern) AS query_pattern, records
FROM escaped JOIN patterns ON regexp_full_match(lower(remainder), regex)
GROUP BY ALL
"""

EXCLUSION_PATTERN_PROPOSALS = rf"""
WITH {EXCLUSION_MATCH_CTES},
kept AS (
    SELECT * FROM {select_replayable()}
    WHERE database_name = 'retail' AND sql NOT IN (SELECT sql FROM matches))
SELECT regexp_replace(regexp_replace(lower(sql), '[\\%_|*+?{{}}()\[\]]', '\\\0', 'g'),
                      '[0-9]+', '(\\d)*', 'g') AS query_pattern,
       count(*) AS records, count(DISTINCT sql) AS statements, count(DISTINCT user_name) AS users
FROM kept GROUP BY ALL
HAVING statements >= 2 AND records * 1000 >= (SELECT count(*) FROM kept)
"""

KEYWORD_FILTER_LOSSES = f"""
SELECT database_name, sql, if({mentions_transaction("sql")}, 'lost', 'leaked') AS kind,
       count(*) AS commands
FROM {COMMANDS} WHERE {mentions_transaction("sql")} <> {is_transaction_control("sql")}
GROUP BY ALL
"""
