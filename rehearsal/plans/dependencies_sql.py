"""DuckDB reference queries for the jobs in ``dependencies``."""

from rehearsal.plans.common_sql import (
    COMMAND_KEYS,
    FAILURES,
    SESSION_KEYS,
    TOKENIZED_COMMANDS,
    is_word,
    with_tokens,
)

# ``accesses`` has one row per successful command, table and access type (read or write).
_TABLE_ACCESS_CTES = f"""
succeeded AS (
    SELECT *, row_number() OVER (ORDER BY {COMMAND_KEYS}) AS command_key
    FROM {TOKENIZED_COMMANDS} WHERE NOT failed AND tokens[1] <> 'revoke'),
words AS (
    SELECT command_key, unnest(list_transform(tokens, lambda token, i: {{
               'word': token,
               'before': if(i > 1, tokens[i - 1], ''),
               'after_delete': i > 2 AND tokens[i - 2] = 'delete',
               'defines': tokens[i + 1:i + 2] = ['as', '(']}}), recursive := true)
    FROM succeeded),
accesses AS (
    SELECT DISTINCT command_key, database_name, user_name, {SESSION_KEYS}, tokens[1:2] AS opening,
           word AS table_name,
           before IN ('into', 'update', 'table') OR (before = 'from' AND after_delete) AS writes
    FROM words
    ANTI JOIN (SELECT * FROM words WHERE before IN ('with', ',') AND defines)
        USING (command_key, word)
    JOIN succeeded USING (command_key)
    WHERE before IN ('into', 'update', 'table', 'from', 'join')
      AND {is_word("word")} AND word <> 'if')"""

_EXISTS_IN_TARGET = """EXISTS (
    SELECT 1 FROM target_catalog c
    WHERE c.database_name = t.database_name AND lower(c.table_name) = t.table_name)"""

TABLE_USAGE = f"""
WITH {_TABLE_ACCESS_CTES}
SELECT *, {_EXISTS_IN_TARGET} AS in_target
FROM (SELECT database_name, table_name, count(*) FILTER (NOT writes) AS readers,
             count(*) FILTER (writes) AS writers, count(DISTINCT user_name) AS users
      FROM accesses GROUP BY ALL) t
"""

_FUNCTION_CALLS = f"""list_distinct(list_filter(tokens, lambda word, i:
    {is_word("word")} AND tokens[i + 1] = '('
    AND (i = 1 OR tokens[i - 1] NOT IN ('into', 'table', 'with', 'as'))
    AND word NOT IN ('all', 'and', 'any', 'as', 'between', 'by', 'distinct', 'else', 'except',
                     'exists', 'from', 'having', 'in', 'intersect', 'join', 'not', 'on', 'or',
                     'over', 'select', 'then', 'union', 'using', 'values', 'when', 'where')))"""

FUNCTION_USAGE = rf"""
WITH calls AS (
    SELECT database_name, user_name, unnest({_FUNCTION_CALLS}) AS function_name
    FROM {TOKENIZED_COMMANDS} WHERE NOT failed),
evidence AS (
    SELECT database_name, unnest({_FUNCTION_CALLS}) AS function_name, sequence, 'works' AS verdict
    FROM {with_tokens("replay_results", "statement")} WHERE success = 'True'
    UNION ALL
    SELECT database_name,
           regexp_extract(split_part(output, chr(10), 1),
                          '^ERROR:  function ([^(]+)\(.*\) is not defined$', 1),
           sequence, 'missing'
    FROM replay_results WHERE success = 'False'),
latest AS (
    SELECT * FROM evidence
    QUALIFY sequence = max(sequence) OVER (PARTITION BY database_name, function_name))
SELECT c.database_name, c.function_name, count(*) AS commands, count(DISTINCT user_name) AS users,
       coalesce(verdict, 'untested') AS verdict, sequence AS evidence_sequence
FROM calls c LEFT JOIN latest e
  ON c.database_name IS NOT DISTINCT FROM e.database_name AND c.function_name = e.function_name
GROUP BY ALL
"""

SESSION_DEPENDENCY_GROUPS = f"""
WITH RECURSIVE {_TABLE_ACCESS_CTES},
touches AS (
    SELECT DISTINCT database_name, {SESSION_KEYS}, table_name,
           dense_rank() OVER (ORDER BY database_name, {SESSION_KEYS}) AS session_key
    FROM accesses
    SEMI JOIN (SELECT database_name, tokens[3] AS table_name FROM succeeded
               WHERE tokens[1:2] = ['create', 'table']) USING (database_name, table_name)),
links AS (
    SELECT DISTINCT a.database_name, a.table_name, b.table_name AS other
    FROM touches a JOIN touches b USING (session_key)),
reached AS (
    SELECT database_name, {SESSION_KEYS}, table_name FROM touches
    UNION
    SELECT database_name, {SESSION_KEYS}, other
    FROM reached JOIN links USING (database_name, table_name))
SELECT database_name, {SESSION_KEYS}, min(table_name) AS group_table,
       count(*) OVER (PARTITION BY database_name, min(table_name)) AS group_sessions
FROM reached GROUP BY database_name, {SESSION_KEYS}
"""

MISSING_TABLE_DOWNSTREAM = f"""
WITH RECURSIVE {_TABLE_ACCESS_CTES},
edges AS (
    SELECT DISTINCT r.database_name, r.table_name, w.table_name AS fed
    FROM accesses r JOIN accesses w USING (command_key)
    WHERE NOT r.writes AND w.writes AND r.database_name IS NOT NULL
      AND r.opening IN (['insert', 'into'], ['create', 'table'])),
reached(database_name, missing_table, table_name, hops)
    USING KEY (database_name, missing_table, table_name) AS (
    SELECT DISTINCT database_name, table_name, table_name, 0 FROM edges t
    ANTI JOIN (SELECT * FROM accesses WHERE writes AND opening = ['create', 'table'])
        USING (database_name, table_name)
    WHERE NOT {_EXISTS_IN_TARGET}
    UNION ALL
    SELECT DISTINCT r.database_name, r.missing_table, fed, r.hops + 1
    FROM reached r JOIN edges USING (database_name, table_name)
    ANTI JOIN recurring.reached seen
      ON (seen.database_name, seen.missing_table, seen.table_name)
       = (r.database_name, r.missing_table, fed))
SELECT database_name, missing_table, table_name AS affected_table, hops FROM reached WHERE hops > 0
"""

FAILURE_ROOT_CAUSES = f"""
WITH RECURSIVE failures AS (
    SELECT sequence, run_timestamp, database_name,
           nullif(regexp_extract(split_part(output, chr(10), 1),
                                 '^ERROR:  relation "([^"]+)" does not exist$', 1), '') AS misses,
           CASE WHEN tokens[1:2] = ['create', 'table'] THEN tokens[3]
                WHEN tokens[1:3] IN (['create', 'temp', 'table'], ['create', 'temporary', 'table'])
                THEN tokens[4] END AS creates
    FROM {with_tokens(FAILURES, "statement")}),
parents AS (
    SELECT f.sequence, max(p.sequence) AS parent_sequence
    FROM failures f LEFT JOIN failures p
      ON p.creates = f.misses AND p.sequence < f.sequence
     AND p.run_timestamp IS NOT DISTINCT FROM f.run_timestamp
     AND p.database_name IS NOT DISTINCT FROM f.database_name
    GROUP BY f.sequence),
chains AS (
    SELECT *, sequence AS root_sequence, 0 AS depth FROM parents WHERE parent_sequence IS NULL
    UNION ALL
    SELECT p.*, root_sequence, depth + 1
    FROM parents p JOIN chains c ON c.sequence = p.parent_sequence)
SELECT * FROM chains
"""
