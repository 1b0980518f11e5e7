"""DuckDB reference queries for the jobs in ``activity``."""

from rehearsal.plans.common_sql import (
    COMMAND_KEYS,
    COMMANDS,
    EVENT_TIMESTAMP,
    SESSION_KEYS,
    TOKENIZED_COMMANDS,
    is_word,
    with_tokens,
)

_DISTINCT_TEXTS = (
    "(SELECT DISTINCT debug_query_string AS sql FROM server_log WHERE sql IS NOT NULL)"
)
_NUMBERED_COMMANDS = f"""(
    SELECT *, dense_rank() OVER (ORDER BY {SESSION_KEYS}) AS session_key,
           row_number() OVER (PARTITION BY {SESSION_KEYS} ORDER BY command_no, gp_command_count) AS place
    FROM {TOKENIZED_COMMANDS} WHERE command_no IS NOT NULL)"""

COMMAND_HISTORY = f"SELECT * FROM {COMMANDS}"

STATEMENT_TEMPLATES = f"SELECT sql, template FROM {with_tokens(_DISTINCT_TEXTS)}"

STATEMENT_TYPE_MIX = f"""
WITH typed AS (
    SELECT *, [token FOR token IN tokens IF token <> '('][1] AS opening,
           CASE WHEN {is_word("opening")} THEN opening END AS statement_type
    FROM {TOKENIZED_COMMANDS})
SELECT database_name, statement_type, count(*) AS commands, count(DISTINCT sql) AS statements,
       count(*) FILTER (failed) AS failed, sum(duration_us)::BIGINT AS duration_us,
       count(*) / sum(count(*)) OVER (PARTITION BY database_name) AS share
FROM typed GROUP BY database_name, statement_type
"""

COSTLIEST_TEMPLATES = f"""
WITH costs AS (
    SELECT database_name, template, count(*) AS commands, sum(duration_us)::BIGINT AS total_us,
           list(duration_us ORDER BY duration_us) AS sorted
    FROM {TOKENIZED_COMMANDS} WHERE duration_us IS NOT NULL GROUP BY ALL)
SELECT database_name, template, commands, total_us,
       row_number() OVER (PARTITION BY database_name ORDER BY total_us DESC, template)::INTEGER
           AS position,
       sorted[(commands + 1) // 2] AS median_us, sorted[(95 * commands + 99) // 100] AS p95_us,
       sorted[-1] AS max_us,
       total_us / nullif(sum(total_us) OVER (PARTITION BY database_name), 0) AS share
FROM costs QUALIFY position <= 20
"""

LOG_COVERAGE_CURVE = f"""
WITH dated AS (
    SELECT *, started_at::DATE AS day,
           day > min(day) OVER (PARTITION BY database_name, template) AS known
    FROM {TOKENIZED_COMMANDS} WHERE started_at IS NOT NULL),
daily AS (
    SELECT database_name, day, count(*) AS commands, count(DISTINCT template) AS templates,
           count(DISTINCT template) FILTER (NOT known) AS new_templates,
           count(*) FILTER (known) / count(*) AS covered_share
    FROM dated GROUP BY ALL)
SELECT *, (sum(new_templates) OVER (PARTITION BY database_name ORDER BY day))::BIGINT
              AS known_templates
FROM daily
"""

SESSION_SUMMARY = f"""
SELECT {SESSION_KEYS}, min(user_name) AS user_name, min(database_name) AS database_name,
       count(*) AS commands, count(*) FILTER (failed) AS failed, min(started_at) AS first_at,
       max(started_at) AS last_at, coalesce(sum(duration_us), 0)::BIGINT AS busy_us,
       max(epoch_us(started_at) - epoch_us(previous)) AS longest_pause_us
FROM (SELECT *, lag(started_at) OVER (PARTITION BY {SESSION_KEYS} ORDER BY started_at) AS previous
      FROM {COMMANDS})
GROUP BY ALL
"""

SESSION_CONCURRENCY = f"""
WITH spans AS (
    SELECT database_name, min(instant) AS opens, max(instant) AS closes
    FROM (SELECT *, {EVENT_TIMESTAMP} AS instant FROM server_log)
    WHERE instant IS NOT NULL AND database_name IS NOT NULL AND gp_session_id IS NOT NULL
    GROUP BY database_name, {SESSION_KEYS}),
openings AS (SELECT database_name, opens AS instant, count(*) AS n FROM spans GROUP BY ALL),
levels AS (
    SELECT database_name, instant, n, count(*) AS open_now
    FROM openings JOIN spans USING (database_name) WHERE instant BETWEEN opens AND closes
    GROUP BY ALL)
SELECT database_name, date_trunc('hour', instant) AS hour, sum(n)::BIGINT AS opened,
       max(open_now) AS peak_open, first(instant ORDER BY open_now DESC, instant) AS peak_at
FROM levels GROUP BY ALL
"""

TEMP_TABLE_DEPENDENCIES = f"""
WITH numbered AS {_NUMBERED_COMMANDS},
creations AS (
    SELECT {COMMAND_KEYS}, session_key, command_no AS created_no, tokens[4] AS table_name
    FROM numbered
    WHERE tokens[1] = 'create' AND tokens[2] IN ('temp', 'temporary') AND tokens[3] = 'table'
      AND {is_word("tokens[4]")}),
scopes AS (
    SELECT *, (SELECT min(n.created_no) FROM creations n
               WHERE n.session_key = c.session_key AND n.table_name = c.table_name
                 AND n.created_no > c.created_no) AS next_no
    FROM creations c),
mentions AS (
    SELECT session_key, command_no, tokens[1:2] = ['drop', 'table'] AS drops,
           unnest(list_distinct(tokens)) AS token
    FROM numbered)
SELECT {COMMAND_KEYS}, table_name, count(command_no) AS uses, max(command_no) AS last_use,
       coalesce(bool_or(drops), false) AS dropped
FROM scopes s LEFT JOIN mentions m
  ON m.session_key = s.session_key AND token = table_name AND command_no > created_no
 AND (next_no IS NULL OR command_no < next_no)
GROUP BY ALL
"""

TRANSACTION_BLOCKS = f"""
WITH numbered AS {_NUMBERED_COMMANDS},
control AS (
    SELECT *, tokens[1] IN ('begin', 'start') AS opens FROM numbered
    WHERE tokens[1] IN ('begin', 'commit', 'end', 'abort') OR tokens[1:2] = ['start', 'transaction']
       OR (tokens[1] = 'rollback' AND NOT list_contains(tokens, 'to'))),
effective AS (
    SELECT * FROM control
    QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY session_key ORDER BY place)),
blocks AS (
    SELECT {COMMAND_KEYS}, session_key, place AS opener_place, lead(place) OVER next AS closer_place,
           lead(command_no) OVER next AS closer_no, lead(tokens[1]) OVER next AS closer
    FROM effective WINDOW next AS (PARTITION BY session_key ORDER BY place) QUALIFY opens)
SELECT {COMMAND_KEYS}, closer_no, count(place) AS commands,
       CASE WHEN closer IS NULL THEN 'open'
            WHEN closer IN ('rollback', 'abort') OR bool_or(failed) THEN 'rolled_back'
            ELSE 'committed' END AS outcome
FROM blocks b LEFT JOIN (SELECT session_key, place, failed FROM numbered) n
  ON n.session_key = b.session_key AND place > opener_place
 AND (closer_place IS NULL OR place < closer_place)
GROUP BY {COMMAND_KEYS}, closer_no, closer
"""
