"""DuckDB reference queries for the jobs in ``logs``."""

from rehearsal.plans.common_sql import (
    EVENT_TIMESTAMP,
    FILE_DAY,
    IS_ERROR,
    SESSION_KEYS,
    try_cast_int,
    signature,
)
from rehearsal.schemas import LOG_FIELDS

_FIELDS = f"[{', '.join(LOG_FIELDS)}]"


def parse_boolean(column: str) -> str:
    """Return SQL that parses a string setting as a boolean, or null if invalid."""
    return f"""
        CASE WHEN lower({_trim_whitespace(column)}) IN ('1', 'yes', 'true', 'on') THEN true
             WHEN lower({_trim_whitespace(column)}) IN ('0', 'no', 'false', 'off') THEN false END"""


def _trim_whitespace(column: str) -> str:
    return rf"regexp_replace({column}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"


LOG_DAILY_ARCHIVE = f"""
SELECT day, count(*) // 30 AS records, count(*) - count(field) AS null_fields,
       count(*) FILTER (field = '') AS empty_fields,
       coalesce(sum(length(field)), 0)::BIGINT AS characters
FROM (SELECT coalesce({FILE_DAY}, 'unknown') AS day, unnest({_FIELDS}) AS field FROM server_log)
GROUP BY day
"""

LOG_PROVENANCE = """
SELECT log_file, count(*) FILTER (logged) AS records, count(*) FILTER (NOT logged) AS configs,
       CASE WHEN records = 0 THEN 'missing' WHEN configs = 0 THEN 'unexpected' ELSE 'ok' END
           AS status
FROM (SELECT log_file, true AS logged FROM server_log
      UNION ALL SELECT log_file_name, false FROM run_configs WHERE log_file_name IS NOT NULL)
GROUP BY log_file
"""

LOG_QUALITY_AUDIT = f"""
SELECT log_file, count(*) AS records, count(*) - count(DISTINCT {_FIELDS}) AS repeated,
       count(*) FILTER (instant IS NULL) AS bad_times,
       count(instant) FILTER (event_time[:10] < {FILE_DAY}) AS late,
       count(sql) FILTER ({try_cast_int("gp_session_id[4:]")} IS NULL) AS bad_session_ids,
       count(sql) FILTER ({try_cast_int("gp_command_count[4:]")} IS NULL) AS bad_command_ids,
       count(sql) FILTER (database_name IS NULL) AS no_database
FROM (SELECT *, debug_query_string AS sql, {EVENT_TIMESTAMP} AS instant FROM server_log)
GROUP BY log_file
"""

COMMAND_GAPS = f"""
WITH numbers AS (
    SELECT DISTINCT {SESSION_KEYS}, {try_cast_int("gp_command_count[4:]")} AS n FROM server_log WHERE n >= 1)
SELECT {SESSION_KEYS}, lag(n, 1, 0) OVER (PARTITION BY {SESSION_KEYS} ORDER BY n) + 1 AS first_missing,
       n - 1 AS last_missing, (n - first_missing)::BIGINT AS missing
FROM numbers QUALIFY missing > 0
"""

SOURCE_ERROR_SUMMARY = f"""
SELECT database_name, sql_state_code, {signature("event_message")} AS signature,
       count(*) AS records, count(DISTINCT [{SESSION_KEYS}]) AS sessions,
       min(debug_query_string) AS example
FROM server_log WHERE {IS_ERROR} GROUP BY ALL
"""

RUN_CONFIG_VALIDATION = rf"""
SELECT config_name,
       if({_trim_whitespace("replay_type_execution")} = 'session', 'session', 'distinct') AS mode,
       {parse_boolean("optimizer")} AS optimizer_on,
       {parse_boolean("standard_conforming_strings")} AS standard_strings_on,
       {parse_boolean("replay_run_explain")} AS explain_on,
       nullif(try_cast(regexp_extract({_trim_whitespace("replay_num_threads")}, '^\d{{1,9}}$')
                       AS INTEGER), 0) AS lanes,
       try_cast(regexp_extract(timeout, '^\d{{1,9}}') AS BIGINT)
           * CASE regexp_replace(timeout, '^\d{{1,9}}', '')
                 WHEN '' THEN 1 WHEN 'ms' THEN 1 WHEN 's' THEN 1000
                 WHEN 'min' THEN 60000 WHEN 'h' THEN 3600000 END AS timeout_ms,
       [name FOR name IN [
           if(coalesce({_trim_whitespace("log_file_name")}, '') = '', 'log_file_name', NULL),
           if(optimizer_on IS NULL, 'optimizer', NULL),
           if(coalesce({_trim_whitespace("replay_database")}, '') = '', 'replay_database', NULL),
           if(lanes IS NULL, 'replay_num_threads', NULL),
           if(explain_on IS NULL, 'replay_run_explain', NULL),
           if(standard_strings_on IS NULL, 'standard_conforming_strings', NULL),
           if(timeout_ms IS NULL, 'statement_timeout', NULL)] IF name IS NOT NULL] AS faults
FROM (SELECT *, {_trim_whitespace("statement_timeout")} AS timeout FROM run_configs)
"""
