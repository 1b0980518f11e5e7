"""DuckDB SQL for the final output of the jobs in ``streams`` after all input is processed."""

from rehearsal.plans.common_sql import (
    COMMAND_KEYS,
    COMMANDS,
    DISTINCT_ROWS,
    EVENT_TIMESTAMP,
    FAILURES,
    IS_ERROR,
    EXCLUSION_MATCH_CTES,
)

_TIMED = f"(SELECT *, {EVENT_TIMESTAMP} AS instant FROM server_log WHERE instant IS NOT NULL)"

STREAM_DISTINCT_WORKLOAD = (
    f"WITH {EXCLUSION_MATCH_CTES} SELECT * EXCLUDE (query_length) FROM {DISTINCT_ROWS}"
)

STREAM_COMMAND_ASSEMBLY = (
    f"SELECT {COMMAND_KEYS}, sql, started_at, duration_us, failed FROM {COMMANDS}"
)

STREAM_ERROR_SUMMARY = f"""
SELECT run_timestamp, signature, count(*) AS failures, min(timestamp_start) AS first_at,
       max(timestamp_start) AS last_at, min(sequence) AS first_sequence
FROM {FAILURES} GROUP BY ALL
"""

STREAM_LOG_VOLUME = f"""
SELECT database_name, date_trunc('hour', instant) AS hour, count(*) AS records,
       sum(strlen(concat(event_message, event_detail, debug_query_string)))::BIGINT AS text_bytes,
       count(*) FILTER ({IS_ERROR}) AS errors
FROM {_TIMED} GROUP BY ALL
"""

STREAM_ACTIVITY_BURSTS = f"""
WITH instants AS (
    SELECT database_name, user_name, instant, count(*) AS n FROM {_TIMED}
    WHERE database_name IS NOT NULL AND user_name IS NOT NULL AND debug_query_string IS NOT NULL
    GROUP BY ALL),
marked AS (
    SELECT *, instant - INTERVAL 30 MINUTES
                  > lag(instant) OVER (PARTITION BY database_name, user_name ORDER BY instant)
                  AS starts
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY database_name, user_name ORDER BY instant)
                  AS burst
    FROM marked)
SELECT database_name, user_name, min(instant) AS first_at, max(instant) AS last_at,
       sum(n)::BIGINT AS records
FROM numbered GROUP BY database_name, user_name, burst
"""
