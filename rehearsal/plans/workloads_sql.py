"""DuckDB SQL equivalents of the jobs in ``workloads``."""

from rehearsal.plans.common_sql import (
    COMMAND_KEYS,
    DISTINCT_ROWS,
    EXCLUSION_MATCH_CTES,
    PARAMETER_DETAIL,
    RETAIL_DISTINCT_ROWS,
    select_replayable,
    session_rows,
    with_simple_rewrite,
    with_tokens,
)
from rehearsal.plans.statements_sql import bound

SIMPLE_ORDER = "session_no::VARCHAR, command_no, session_start_time, process_id"
STRICT_ORDER = "session_start_time, session_no, process_id, command_no"


def select_ordered_session_rows(strict: bool) -> str:
    """Build a subquery for every database's session workload, with positions and lane sizes."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY database_name, lane) AS lane_size,
               row_number() OVER (
                   PARTITION BY database_name, lane
                   ORDER BY {STRICT_ORDER if strict else SIMPLE_ORDER}, sql, user_name, event_detail
               ) AS position
        FROM {session_rows(strict)})"""


DEALT_DISTINCT_ROWS = f"""(
    SELECT *, row_number() OVER (PARTITION BY database_name, lane ORDER BY turn) AS position,
           count(*) OVER (PARTITION BY database_name, lane) AS lane_size
    FROM (SELECT *, row_number() OVER (
                        PARTITION BY database_name ORDER BY md5(sql), user_name, sql) AS turn,
                 (turn % 20)::INTEGER AS lane
          FROM {DISTINCT_ROWS}))"""

BOUND_STATEMENTS = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT user_name, database_name, sql, statement FROM {bound(RETAIL_DISTINCT_ROWS)}
"""

REPLAYABLE_RECORDS = f"""
SELECT event_time, user_name, database_name, {COMMAND_KEYS}, event_message, event_detail,
       debug_query_string
FROM {select_replayable()} WHERE database_name = 'retail'
"""

WORKLOAD_SESSION = f"""
WITH {EXCLUSION_MATCH_CTES} SELECT * FROM {select_ordered_session_rows(False)} WHERE database_name = 'retail'
"""

WORKLOAD_SESSION_STRICT = f"""
WITH {EXCLUSION_MATCH_CTES} SELECT * FROM {select_ordered_session_rows(True)} WHERE database_name = 'retail'
"""

WORKLOAD_DISTINCT = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT user_name, database_name, sql, event_detail, NULL::INTEGER AS session_no, 0 AS command_no,
       query_length, lane, lane_size
FROM {DEALT_DISTINCT_ROWS} WHERE database_name = 'retail'
"""

WORKLOAD_STRATIFIED_SAMPLE = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT template, user_name, sql, event_detail,
       row_number() OVER (PARTITION BY template
                          ORDER BY md5(concat_ws(chr(10), user_name, sql)), sql, user_name
       )::INTEGER AS pick,
       count(*) OVER (PARTITION BY template) AS population,
       population / least(population, 3) AS weight
FROM {with_tokens(RETAIL_DISTINCT_ROWS)}
QUALIFY pick <= 3
"""

UNREPLAYED_STATEMENTS = f"""
WITH {EXCLUSION_MATCH_CTES},
sent AS (
    SELECT DISTINCT statement FROM replay_results
    WHERE database_name = 'retail' AND statement IS NOT NULL)
SELECT user_name, sql, statement,
       template IN (SELECT template FROM {with_tokens("sent", "statement")}) AS template_tried
FROM {with_tokens(with_simple_rewrite(RETAIL_DISTINCT_ROWS), "statement")}
WHERE regexp_replace(statement, '^EXPLAIN ', '')
      NOT IN (SELECT regexp_replace(statement, '^EXPLAIN ', '') FROM sent)
"""

REPLAY_MODE_SAVINGS = f"""
WITH {EXCLUSION_MATCH_CTES},
in_sessions AS (
    SELECT database_name, count(*) AS n, sum(query_length) AS size
    FROM {session_rows()} GROUP BY ALL),
deduplicated AS (
    SELECT database_name, count(*) AS n, sum(query_length) AS size
    FROM {DISTINCT_ROWS} GROUP BY ALL)
SELECT database_name, coalesce(s.n, 0) AS session_rows, coalesce(d.n, 0) AS distinct_rows,
       coalesce(s.size, 0)::BIGINT AS session_characters,
       coalesce(d.size, 0)::BIGINT AS distinct_characters, 1 - distinct_rows / s.n AS saving
FROM in_sessions s FULL JOIN deduplicated d USING (database_name)
"""

PREPARED_BINDING_COVERAGE = f"""
WITH details AS (
    SELECT user_name, sql, event_detail, count(DISTINCT ({COMMAND_KEYS})) AS n
    FROM {select_replayable()}
    WHERE database_name = 'retail' AND {PARAMETER_DETAIL} IS NOT NULL GROUP BY ALL)
SELECT user_name, sql, sum(n)::BIGINT AS uses, count(*) AS bindings,
       max(event_detail) AS replayed_detail, arg_max(n, event_detail) / sum(n) AS replayed_share,
       first(event_detail ORDER BY n DESC, event_detail) AS commonest_detail,
       max(n) / sum(n) AS commonest_share
FROM details GROUP BY ALL
"""

LANE_BALANCE = f"""
WITH {EXCLUSION_MATCH_CTES},
choices AS (
    SELECT session_no, unnest([5, 10, 20, 40, 80]) AS lanes
    FROM {session_rows()} WHERE database_name = 'retail'),
sizes AS (
    SELECT lanes, coalesce((session_no % lanes + lanes) % lanes, 0) AS lane, count(*) AS n
    FROM choices GROUP BY ALL)
SELECT lanes, max(n) AS largest, CASE WHEN count(*) = lanes THEN min(n) ELSE 0 END AS smallest,
       (lanes - count(*))::INTEGER AS empty_lanes, sum(n) / max(n) AS speedup
FROM sizes GROUP BY lanes
"""
