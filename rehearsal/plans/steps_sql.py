"""DuckDB SQL equivalents of the jobs in ``steps``."""

from rehearsal.plans.common_sql import (
    COMMAND_KEYS,
    IS_PREPARED_INSERT,
    EXCLUSION_MATCH_CTES,
    PARAMETER_DETAIL,
    SESSION_KEYS,
    try_cast_int,
    is_transaction_control,
    select_replayable,
)
from rehearsal.plans.workloads_sql import (
    DEALT_DISTINCT_ROWS,
    select_ordered_session_rows,
)

_RECORD_COLUMNS = f"{COMMAND_KEYS}, event_time, debug_query_string"
_SELECT_RECORDS = (
    f"SELECT {_RECORD_COLUMNS}, database_name, event_message FROM server_log"
)
_COMMAND_PARAMETERS = (
    f"max({PARAMETER_DETAIL}) OVER (PARTITION BY {COMMAND_KEYS}) AS event_detail"
)

FILTER_DATABASE = f"{_SELECT_RECORDS} WHERE database_name = 'retail'"

FILTER_DURATION = f"{_SELECT_RECORDS} WHERE NOT starts_with(event_message, 'duration:')"

FILTER_PREPARED_INSERT = f"{_SELECT_RECORDS} WHERE NOT {IS_PREPARED_INSERT}"

FILTER_TRANSACTION_CONTROL = (
    f"{_SELECT_RECORDS} WHERE NOT {is_transaction_control('debug_query_string')}"
)

COMMAND_DECODE = f"""
SELECT {COMMAND_KEYS}, {try_cast_int("gp_session_id[4:]")} AS session_no,
       {try_cast_int("gp_command_count[4:]")} AS command_no,
       length(debug_query_string)::INTEGER AS query_length
FROM server_log
"""

PROPAGATE_PARAMETERS = (
    f"SELECT {_RECORD_COLUMNS}, {_COMMAND_PARAMETERS} FROM {select_replayable()}"
)

FIRST_RECORD_PER_COMMAND = f"""
SELECT {_RECORD_COLUMNS}, user_name, {_COMMAND_PARAMETERS} FROM {select_replayable()}
QUALIFY row_number() OVER (PARTITION BY {COMMAND_KEYS} ORDER BY event_time, sql, user_name) = 1
"""

DISTINCT_STATEMENTS = f"""
SELECT user_name, database_name, sql, max({PARAMETER_DETAIL}) AS event_detail
FROM {select_replayable()} GROUP BY ALL
"""

LANE_BY_SESSION = f"""
SELECT DISTINCT {SESSION_KEYS}, {try_cast_int("gp_session_id[4:]")} AS session_no,
       coalesce((session_no % 10 + 10) % 10, 0) AS lane
FROM server_log
"""

LANE_ROUND_ROBIN = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT user_name, database_name, sql, lane, position, lane_size FROM {DEALT_DISTINCT_ROWS}
"""

LANE_SIZE = """
SELECT entry_id, run_timestamp, lane, count(*) OVER (PARTITION BY run_timestamp, lane) AS lane_size
FROM staged_workload
"""

REPLAY_ORDER = f"""
WITH {EXCLUSION_MATCH_CTES}
SELECT database_name, lane, position, session_start_time, session_no, process_id, command_no
FROM {select_ordered_session_rows(True)}
"""

WORKLOAD_STAGE = "SELECT * RENAME (debug_query_string AS sql) FROM staged_workload"
