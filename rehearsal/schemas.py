"""Column lists and schemas of the tables that the library reads."""

# The fields of a server log record, in file order. All of them are strings.
LOG_FIELDS = (
    "event_time",
    "user_name",
    "database_name",
    "process_id",
    "thread_id",
    "remote_host",
    "remote_port",
    "session_start_time",
    "transaction_id",
    "gp_session_id",
    "gp_command_count",
    "gp_segment",
    "slice_id",
    "distr_tranx_id",
    "local_tranx_id",
    "sub_tranx_id",
    "event_severity",
    "sql_state_code",
    "event_message",
    "event_detail",
    "event_hint",
    "internal_query",
    "internal_query_pos",
    "event_context",
    "debug_query_string",
    "error_cursor_pos",
    "func_name",
    "file_name",
    "file_line",
    "stack_trace",
)

# Session and process IDs are reused, so identifying a session requires this composite key.
SESSION = ("session_start_time", "gp_session_id", "process_id")
COMMAND_KEYS = (*SESSION, "gp_command_count")

# The fields stored for each replayed statement, in bulk-load column order.
RESULT_FIELDS = {
    "run_timestamp": "timestamp_ntz",
    "user_name": "string",
    "database_name": "string",
    "statement": "string",
    "query_length": "int",
    "success": "string",
    "output": "string",
    "timestamp_start": "timestamp_ntz",
    "timestamp_end": "timestamp_ntz",
}

LOG_SCHEMA = ", ".join(f"{name} string" for name in LOG_FIELDS)
RESULT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RESULT_FIELDS.items()
)

TABLE_SCHEMAS = {
    "server_log": f"{LOG_SCHEMA}, log_file string",
    "log_deliveries": (
        "delivery_id bigint, file_name string, delivered_at timestamp_ntz, content binary"
    ),
    "staged_workload": (
        "entry_id bigint, run_timestamp timestamp_ntz, user_name string, database_name string, "
        "debug_query_string string, event_detail string, lane int, gp_session_id string, "
        "gp_command_count int"
    ),
    "result_spool": (
        "spool_file string, record_no bigint, run_timestamp timestamp_ntz, lane int, "
        "raw_record string"
    ),
    "replay_results": f"sequence bigint, {RESULT_SCHEMA}",
    "run_configs": (
        "config_name string, run_timestamp timestamp_ntz, replay_database string, "
        "log_file_name string, log_flag_compress string, statement_timeout string, "
        "optimizer string, standard_conforming_strings string, replay_type_execution string, "
        "replay_run_explain string, replay_num_threads string"
    ),
    "exclusion_patterns": "query_pattern string",
    "target_catalog": (
        "database_name string, table_name string, column_name string, ordinal_position int, "
        "data_type string, row_estimate bigint"
    ),
}
