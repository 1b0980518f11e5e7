"""DuckDB SQL equivalents of the jobs in ``stored_tables``."""

from rehearsal.plans.common_sql import (
    PARAMETER_DETAIL,
    try_cast_int,
    select_replayable,
    signature,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^"~]*)'


def _parse_timestamp(text: str, separator: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({text}, '\d{{8}}{separator}\d\d:\d\d:\d\d')
             THEN try_strptime({text}, '%Y%m%d %H:%M:%S') END"""


def _quote_field(col_name: str) -> str:
    return f"""'"' || replace({col_name}, '"', '""') || '"'"""


_PARSED_SPOOL = f"""(
    WITH split AS (
        SELECT spool_file, record_no, raw_record,
               [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
                FOR field IN regexp_extract_all(raw_record || '~', '({_FIELD_PATTERN})~', 1)] AS f
        FROM result_spool)
    SELECT * EXCLUDE (f), {_parse_timestamp("f[1]", "  ")} AS run_timestamp, f[2] AS user_name,
           f[3] AS database_name, f[4] AS statement, {try_cast_int("f[5]")} AS query_length,
           f[6] AS success, f[7] AS output, {_parse_timestamp("f[8]", " ")} AS timestamp_start,
           {_parse_timestamp("f[9]", " ")} AS timestamp_end,
           CASE WHEN NOT regexp_full_match(raw_record, '{_FIELD_PATTERN}(~{_FIELD_PATTERN})*') THEN 'quoting'
                WHEN len(f) <> 9 THEN 'field_count'
                WHEN list_count([f[1], f[8], f[9]])
                     > list_count([run_timestamp, timestamp_start, timestamp_end]) THEN 'bad_time'
                WHEN f[5] IS NOT NULL AND query_length IS NULL THEN 'bad_length' END AS reason
    FROM split)"""

_SERIALIZED_RECORD = f"""
    concat(strftime(run_timestamp, '%Y%m%d  %H:%M:%S'), '~', {_quote_field("user_name")}, '~',
           {_quote_field("database_name")}, '~', {_quote_field("statement")}, '~', query_length, '~',
           {_quote_field("success")}, '~', {_quote_field("output")}, '~',
           strftime(timestamp_start, '%Y%m%d %H:%M:%S'), '~',
           strftime(timestamp_end, '%Y%m%d %H:%M:%S'))"""

RESULT_SPOOL_LOAD = f"""
SELECT * EXCLUDE (raw_record, reason),
       (SELECT coalesce(max(sequence), 0) FROM replay_results)
           + row_number() OVER (ORDER BY spool_file, record_no) AS sequence
FROM {_PARSED_SPOOL} WHERE reason IS NULL
"""

RESULT_SPOOL_REJECTS = f"""
SELECT spool_file, record_no, reason, raw_record FROM {_PARSED_SPOOL} WHERE reason IS NOT NULL
"""

REJECTS_BY_FILE = f"""
SELECT spool_file, reason, count(*) AS records, arg_min(raw_record, record_no) AS example
FROM ({RESULT_SPOOL_REJECTS}) GROUP BY ALL
"""

RESULT_SPOOL_WRITE = (
    f"SELECT sequence, {_SERIALIZED_RECORD} AS record FROM replay_results"
)

SPOOL_EXPORT_SIZES = f"""
SELECT coalesce(translate(run_timestamp::VARCHAR, ' -:', '-'), 'unknown') AS run,
       count(*) AS records, sum(strlen({_SERIALIZED_RECORD}) + 1)::BIGINT AS bytes
FROM replay_results GROUP BY ALL
"""

RESULT_TABLE_RESET_APPEND = """
SELECT old.sequence AS source_sequence,
       row_number() OVER (ORDER BY run_timestamp, old.sequence) AS sequence,
       run_timestamp, statement, success
FROM replay_results old
"""

IMPORT_RESULTS = f"""
SELECT run_timestamp, min(sequence) AS first_sequence, max(sequence) AS last_sequence
FROM ({RESULT_TABLE_RESET_APPEND}) GROUP BY ALL
"""

RUN_CLOSEOUT_REPORT = f"""
WITH records AS (
    SELECT s.run_timestamp, success, output, timestamp_end, reason
    FROM {_PARSED_SPOOL} JOIN result_spool s USING (spool_file, record_no)
    UNION ALL
    SELECT run_timestamp, success, output, timestamp_end, NULL FROM replay_results),
counts AS (
    SELECT run_timestamp, count(*) - count(reason) AS executed, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND success = 'True') AS succeeded,
           max(timestamp_end) FILTER (reason IS NULL) AS ended_at
    FROM records GROUP BY ALL),
summaries AS (
    SELECT run_timestamp, count(*) AS signatures,
           first(signature ORDER BY failures DESC, signature) AS top_signature
    FROM (SELECT run_timestamp, {signature("output")} AS signature, count(*) AS failures
          FROM records WHERE reason IS NULL AND success = 'False' GROUP BY ALL)
    GROUP BY ALL),
configs AS (
    SELECT * FROM run_configs WHERE run_timestamp IS NOT NULL
    QUALIFY config_name = min(config_name) OVER (PARTITION BY run_timestamp))
SELECT r.run_timestamp, config_name, replay_database, log_file_name, optimizer, statement_timeout,
       standard_conforming_strings, coalesce(n.executed, 0) AS executed,
       coalesce(n.succeeded, 0) AS succeeded, coalesce(n.executed - n.succeeded, 0) AS failed,
       coalesce(n.rejected, 0) AS rejected, coalesce(s.signatures, 0) AS signatures,
       top_signature, ended_at
FROM (SELECT run_timestamp FROM counts UNION SELECT run_timestamp FROM configs) r
LEFT JOIN configs c ON c.run_timestamp = r.run_timestamp
LEFT JOIN counts n ON n.run_timestamp IS NOT DISTINCT FROM r.run_timestamp
LEFT JOIN summaries s ON s.run_timestamp IS NOT DISTINCT FROM r.run_timestamp
"""

STATEMENT_REGISTRY_UPSERT = f"""
SELECT database_name, user_name, sql, min(log_file) AS first_file, max(log_file) AS last_file,
       count(*) AS records, max({PARAMETER_DETAIL}) AS event_detail
FROM {select_replayable()} GROUP BY ALL
"""

LATEST_OUTCOME_UPSERT = """
SELECT database_name, user_name, statement, sequence, run_timestamp, success, output,
       count(DISTINCT run_timestamp) OVER (PARTITION BY database_name, user_name, statement) AS runs
FROM replay_results WHERE run_timestamp IS NOT NULL AND statement IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY database_name, user_name, statement ORDER BY run_timestamp DESC, sequence DESC) = 1
"""
