"""Edge-case rows for the input tables. All rows, including corrupt ones, are synthetic test data.

Values are sampled from short lists to produce duplicate keys, tied timestamps and null-to-null
comparisons.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rehearsal.schemas import TABLE_SCHEMAS

CONTROL_STATEMENTS = [
    "BEGIN",
    " begin;",
    "START\tTRANSACTION",
    "start /* c */ transaction",
    "EXPLAIN BEGIN",
    "COMMIT",
    "-- why\nEND",
    "-- not the end",
    "/* a */ x /* b */ abort",
    "abort",
    "ROLLBACK",
    "rollback TO savepoint a",
    "rollback -- to",
    "release a",
    "ending",
    "end.x",
]
TABLE_STATEMENTS = [
    "CREATE TEMP TABLE t1 AS SELECT 1",
    "create TEMPORARY table T1 (a int)",
    "create temp table t2 as select * from t1",
    'create temp table "t3" (a int)',
    "SELECT * FROM t1 JOIN t2 ON true",
    "select 't1', \"x t1 y\" -- t2",
    "DROP TABLE t1",
    "drop table if exists t2",
    "create table m1 as select * from gone",
    "create table m2 as select * from m1 join lost on true",
    "create table m3 (a int)",
    "create table if not exists m4 as select * from m3",
    "create table sink as with sink as (select 1) select * from sink",
    "insert into m1 select * from m2",
    "insert into gone select * from m2",
    "insert into sink with w as (select * from m1), v as (select 1) select * from w join v on true",
    "DELETE FROM m3 WHERE a IN (SELECT a FROM sink)",
    'select "a from b" from raw_parcel for update',
    "REVOKE ALL ON m1 FROM guests",
]
SQL_TEXTS = [
    "",
    " \n",
    ";",
    "/* only */",
    "explain",
    "EXPLAIN EXPLAIN select 1",
    "SELECT 1",
    "select 1 ;; ",
    "select 1; drop table m9",
    "select ';' , 2.5,$3 , ? ,x",
    "((select 1))",
    "select*from t",
    "values (1), (2)",
    "SELECT begin_date FROM t",
    "SELECT $1, $10, '$2', \"$1\", $02 /* $1 */ -- $2",
    "SELECT a/*c*/FROM t /*d*/",
    "x/*c*/select 1",
    "select */ 1 /* late",
    "SELECT 'open",
    'SELECT "open',
    "SELECT 'a\\', 'b\\\\', 'it''s\\n' /* '\\' */",
    "SELECT Größe, \"Größe\", '🚚' ЖУК 1e5 1.x\r\nFROM\x0bt",
    "VACUUM t",
    " VACUUM t",
    "-- note\n/* x */checkpoint",
    "CHECKPOINT\n",
    "select $1",
    "select nap(12)",
    "select 77 from ticks",
    "select 778 from ticks",
]
DETAILS = [
    None,
    None,
    "",
    "Key (a) = 'x'",
    "parameters: $1 = 'O''Neil', $2 = NULL, $3 = '3'",
    "parameters: $1 = 'two\nlines', $2 = '$1', $1 = 'again', $10 = 'ten'",
    "parameters: $1 = 'c:\\', $2 = '/* x */'",
    "parameters: $1 = '', $2 = 'NULL', $1234567890 = 'no', $3 = 'open",
]
EVENT_TIMES = [
    None,
    "",
    "2025-02-30 10:00:00.000000 UTC",
    "2025-03-09 02:10:00.000000 UTC\n",
    "2025-03-09 01:40:00.000000 UTC",
    "2025-03-09 02:10:00.000000 UTC",
    "2025-03-09 02:10:00.000001 UTC",
    "2025-03-09 02:40:00.000002 UTC",
    "2025-03-09 03:10:00.000002 UTC",
    "2025-03-14 23:59:59.999999 UTC",
    "1969-12-31 23:59:59.500000 UTC",
]
OUTPUTS = [
    None,
    "",
    "\nsecond line",
    '"',
    '"x"',
    "12 34",
    "No error",
    'ERROR:  relation "t1" does not exist',
    'ERROR:  relation "m1" does not exist\nLINE 1',
    'ERROR:  relation "m2" does not exist\n',
    'ERROR:  relation "m1" does not exist\r\n',
    'ERROR:  relation "raw_parcel" does not exist',
    'ERROR:  column "a" does not exist',
    'ERROR:  column "site_id" of relation "raw_parcel" does not exist',
    'ERROR:  column "nope" of relation "raw_parcel" does not exist',
    "Planner: classic",
    "Scan on a on b  (cost=0.00..0.00 rows=1 width=1)\nPlanner: classic",
    "Sort  (cost=1.00..9.50 rows=1 width=1)\n  ->  Sort  (cost=0.00..2.00 rows=1 width=1)\n"
    "  Filter: x\r\nPlanner: advanced",
    "note\n   ->  Scan on a on b  (cost=0.00..3.00 rows=2 width=2)\nPlanner: advanced",
    "Sort  (cost=1.00..9.50 rows=1 width=1)\nPlanner: advanced\n",
]
RUN_TIMESTAMPS = [
    None,
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 30),
    datetime(2025, 1, 1),
]
USERS = [None, "", "ann", "Ann"]
DATABASES = [None, "retail", "retail", "retail", "other"]
VALID_SPOOL_FIELDS = [
    "20250309  02:30:00",
    '"ann"',
    "retail",
    '"a~""b""\n"',
    "-7",
    '"True"',
    '""',
    "20250309 02:30:00",
    "",
]
EDGE_CASE_SPOOL_FIELDS = [
    '"7"',
    " 7",
    "2147483648",
    "20250230 10:00:00",
    'a"b',
    '"a',
    '"a"b',
    "a~b",
]


def _log_rows(pick):
    for _ in range(1500):
        sql = pick(
            [
                None,
                *CONTROL_STATEMENTS,
                *TABLE_STATEMENTS,
                *TABLE_STATEMENTS,
                *SQL_TEXTS,
            ]
        )
        command_id = f"cmd{pick(range(1, 40))}"
        yield {
            "event_time": pick(EVENT_TIMES),
            "user_name": pick(USERS),
            "database_name": pick(DATABASES),
            "session_start_time": pick([None, "2025-03-09 01:00:00 UTC"]),
            "gp_session_id": pick(
                [None, "con9", "con10", "con19", "con-4", "con", "xyz09"]
            ),
            "process_id": pick([None, "p1"]),
            "gp_command_count": pick(
                [
                    None,
                    "cmd05",
                    "cmd-3",
                    "cmd 1",
                    "cmd4096",
                    "cmd2147483647",
                    *[command_id] * 30,
                ]
            ),
            "event_severity": pick([None, "error", "ERROR", "PANIC", *["LOG"] * 20]),
            "sql_state_code": pick([None, "42P01"]),
            "event_message": pick(
                [
                    None,
                    pick(OUTPUTS),
                    "duration: 0.000 ms",
                    "duration: 15000.001 ms  bind",
                    "duration: 1.5 ms",
                    "Duration: 2.000 ms",
                    "EXECUTE s: Insert into t\nVALUES ($1)",
                    "execute s: insert into t values )(",
                    *[f"statement: {sql}"] * 10,
                ]
            ),
            "event_detail": pick(DETAILS),
            "debug_query_string": sql,
            "stack_trace": pick([None, "", ' "a",\r\n\\']),
            "log_file": pick(["server-2025-03-10_000000.csv.gz", "undated.csv"]),
        }


def _entry_rows(pick):
    pairs = [(sql, detail) for sql in SQL_TEXTS for detail in DETAILS[1:]]
    for index, (sql, detail) in enumerate(
        pairs + [(sql, None) for sql in CONTROL_STATEMENTS + TABLE_STATEMENTS]
    ):
        yield {
            "entry_id": -1 - index,
            "run_timestamp": pick(RUN_TIMESTAMPS[1:3]),
            "user_name": pick(USERS),
            "database_name": pick(["retail", "other"]),
            "debug_query_string": sql,
            "event_detail": detail,
            "lane": pick([None, 0, 7]),
            "gp_session_id": pick([None, "9"]),
        }


def _result_rows(pick):
    for index in range(1200):
        start = datetime(2025, 3, 9, 1, 59, 59, pick([0, 999_999]))
        sql = pick(
            [
                *TABLE_STATEMENTS[:3],
                *TABLE_STATEMENTS[8:10],
                "SELECT 1",
                'a~"b"\r\n',
                "",
            ]
        )
        yield {
            "sequence": index * 1000 - 300_000,
            "run_timestamp": pick(RUN_TIMESTAMPS),
            "user_name": pick(USERS),
            "database_name": pick(DATABASES),
            "statement": pick([None, sql, sql, f"EXPLAIN {sql}"]),
            "query_length": pick([None, -1, 8]),
            "success": pick([None, "true", "True", "True", "False", "False", "False"]),
            "output": pick(OUTPUTS),
            "timestamp_start": pick([None, start, start]),
            "timestamp_end": start
            + timedelta(seconds=pick([-1, 0, 0.5, 14.999999, 15, 4000])),
        }


def _spool_rows(pick):
    records = [
        "~".join([*VALID_SPOOL_FIELDS[:index], field, *VALID_SPOOL_FIELDS[index + 1 :]])
        for index in range(9)
        for field in EDGE_CASE_SPOOL_FIELDS + VALID_SPOOL_FIELDS
    ]
    records += [
        "",
        "~" * 8,
        "~" * 8 + "\n",
        "~" * 30_000,
        '~~~"' + "~" * 30_000 + '"~~~~~',
    ]
    for record_no, raw_record in enumerate(records, start=1):
        yield {
            "spool_file": pick(["odd1.txt", "odd2.txt"]),
            "record_no": record_no,
            "run_timestamp": pick(RUN_TIMESTAMPS[1:]),
            "lane": pick([0, 99]),
            "raw_record": raw_record,
        }


def _config_rows(pick):
    flag_values = [None, "", " ON\t", "0", "Yes", "maybe"]
    for index in range(60):
        yield {
            "config_name": f"odd_{index}.ini",
            "run_timestamp": pick(RUN_TIMESTAMPS[1:3]),
            "replay_database": pick([None, " ", "retail"]),
            "log_file_name": pick([None, "", " undated.csv"]),
            "statement_timeout": pick(
                [None, "0", "999999999h", "5 s", "5S", "ms", "1234567890"]
            ),
            "optimizer": pick(flag_values),
            "standard_conforming_strings": pick(flag_values),
            "replay_type_execution": pick([None, "session\n", "Session"]),
            "replay_run_explain": pick(flag_values),
            "replay_num_threads": pick(
                [None, "000", "007", "-1", "+1", "1234567890", "\x0b3"]
            ),
        }


def _pattern_rows(pick):
    valid_patterns = ["select [0-9]{2} from\\sticks", "%größe%🚚%жук%", "(a|b)*ort"]
    for pattern in (*valid_patterns, "[ab", "a\\", None):
        yield {"query_pattern": pattern}


_ROW_GENERATORS = {
    "server_log": _log_rows,
    "staged_workload": _entry_rows,
    "replay_results": _result_rows,
    "result_spool": _spool_rows,
    "run_configs": _config_rows,
    "exclusion_patterns": _pattern_rows,
}


def write(source_dir, folder):
    """Copy the tables into ``folder`` with the edge-case rows appended."""
    pick = random.Random(7).choice
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = list(_ROW_GENERATORS[name](pick)) if name in _ROW_GENERATORS else []
        duplicates = rows[::9] if name == "server_log" else []
        edge_cases = pa.Table.from_pylist(rows + duplicates, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(source_dir, folder):
    """Write an empty copy of each table into ``folder``, preserving its schema."""
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
