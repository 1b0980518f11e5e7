"""Tests for workload extraction and analyses on small inputs with hand-computed results."""

from datetime import datetime

from rehearsal.operators import extraction, log_audit, run_history, sessions
from rehearsal.operators.commands import command_history
from rehearsal.operators.families import cluster_errors
from rehearsal.operators.filters import filter_replayable
from tests.support import (
    make_exclusion_list,
    make_df,
    record,
    make_session_log,
    collect_sorted_tuples,
)


def commands(spark, *statements_by_session):
    return command_history(make_session_log(spark, *statements_by_session))


def results(spark, *outcomes):
    """Build replay results from (day, statement, error) tuples, with sequence numbers from 1."""
    rows = [
        {
            "sequence": sequence,
            "run_timestamp": datetime(2025, 2, day),
            "database_name": "retail",
            "statement": statement,
            "success": str(error is None),
            "output": error,
        }
        for sequence, (day, statement, error) in enumerate(outcomes, start=1)
    ]
    return make_df(spark, "replay_results", rows)


def missing(table):
    return f'ERROR:  relation "{table}" does not exist\nLINE 1'


def test_session_workload_in_strict_and_non_strict_modes(spark):
    detail = "parameters: $1 = 'x'"
    records = [
        *[record("select $1", 1, 9)] * 2,
        record("select $1", 1, 9, event_time=None, event_detail=detail),
        record("select $1", 1, 9, event_message="duration: 1.000 ms"),
        record("select begin_date", 2, 9),
        record("ROLLBACK", 10, 9),
        record("VACUUM t", 1, 10),
        record("select 10", 2, 10),
        record("insert", 3, 10, event_message="execute s: INSERT INTO t VALUES ($1)"),
        record("select 11", 1, 11, database_name="Retail"),
    ]
    log_df = make_df(spark, "server_log", records)
    exclusions = make_exclusion_list(spark, "vacuum %")

    def collect_workload(strict):
        workload_df = extraction.build_session_workload(
            filter_replayable(log_df, "retail", strict), exclusions, 1, strict
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                workload_df, "position", "sql", "event_detail"
            )
        ]

    prepared = ("select $1", detail)
    assert collect_workload(False) == [
        ("select 10", None),
        prepared,
        prepared,
        ("ROLLBACK", None),
    ]
    assert collect_workload(True) == [
        prepared,
        ("select begin_date", None),
        ("select 10", None),
    ]


def test_finds_gaps_within_and_across_command_number_buckets(spark):
    log_df = make_df(
        spark, "server_log", [record("q", n) for n in (4, 5, 5, 7, 4095, 4096, 9000, 0)]
    )
    gaps = collect_sorted_tuples(
        log_audit.find_command_gaps(log_df), "first_missing", "last_missing"
    )
    assert gaps == [(1, 3), (6, 6), (8, 4094), (4097, 8999)]


def test_finds_transactions_spanning_command_number_buckets(spark):
    statements = [
        "COMMIT",
        "BEGIN",
        "q",
        "BEGIN",
        "ROLLBACK TO a",
        "END",
        "BEGIN",
        "bad",
        "COMMIT",
    ]
    statements += ["START TRANSACTION", "ABORT", "BEGIN", "q"]
    records = [
        record(sql, n * 10_000, event_severity="ERROR" if sql == "bad" else "LOG")
        for n, sql in enumerate(statements, start=1)
    ]
    transactions_df = sessions.find_transaction_blocks(
        command_history(make_df(spark, "server_log", records))
    )
    assert collect_sorted_tuples(
        transactions_df, "closer_no", "gp_command_count", "commands", "outcome"
    ) == [
        (60_000, "cmd20000", 3, "committed"),
        (90_000, "cmd70000", 1, "rolled_back"),
        (110_000, "cmd100000", 0, "rolled_back"),
        (None, "cmd120000", 1, "open"),
    ]


def test_temp_table_usage_is_attributed_to_latest_create_in_same_session(spark):
    create_sql = "CREATE TEMP TABLE T (a int)"
    first_session = [
        "select * from t",
        create_sql,
        "select * from t",
        "drop table t",
        create_sql,
        "select 't'",
    ]
    usage_df = sessions.summarize_temp_table_usage(
        commands(spark, first_session, ["select * from t"] * 7)
    )
    assert collect_sorted_tuples(
        usage_df, "gp_command_count", "uses", "last_use", "dropped"
    ) == [
        ("cmd2", 2, 4, True),
        ("cmd5", 0, None, False),
    ]


def test_concurrency_treats_session_start_and_end_as_inclusive(spark):
    times_by_session = {
        1: ("09:00", "10:20"),
        2: ("10:10", "10:20"),
        3: ("10:20",),
        4: ("10:30", "12:00"),
    }
    records = [
        record("q", session=session, event_time=f"2025-03-03 {time}:00.000000 UTC")
        for session, times in times_by_session.items()
        for time in times
    ]
    hourly_df = sessions.compute_concurrency(make_df(spark, "server_log", records))
    assert collect_sorted_tuples(hourly_df, "peak_at", "opened", "peak_open") == [
        (datetime(2025, 3, 3, 9), 1, 1),
        (datetime(2025, 3, 3, 10, 20), 3, 3),
    ]


def test_compare_runs_ignores_explain_prefix(spark):
    earlier_run = [(1, "a", None), (1, "b", "x"), (1, "c", None)]
    later_run = [
        (5, "EXPLAIN a", None),
        (5, "a", "x"),
        (5, "EXPLAIN b", None),
        (5, "d", None),
    ]
    comparison_df = run_history.compare_runs(results(spark, *earlier_run, *later_run))
    assert collect_sorted_tuples(comparison_df, "example", "transition") == [
        ("a", "broken"),
        ("b", "fixed"),
        ("c", "removed"),
        ("d", "added"),
    ]


def test_similar_error_messages_are_clustered_transitively(spark):
    messages = ["a b c d", "b c d e", "c d e f 1", "C D E F 2", "e f g h", "1", "2"]
    clusters_df = cluster_errors(
        results(spark, *[(1, "q", message) for message in messages])
    )
    assert set(collect_sorted_tuples(clusters_df, "family", "family_failures")) == {
        ("C D E F 2", 4),
        ("e f g h", 1),
        ("1", 1),
        ("2", 1),
    }
