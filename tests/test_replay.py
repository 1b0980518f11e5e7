"""Tests for replaying workloads from Spark tasks and persisting the results."""

import json
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from rehearsal.operators.failures import classify_failures
from rehearsal.plans import replays, replays_sql, streams, workloads, workloads_sql
from rehearsal.replay import staged
from rehearsal.replay.runs import Replayer
from rehearsal.session import using_settings
from rehearsal.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    make_exclusion_list,
    make_df,
    run_sql,
    make_session_log,
    stored,
    collect_sorted_tuples,
)


def make_recording_target(folder, known=(), fatal=None):
    """Return a fake target that records each connection's statements and raises on ``fatal``."""

    class Connection(list):
        def __init__(self, settings):
            self.settings = settings

        def run(self, statement):
            if statement == fatal:
                raise OSError("the target is gone")
            self.append(statement)

        def commit(self):
            pass

        def close(self):
            file_id = uuid.uuid4()
            task_id = TaskContext.get().taskAttemptId()
            Path(folder).mkdir(exist_ok=True)
            Path(folder, f"{file_id}.sent").write_text(json.dumps(self))
            Path(folder, f"{file_id}.seen").write_text(
                json.dumps([task_id, vars(self.settings), self])
            )

    class Target:
        known_settings = known

        @contextmanager
        def open(self, database):
            yield Connection

    return Target()


def read_sent_statements(folder):
    return sorted(json.loads(file.read_text()) for file in folder.glob("*.sent"))


def read_run_records(folder):
    return [
        json.loads(file.read_text()) for file in folder.glob("reports/runs/*/*.json")
    ]


def replay_sessions(spark, replayer, *sessions, lanes=1, **options):
    log = make_session_log(spark, *sessions)
    return replayer.run(
        log, make_exclusion_list(spark), "retail", "session", lanes, **options
    )


def test_large_outputs_are_stored_untruncated_in_separate_row_groups(spark, tmp_path):
    num_rows = 200_000
    large_queries = [
        f"SELECT md5((range + {n})::text) || 'é' FROM range({num_rows})"
        for n in range(3)
    ]
    session = ["SELECT 1"] * 150 + large_queries
    results = replay_sessions(
        spark, Replayer(spark, str(tmp_path)), session, explain=False
    )
    lengths = collect_sorted_tuples(results.selectExpr("length(output)"))
    assert lengths == [(1,)] * 150 + [(34 * num_rows - 1,)] * 3
    files = [
        pq.ParquetFile(path) for path in tmp_path.glob("outcomes/results/*/*/*.parquet")
    ]
    row_groups = [
        file.read_row_group(index, ["statement"])["statement"].to_pylist()
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert (
        max(
            sum(statement in large_queries for statement in group)
            for group in row_groups
        )
        == 1
    )


def test_empty_run_still_writes_run_record(spark, tmp_path):
    assert (
        replay_sessions(spark, Replayer(spark, str(tmp_path)), ["COMMIT"]).count() == 0
    )
    (record,) = read_run_records(tmp_path)
    assert (record["executed"], record["succeeded"], record["failed"]) == (0, 0, 0)
    assert [file.read_text() for file in tmp_path.glob("reports/errors/*/*.csv")] == [
        ""
    ]


def test_lanes_preserve_order_across_batches_without_resending(spark, tmp_path):
    sessions = [
        [f"q{session} {command_no}" for command_no in range(25)]
        for session in (1, 2, 3)
    ]
    replayer = Replayer(spark, str(tmp_path), make_recording_target(tmp_path))
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        first_results = replay_sessions(spark, replayer, *sessions, lanes=2)
    assert first_results.count() == len(first_results.collect()) == 75
    assert read_sent_statements(tmp_path) == [sessions[0] + sessions[2], sessions[1]]

    rows_before = collect_sorted_tuples(replayer.results.read())
    replay_sessions(spark, replayer, ["again"], lanes=5)
    rows_after = collect_sorted_tuples(replayer.results.read())
    assert rows_after[:-1] == rows_before
    assert len({row[0] for row in rows_after}) == 76
    assert len(list(tmp_path.glob("reports/runs/run_id=*"))) == 2


@pytest.mark.parametrize(("strict", "leaks"), [(False, "True"), (True, "False")])
def test_temporary_tables_leak_between_sessions_unless_strict(
    spark, tmp_path, strict, leaks
):
    first = [
        "CREATE TEMP TABLE mine (a int)",
        "CREATE TABLE shared (a int)",
        "SELECT * FROM mine",
    ]
    second = ["SELECT * FROM shared", "SELECT * FROM mine"]
    results = replay_sessions(
        spark, Replayer(spark, str(tmp_path)), first, second, strict=strict
    )
    assert [
        row[1] for row in collect_sorted_tuples(results, "position", "success")
    ] == ["True"] * 4 + [leaks]


def test_parse_ahead_receives_only_upcoming_statements_of_current_session(
    spark, tmp_path
):
    class Connection:
        def __init__(self, settings):
            self.shown = []

        def parse_ahead(self, statements):
            self.shown = list(statements)
            return min(2, len(self.shown))

        def run(self, statement):
            return self.shown

        def close(self):
            pass

    class Target:
        known_settings = ()

        @contextmanager
        def open(self, database):
            yield Connection

    replayer = Replayer(spark, str(tmp_path), Target())
    results = replay_sessions(spark, replayer, ["a", "b", "c"], ["d"], strict=True)
    expected = {"a": "a\nb\nc", "b": "a\nb\nc", "c": "c", "d": "d"}
    assert dict(collect_sorted_tuples(results, "statement", "output")) == expected


def test_resume_sends_only_entries_without_stored_results(spark, tmp_path):
    run_timestamp = datetime(2025, 2, 1)
    rows = [
        (n, run_timestamp, None, "retail", f"q{n}", None, n % 3 or None)
        for n in range(9)
    ]
    entries = make_df(spark, "staged_workload", rows).withColumnRenamed(
        "debug_query_string", "sql"
    )

    def resume():
        replayer = Replayer(spark, str(tmp_path), make_recording_target(tmp_path))
        return staged.resume_entries(replayer, entries, lanes_per_wave=1)

    next(resume())
    assert len(list(resume())) == 2
    assert list(resume()) == []
    assert read_sent_statements(tmp_path) == [
        [f"q{n}" for n in range(lane, 9, 3)] for lane in range(3)
    ]
    results = staged.read_entry_outcomes(Replayer(spark, str(tmp_path)))
    assert collect_sorted_tuples(results, "entry_id", "attempt") == [
        (n, 1 if n % 3 == 1 else 2) for n in range(9)
    ]


def test_resume_can_send_all_remaining_lanes_without_pausing(spark, tmp_path):
    run_timestamp = datetime(2025, 2, 1)
    rows = [(n, run_timestamp, None, "retail", f"q{n}", None, n % 3) for n in range(9)]
    entries = make_df(spark, "staged_workload", rows).withColumnRenamed(
        "debug_query_string", "sql"
    )

    def resume():
        replayer = Replayer(spark, str(tmp_path), make_recording_target(tmp_path))
        return staged.resume_entries(
            replayer, entries, lanes_per_wave=1, pause_once=True
        )

    assert next(resume()).count() == 3
    assert [wave.count() for wave in resume()] == [6]
    assert list(resume()) == []
    assert read_sent_statements(tmp_path) == [
        [f"q{n}" for n in range(lane, 9, 3)] for lane in range(3)
    ]
    replayer = Replayer(spark, str(tmp_path))
    assert len(replayer.results.store.live_folders("results")) == 3
    attempts = collect_sorted_tuples(
        staged.read_entry_outcomes(replayer), "entry_id", "attempt"
    )
    assert attempts == [(n, 2 if n % 3 else 1) for n in range(9)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (replays.replay_session_run, replays_sql.SESSION_RUN_STATEMENTS),
        (replays.replay_distinct_run, replays_sql.DISTINCT_RUN_STATEMENTS),
        (replays.replay_isolated_sessions, replays_sql.ISOLATED_RUN_STATEMENTS),
        (replays.replay_staged_workload, replays_sql.EXECUTED_ENTRIES),
        (replays.explain_staged_workload, replays_sql.EXPLAINED_ENTRIES),
        (replays.replay_resume, replays_sql.EXPLAINED_ENTRIES),
        (replays.replay_failed_statements, replays_sql.LATEST_FAILURES),
        (
            streams.stream_replay_new_statements,
            f"SELECT user_name, sql, query_length FROM ({workloads_sql.WORKLOAD_DISTINCT})",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_executes_full_workload_and_records_outcomes(spark, awkward_dir, job, sql):
    results = job(spark, awkward_dir)
    assert_matches_sql(results, awkward_dir, sql, only_its_columns=True)
    success_by_statement = defaultdict(set)
    for row in collect_dicts(results):
        assert row["success"] is not None and row.get("output", "") is not None
        success_by_statement[row["statement"].removeprefix("EXPLAIN ")].add(
            row["success"]
        )
    assert success_by_statement["SELECT 1"] == {True}
    assert success_by_statement["create table m1 as select * from gone"] == {False}


def test_reset_clears_result_table_before_run(spark, small_dir, tmp_path):
    table = Replayer(spark, str(tmp_path)).results
    table.create(read_table(spark, small_dir, "replay_results"))
    results = replays.replay_distinct_run(spark, small_dir, str(tmp_path), reset=True)
    assert table.read().count() == results.count()


def test_grouped_lanes_send_same_statements_with_fewer_missing_tables(
    spark, medium_dir
):
    def count_missing_table_errors(results):
        return results.filter(
            "output LIKE '%Table with name work%does not exist%'"
        ).count()

    def get_max_lane_size(results):
        return max(Counter(collect_sorted_tuples(results, "lane")).values())

    isolated = replays.replay_isolated_sessions(spark, medium_dir)
    grouped = replays.replay_grouped_sessions(spark, medium_dir)
    columns = ("session_no", "command_no", "statement")
    assert collect_sorted_tuples(grouped, *columns) == collect_sorted_tuples(
        isolated, *columns
    )
    assert count_missing_table_errors(grouped) < count_missing_table_errors(isolated)
    assert get_max_lane_size(grouped) < get_max_lane_size(isolated)


def test_statements_within_a_lane_run_sequentially(spark, awkward_dir):
    replayed = collect_dicts(replays.replay_staged_workload(spark, awkward_dir))
    results_by_id = {row["entry_id"]: row for row in replayed}
    timestamps_by_lane = defaultdict(list)
    for entry in sorted(
        stored(awkward_dir, "staged_workload"), key=lambda row: row["entry_id"]
    ):
        result = results_by_id[entry["entry_id"]]
        lane_key = entry["run_timestamp"], entry["database_name"], entry["lane"]
        timestamps_by_lane[lane_key] += [
            result["timestamp_start"],
            result["timestamp_end"],
        ]
    assert all(
        a <= b
        for timestamps in timestamps_by_lane.values()
        for a, b in pairwise(timestamps)
    )

    response_counts = Counter()
    for row in collect_dicts(replays.staged_answer_mix(spark, awkward_dir)):
        response_counts[row["answer"]] += row["statements"]
    response_types = {"No error": "no_result_set", "": "empty"}
    assert response_counts == Counter(
        response_types.get(row["output"], "values") if row["success"] else "error"
        for row in replayed
    )


def test_each_stopped_run_is_replayed_with_its_own_settings(spark, small_dir):
    sql = """
        SELECT run_timestamp, optimizer = 'on' AS optimizer_on, count(*) AS executed
        FROM staged_workload JOIN run_configs USING (run_timestamp) GROUP BY ALL"""
    results = replays.replay_with_own_settings(spark, small_dir)
    assert assert_matches_sql(results, small_dir, sql, only_its_columns=True) > 1


def test_ranked_error_counts_sum_to_run_failure_count(spark, small_dir, tmp_path):
    errors = replays.replay_and_rank_errors(spark, small_dir, str(tmp_path))
    ranked = collect_sorted_tuples(
        errors, "position", "stand_in_only", "failures", "failure_class"
    )
    (record,) = read_run_records(tmp_path)
    assert sum(row[2] for row in ranked) == record["failed"] > 0
    assert all((a[1], -a[2]) <= (b[1], -b[2]) for a, b in pairwise(ranked))
    assert sum(row[2] for row in ranked if row[3] == "other") < 0.1 * record["failed"]


def test_distinguishes_stand_in_failures_from_real_failures(spark, tmp_path):
    expected = {
        "SELECT * FROM gone": ("missing_table", "gone", False),
        "SELECT * FROM handed": ("missing_table", "handed", True),
        "SELECT lost FROM (SELECT 1 AS a)": ("missing_column", "lost", False),
        "SELEC 1": ("syntax", None, False),
        "SET work_mem = '1GB'": ("unknown_setting", "work_mem", True),
        "ROLLBACK": ("no_transaction", None, True),
    }
    replayer = Replayer(spark, str(tmp_path))
    results = replay_sessions(
        spark, replayer, ["CREATE TABLE handed (a int)"], expected, lanes=2
    )
    actual = collect_sorted_tuples(
        classify_failures(results),
        "statement",
        "failure_class",
        "object_name",
        "stand_in_only",
    )
    assert {row[0].removeprefix("EXPLAIN "): row[1:] for row in actual} == expected


@pytest.mark.parametrize("wording", ["does not exist", "is not defined"])
def test_classifies_both_missing_function_error_messages(spark, wording):
    # Synthetic server response.
    columns = ["run_id", "database_name", "lane", "statement", "success", "output"]
    failure = {
        "success": "False",
        "output": f"ERROR:  function net_of(integer) {wording}",
    }
    results = make_df(spark, ", ".join(f"{name} string" for name in columns), [failure])
    actual = collect_sorted_tuples(
        classify_failures(results), "failure_class", "object_name"
    )
    assert actual == [("missing_function", "net_of")]


def test_lane_failure_preserves_other_waves_and_resume_completes_run(spark, tmp_path):
    def make_replayer(name, **options):
        target = make_recording_target(tmp_path / name, **options)
        return Replayer(spark, str(tmp_path), target, lanes_per_wave=1)

    sessions = ["a 1", "a 2"], ["b 1", "b 2", "b 3"], ["c 1"]
    with pytest.raises(Exception, match="the target is gone"):
        replay_sessions(spark, make_replayer("first", fatal="b 2"), *sessions, lanes=3)
    replayer = make_replayer("second")
    assert collect_sorted_tuples(replayer.progress(), "lane", "planned", "done") == [
        (0, 1, 1),
        (1, 2, 2),
        (2, 3, 0),
    ]
    results = replayer.resume()
    assert read_sent_statements(tmp_path / "second") == [sessions[1]]
    assert len(set(collect_sorted_tuples(results, "sequence"))) == results.count() == 6
    assert [record["executed"] for record in read_run_records(tmp_path)] == [6]


def test_stored_results_match_sent_statements_with_one_task_per_lane(
    spark, small_dir, tmp_path
):
    target = make_recording_target(
        tmp_path, known=("optimizer_on", "standard_strings_on")
    )
    replays.replay_with_own_settings(spark, small_dir, str(tmp_path), target)
    connection_logs = [json.loads(file.read_text()) for file in tmp_path.glob("*.seen")]
    received = Counter(
        (statement, *settings.values())
        for _, settings, statements in connection_logs
        for statement in statements
        if not statement.startswith('CREATE TABLE IF NOT EXISTS "')
    )
    results = Replayer(spark, str(tmp_path)).results.store.read("results")
    assert (
        Counter(collect_sorted_tuples(results, "statement", "settings.*")) == received
    )
    assert {key[1:3] for key in received} == {(True, None), (False, None)}
    assert (
        len({task_id for task_id, _, _ in connection_logs}) == len(connection_logs) > 16
    )


def test_planned_configs_replay_their_log_file_or_are_rejected(
    spark, awkward_dir, tmp_path
):
    outcomes = collect_dicts(
        replays.replay_from_configs(spark, awkward_dir, str(tmp_path))
    )
    configs = {row["config_name"]: row for row in stored(awkward_dir, "run_configs")}
    assert {row["status"] for row in outcomes} == {"done", "invalid", "missing_log"}
    for row in outcomes:
        config = configs[row["config_name"]]
        if row["status"] != "done":
            assert row["executed"] is row["succeeded"] is row["failed"] is None
            continue
        workload_query = getattr(workloads_sql, f"WORKLOAD_{row['mode'].upper()}")
        sql = f"""
            WITH server_log AS (
                SELECT * REPLACE ('retail' AS database_name) FROM main.server_log
                WHERE log_file = '{config["log_file_name"]}'
                  AND database_name = '{config["replay_database"]}')
            SELECT * FROM ({workload_query})"""
        assert row["executed"] == run_sql(awkward_dir, sql).num_rows
        assert row["executed"] == row["succeeded"] + row["failed"]

    records = read_run_records(tmp_path)
    executed_counts = {
        row["config_name"]: row["executed"]
        for row in outcomes
        if row["status"] == "done"
    }
    assert {
        record["config_name"]: record["executed"] for record in records
    } == executed_counts
    results = Replayer(spark, str(tmp_path)).results.read(
        "config_name string, lane int"
    )
    for row in collect_dicts(results):
        assert row["lane"] < int(configs[row["config_name"]]["replay_num_threads"])
    runs = set(collect_sorted_tuples(results, "config_name", "run_id", "run_timestamp"))
    assert all(len(set(column)) == len(runs) for column in zip(*runs))
