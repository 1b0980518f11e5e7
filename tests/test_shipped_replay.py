"""Tests for replaying workloads directly from shipped log files."""

import csv
import gzip
import io

from rehearsal.plans import replays
from rehearsal.plans.common_sql import EXCLUSION_MATCH_CTES, session_rows
from rehearsal.replay.runs import Replayer
from rehearsal.replay.shipped import replay_deliveries
from rehearsal.schemas import LOG_FIELDS
from rehearsal.sources.log_files import LogTable
from tests.support import (
    assert_matches_sql,
    make_exclusion_list,
    make_df,
    record,
    collect_sorted_tuples,
)
from tests.test_replay import (
    read_sent_statements,
    make_recording_target,
    read_run_records,
)


def log_file(*records):
    buffer = io.StringIO()
    csv.DictWriter(
        buffer, LOG_FIELDS, extrasaction="ignore", lineterminator="\n"
    ).writerows(records)
    return buffer.getvalue().encode()


def make_deliveries(spark, files, first_id=1):
    rows = [
        (n, name, None, content) for n, (name, content) in enumerate(files, first_id)
    ]
    return make_df(spark, "log_deliveries", rows)


def test_each_file_is_replayed_once_or_rejected_with_reason(spark, tmp_path):
    overrides = {
        "event_time": "2025-03-03 11:00:00.000000 UTC",
        "event_detail": "parameters: $1 = 'x'",
    }
    valid_gzip = gzip.compress(
        log_file(record("q $1"), record("f", session=2, database_name="finance"))
    )
    # The corruption in these files is synthetic.
    files = [
        ("a.csv.gz", valid_gzip[:-9]),
        ("a.csv.gz", valid_gzip),
        ("a.csv.gz", gzip.compress(log_file(record("ignored", 5)))),
        ("b.csv", log_file(record("q $1", **overrides)) + b"too,short\n"),
        ("c.csv", b""),
        ("d.csv", b"too,short\n"),
        ("e.tbz2", b"no archive"),
        ("f.csv", log_file(record("unwanted", 6))),
    ]
    configured = {name for name, _ in files} - {"f.csv"} | {"g.csv"}
    replayer = Replayer(spark, str(tmp_path), make_recording_target(tmp_path))

    def replay(first_id):
        deliveries = make_deliveries(spark, files, first_id)
        exclusions = make_exclusion_list(spark)
        return collect_sorted_tuples(
            replay_deliveries(
                replayer, deliveries, exclusions, 2, configured=configured
            )
        )

    file_statuses = replay(1)
    assert [row[:5] for row in file_statuses] == [
        ("a.csv.gz", 2, "replayed", 2, 2),
        ("b.csv", 4, "nothing_to_replay", 1, 0),
        ("c.csv", 5, "empty", 0, 0),
        ("d.csv", 6, "malformed", 0, 0),
        ("e.tbz2", None, "unreadable", None, 0),
        ("f.csv", None, "not_configured", None, 0),
        ("g.csv", None, "missing", None, 0),
    ]
    assert [row[-1].split(":")[0] for row in file_statuses if row[-1]] == [
        "c.csv is empty",
        "d.csv is corrupt",
        "e.tbz2 is corrupt",
        "f.csv is not a configured file",
        "g.csv is missing",
    ]
    quarantine = LogTable(spark, f"{tmp_path}/log").quarantine()
    assert collect_sorted_tuples(quarantine, "source_file") == [("b.csv",), ("d.csv",)]

    assert replay(101) == file_statuses
    assert read_sent_statements(tmp_path) == [["f"], ["q 'x'"]]
    runs = sorted(
        (run["database_name"], run["executed"]) for run in read_run_records(tmp_path)
    )
    assert runs == [("finance", 1), ("retail", 1)]


def test_replays_session_workload_of_loaded_log_per_database(
    spark, small_dir, tmp_path
):
    file_statuses = replays.replay_shipped_logs(spark, small_dir, str(tmp_path))
    LogTable(spark, f"{tmp_path}/log").read().write.parquet(f"{tmp_path}/loaded")
    sql = f"""
        WITH server_log AS (SELECT * FROM '{tmp_path}/loaded/*.parquet'), {EXCLUSION_MATCH_CTES}
        SELECT database_name, lane, user_name, sql FROM {session_rows()}"""
    results = Replayer(spark, str(tmp_path)).stored("lane int, sql string")
    total = assert_matches_sql(results, small_dir, sql, only_its_columns=True)
    assert (
        sum(
            sum(row)
            for row in collect_sorted_tuples(file_statuses, "succeeded", "failed")
        )
        == total
        > 0
    )
