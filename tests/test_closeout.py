"""Tests for concurrent appends to the result table and the files written when finalizing runs."""

import json
from datetime import datetime
from itertools import pairwise

import pytest

from rehearsal.plans import stored_tables
from rehearsal.replay.closeout import finalize_runs
from rehearsal.sources import results as result_tables
from rehearsal.sources.results import ResultTable, with_serial_number
from tests.support import assert_matches_sql, make_df, collect_sorted_tuples

FIRST = datetime(2025, 2, 3, 8)
SECOND = datetime(2025, 2, 4, 8)


def statements(spark, *sql_texts):
    return make_df(
        spark, "replay_results", [{"statement": sql} for sql in sql_texts]
    ).drop("sequence")


@pytest.fixture
def meanwhile(monkeypatch):
    """Run a callback after the next append allocates its sequence numbers but before it writes."""

    def register_callback(callback):
        def write_after_callback(*args):
            monkeypatch.undo()
            callback()
            return result_tables._write_after(*args)

        monkeypatch.setattr(result_tables, "_write_after", write_after_callback)

    return register_callback


def test_append_writes_rows_once_despite_concurrent_commit(spark, tmp_path, meanwhile):
    table = ResultTable(spark, str(tmp_path))
    concurrent_table = ResultTable(spark, str(tmp_path))

    def bulk_load():
        with concurrent_table.store.commit() as commit:
            concurrent_table.write(
                commit, with_serial_number(statements(spark, "c"), ["statement"])
            )
        assert collect_sorted_tuples(concurrent_table.read(), "statement") == [("c",)]

    meanwhile(bulk_load)
    table.append(statements(spark, "a", "b"), ["statement"])
    table.append(statements(spark, "d"), ["statement"])
    assert collect_sorted_tuples(table.read(), "sequence", "statement") == list(
        enumerate("abcd", start=1)
    )
    assert table.store.retired_folders("results") == []


def test_append_reallocates_sequence_numbers_after_concurrent_reset(
    spark, tmp_path, meanwhile
):
    table = ResultTable(spark, str(tmp_path))
    table.append(statements(spark, "old"), ["statement"])
    meanwhile(ResultTable(spark, str(tmp_path)).reset)
    table.append(statements(spark, "new"), ["statement"])
    assert collect_sorted_tuples(table.read(), "sequence", "statement") == [(1, "new")]


def test_concurrent_writers_store_every_row_once_and_in_order(spark, awkward_dir):
    results_df = stored_tables.result_concurrent_append(spark, awkward_dir)
    sql = "SELECT * RENAME (sequence AS source_sequence) FROM replay_results"
    row_count = assert_matches_sql(results_df.drop("sequence"), awkward_dir, sql)
    rows = collect_sorted_tuples(
        results_df, "run_timestamp", "source_sequence", "sequence"
    )
    assert len({row[2] for row in rows if row[2] > 0}) == row_count
    assert all(a[2] < b[2] for a, b in pairwise(rows) if a[0] == b[0])


def test_finalize_runs_writes_and_overwrites_files_for_each_run(spark, tmp_path):
    configs_df = make_df(
        spark, "run_configs", [("b.ini", SECOND), ("a.ini", SECOND), ("c.ini", None)]
    )
    # A synthetic truncated record.
    spool_df = make_df(
        spark, "result_spool", [("lane0", 1, FIRST, 0, "20250203  08:00:00~")]
    )

    def finalize_and_read_error_summaries(success):
        row = {"run_timestamp": FIRST, "success": success, "output": "boom"}
        finalize_runs(
            make_df(spark, "replay_results", [row, row]),
            spool_df,
            configs_df,
            str(tmp_path),
        )
        return [path.read_text() for path in sorted(tmp_path.glob("errors/*/*.csv"))]

    assert finalize_and_read_error_summaries("False") == ["boom,2\n", ""]
    assert finalize_and_read_error_summaries("True") == ["", ""]
    report_paths = sorted(tmp_path.glob("runs/*/*.json"))
    first_report, second_report = (
        json.loads(path.read_text()) for path in report_paths
    )
    assert (first_report["succeeded"], first_report["rejected"]) == (2, 1)
    rejected_df = spark.read.parquet(first_report["rejected_records"])
    assert collect_sorted_tuples(rejected_df, "spool_file", "reason") == [
        ("lane0", "field_count")
    ]
    assert (second_report["config_name"], second_report["executed"]) == ("a.ini", 0)
