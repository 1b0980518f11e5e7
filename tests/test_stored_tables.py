"""Stored table consistency across interruptions, retries and repeated loads."""

import csv
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from rehearsal.operators.registries import OutcomeRegistry, StatementRegistry
from rehearsal.plans import exclusions, reports
from rehearsal.sources import spool
from rehearsal.sources.exclusion_files import read_pattern_file
from rehearsal.sources.folders import materialize, scratch_scope, get_shared_root
from rehearsal.sources.merged_table import MergedTable
from rehearsal.sources.reports import export_error_summaries
from rehearsal.sources.results import ResultTable
from rehearsal.sources.table_store import CommitConflict, TableStore
from rehearsal.sources.workloads import read_workload, stage_workload
from tests.support import collect_dicts, make_df, record, collect_sorted_tuples

FIRST = datetime(2025, 2, 3, 8)
SECOND = datetime(2025, 2, 4, 8)


def outcome(sequence, run_timestamp, **fields):
    return {
        "sequence": sequence,
        "run_timestamp": run_timestamp,
        "statement": "q",
    } | fields


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.commit("first") as commit:
        commit.append("a", spark.range(1))
        assert store.read("a", "id bigint").count() == 0
    with pytest.raises(KeyboardInterrupt), store.commit("stopped") as commit:
        commit.replace("a", spark.range(5, 6))
        commit.append("b", spark.range(1))
        raise KeyboardInterrupt
    with store.commit() as commit:
        commit.append("a", spark.range(1, 2))

    assert collect_sorted_tuples(store.read("a")) == [(0,), (1,)]
    assert [folder.rpartition(".")[2] for folder in store.retired_folders("a")] == [
        "replace"
    ]
    assert store.has_commit("first") and not store.has_commit("stopped")
    with pytest.raises(FileNotFoundError):
        store.read("b")


def test_restaging_replaces_snapshot_without_affecting_existing_readers(
    spark, tmp_path
):
    old_snapshot_df = stage_workload(spark.range(3), str(tmp_path))
    stage_workload(spark.range(1), str(tmp_path))
    assert (read_workload(spark, str(tmp_path)).count(), old_snapshot_df.count()) == (
        1,
        3,
    )


def test_merged_table_compaction_preserves_rows(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, str(tmp_path), sum_by_id, max_parts=2)
    part_counts = []
    for size in (1, 2, 3, 4):
        table.merge(spark.range(size).withColumn("n", lit(1).cast("bigint")))
        part_counts.append(len(table.store.live_folders("rows")))
    assert part_counts == [1, 2, 1, 2]
    assert collect_sorted_tuples(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]


def test_small_loads_do_not_rewrite_a_large_table(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda df: df.distinct(), max_parts=2)
    table.merge(spark.range(200_000))
    for load_index in range(10):
        table.merge(spark.range(-10 * load_index - 10, -10 * load_index))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("rows/*/*.parquet")
    )
    assert table.read().count() == 200_100 <= rows_written < 200_500
    assert len(table.store.live_folders("rows")) <= 3


def test_later_concurrent_commit_raises_conflict(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    concurrent_store = TableStore(spark, str(tmp_path))
    with pytest.raises(
        CommitConflict
    ), store.commit() as outer, concurrent_store.commit() as inner:
        outer.append("a", spark.range(1))
        inner.append("a", spark.range(5, 6))
    assert collect_sorted_tuples(store.read("a")) == [(5,)]


def test_concurrent_appends_get_unique_sequence_numbers(spark, tmp_path, monkeypatch):
    table = ResultTable(spark, str(tmp_path))
    concurrent_table = ResultTable(spark, str(tmp_path))
    results_df = make_df(spark, "replay_results", [outcome(0, FIRST)]).drop("sequence")

    def simulate_concurrent_append():
        monkeypatch.undo()
        concurrent_table.append(results_df, ["statement"])
        return 0

    monkeypatch.setattr(table, "last_sequence", simulate_concurrent_append)
    assert collect_sorted_tuples(
        table.append(results_df, ["statement"]), "sequence"
    ) == [(2,)]
    assert collect_sorted_tuples(concurrent_table.read(), "sequence") == [(1,), (2,)]


def test_scratch_scope_deletes_materialized_data_unless_outlast_scope_is_set(spark):
    with scratch_scope():
        scoped_df = materialize(spark.range(2))
        retained_df = materialize(scoped_df, outlast_scope=True)
    assert collect_sorted_tuples(retained_df) == [(0,), (1,)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()


def test_sequence_continues_across_loads_and_restarts_after_reset(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    initial_df = make_df(spark, "replay_results", [outcome(40, FIRST)])
    new_df = make_df(spark, "replay_results", [outcome(0, SECOND)] * 2).drop("sequence")
    assert not table.exists()
    table.create(initial_df)
    table.create()
    table.append(new_df.filter("false"), ["statement"])
    table.append(new_df, ["statement"])
    assert collect_sorted_tuples(table.read(), "sequence") == [(40,), (41,), (42,)]
    assert {path.name for path in tmp_path.glob("results/*/run_id=*")} == {
        "run_id=20250203-080000",
        "run_id=20250204-080000",
    }
    table.reset()
    assert table.exists() and table.read().count() == 0
    assert collect_sorted_tuples(table.append(new_df, ["statement"]), "sequence") == [
        (1,),
        (2,),
    ]


def test_reloading_spool_file_ingests_only_new_records(spark, tmp_path):
    # The second record is intentionally truncated.
    records = ['~~~"one"~~~~~', '~~~"cut', '~~~"three"~~~~~']
    rows = [
        {"spool_file": "f", "record_no": n, "raw_record": r}
        for n, r in enumerate(records)
    ]
    table = ResultTable(spark, str(tmp_path))

    def load(count):
        return spool.load_spool(
            make_df(spark, "result_spool", rows[:count]), table
        ).count()

    assert [load(2), load(2), load(3)] == [1, 0, 1]
    assert collect_sorted_tuples(table.read(), "sequence", "statement") == [
        (1, "one"),
        (2, "three"),
    ]
    assert collect_sorted_tuples(spool.error_log(table), "record_no", "reason") == [
        (1, "quoting")
    ]
    table.reset()
    assert spool.error_log(table).count() == 0
    assert load(3) == 2


def test_failed_merge_leaves_registry_and_file_list_unchanged(spark, tmp_path):
    registry = StatementRegistry(spark, f"{tmp_path}/registry")
    rows = [
        record("q", log_file="b"),
        record("q", log_file="a"),
        record("q", log_file="a"),
    ]
    make_df(spark, "server_log", rows).write.parquet(f"{tmp_path}/log")
    log_df = spark.read.parquet(f"{tmp_path}/log")
    registry.merge(log_df.filter("log_file = 'b'"))
    with pytest.raises(Exception, match="stopped"):
        registry.merge(
            log_df.withColumn("user_name", raise_error("stopped").cast("string"))
        )
    assert collect_sorted_tuples(registry.files()) == [("b",)]
    assert collect_sorted_tuples(registry.read(), "records") == [(1,)]
    registry.merge(log_df)
    assert collect_sorted_tuples(
        registry.read(), "first_file", "last_file", "records"
    ) == [("a", "b", 3)]


def test_outcome_registry_merges_late_duplicate_and_partial_runs(spark, tmp_path):
    registry = OutcomeRegistry(spark, str(tmp_path))
    latest = outcome(2, SECOND, success=None)
    same_run = outcome(1, SECOND, success="True")
    for row in (latest, outcome(9, FIRST, success="False"), same_run, latest):
        registry.merge(make_df(spark, "replay_results", [row]))
    assert collect_sorted_tuples(registry.read(), "sequence", "success", "runs") == [
        (2, None, 2)
    ]


def test_exports_one_ranked_summary_file_per_run(spark, awkward_dir, tmp_path):
    def read_export(run_id):
        (path,) = tmp_path.glob(f"run_id={run_id}/*.csv")
        with path.open(newline="") as csv_file:
            return list(csv.reader(csv_file))

    ranked = collect_dicts(
        reports.error_summary_export(spark, awkward_dir, str(tmp_path))
    )
    undated = sorted(
        (r for r in ranked if r["run_timestamp"] is None), key=lambda r: r["position"]
    )
    expected = [[row["signature"] or "", str(row["failures"])] for row in undated]
    assert read_export("unknown") == expected

    schema = "run_id string, signature string, failures bigint"
    summary_df = make_df(spark, schema, [("20250101-000000", " x ", 1)])
    export_error_summaries(summary_df, str(tmp_path), summary_df)
    assert read_export("20250101-000000") == [[" x ", "1"]]
    export_error_summaries(summary_df.filter("false"), str(tmp_path), summary_df)
    assert read_export("20250101-000000") == []
    assert read_export("unknown") == expected


def test_exclusion_proposals_can_be_read_as_pattern_file(spark, small_dir, tmp_path):
    proposals_df = exclusions.exclusion_pattern_proposals(
        spark, small_dir, f"{tmp_path}/new"
    )
    assert collect_sorted_tuples(
        read_pattern_file(spark, f"{tmp_path}/new")
    ) == collect_sorted_tuples(proposals_df, "query_pattern")


def test_cluster_session_requires_checkpoint_dir():
    def make_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_root(make_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session({}))


def test_local_session_falls_back_to_a_single_temp_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert {get_shared_root(session), get_shared_root(session)} == set(
        checkpoint_dirs
    ) and len(checkpoint_dirs) == 1
