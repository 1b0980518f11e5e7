"""Tests for physical plans and for behaviour under data skew and task failures."""

import re
import shutil
import time
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    md5,
    pmod,
    spark_partition_id,
    when,
)

from rehearsal.operators import graphs, relational
from rehearsal.operators.exclusion import MAX_INLINE_PATTERNS
from rehearsal.operators.extraction import build_session_workload
from rehearsal.operators.families import cluster_errors
from rehearsal.operators.relational import null_safe_join, with_group_aggregates
from rehearsal.plans import (
    activity,
    dependencies,
    dependencies_sql,
    exclusions,
    exclusions_sql,
    logs,
    reports,
    statements,
    streams,
    streams_sql,
    workloads,
    workloads_sql,
)
from rehearsal.session import get_task_count, using_settings
from rehearsal.sources.tables import read_table
from tests.support import (
    disable_coalesce_and_broadcast,
    assert_matches_sql,
    make_exclusion_list,
    make_df,
    record,
    stored,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    """Write the small tables as multiple files to mimic the layout of large tables."""
    folder = tmp_path_factory.mktemp("split")
    for name in (
        "server_log",
        "staged_workload",
        "replay_results",
        "exclusion_patterns",
    ):
        df = read_table(spark, small_dir, name).repartition(get_task_count(spark))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_single_file_input_is_repartitioned_for_text_processing(
    spark, small_dir, plan_of
):
    assert "RoundRobinPartitioning" in plan_of(
        activity.statement_templates(spark, small_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(workloads.replayable_records(spark, small_dir))
    assert "EqualTo(database_name,retail)" in plan
    assert re.search("ReadSchema: (.*)", plan)[1].count(":string") == 10
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (statements.rewrite_statements, 0),
        (statements.explain_wrap, 0),
        (statements.explain_escape_audit, 0),
        (workloads.bound_statements, 1),
        (exclusions.exclude_by_pattern, 1),
        (activity.command_history, 1),
        (activity.statement_templates, 1),
        (reports.plan_changes, 1),
        (reports.plan_step_usage, 1),
        (logs.log_quality_audit, 2),
        (activity.session_summary, 3),
    ],
)
def test_text_processing_runs_in_jvm_with_expected_shuffles(
    spark, split_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, split_dir))
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan)) == shuffles
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|NestedLoop|Cartesian", plan
    )


def test_join_distributes_duplicate_rows_across_partitions(spark):
    key = when(pmod("id", lit(2)) == 0, col("id")).alias("key")
    df = spark.range(16_000, numPartitions=16).select(key)
    with disable_coalesce_and_broadcast(spark):
        with_counts = with_group_aggregates(
            df, ["key"], {"n": count("*")}, hot_rows=100
        )
        actual = collect_sorted_tuples(with_counts, "key", "n", spark_partition_id())
    expected = df.withColumn("n", count("*").over(Window.partitionBy("key")))
    assert [row[:2] for row in actual] == collect_sorted_tuples(expected)
    assert len({partition_id for key, _, partition_id in actual if key is None}) > 2


def test_workload_preserves_all_duplicates_of_skewed_command(spark):
    detail = "parameters: $1 = 'a'"
    detail_record = record("hot", 2, event_time=None, event_detail=detail)
    log = make_df(
        spark, "server_log", [record("first", 1), detail_record, record("last", 3)]
    )
    fields = {name: lit(value) for name, value in record("hot", 2).items()}
    duplicates = spark.range(300_000, numPartitions=8).withColumns(fields).drop("id")
    log = log.unionByName(duplicates, allowMissingColumns=True)
    workload = build_session_workload(log, make_exclusion_list(spark), lanes=10)
    positions = workload.groupBy("sql", "event_detail").agg(
        F.min("position"), F.max("position"), count_distinct("position")
    )
    assert collect_sorted_tuples(positions) == [
        ("first", None, 1, 1, 1),
        ("hot", detail, 2, 300_001, 300_000),
        ("last", None, 300_002, 300_002, 1),
    ]


@pytest.fixture(scope="module")
def long_list_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case tables and make the exclusion list too long to inline in a query plan."""
    folder = shutil.copytree(awkward_dir, tmp_path_factory.mktemp("long") / "tables")
    patterns = stored(folder, "exclusion_patterns")
    patterns += [
        {"query_pattern": f"select {n} from %"} for n in range(2 * MAX_INLINE_PATTERNS)
    ]
    pq.write_table(
        pa.Table.from_pylist(patterns), folder / "exclusion_patterns.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (workloads.replay_mode_savings, workloads_sql.REPLAY_MODE_SAVINGS),
        (exclusions.filter_funnel, exclusions_sql.FILTER_FUNNEL),
        (exclusions.exclusion_pattern_hits, exclusions_sql.EXCLUSION_PATTERN_HITS),
        (exclusions.exclusion_near_misses, exclusions_sql.EXCLUSION_NEAR_MISSES),
        (streams.stream_distinct_workload, streams_sql.STREAM_DISTINCT_WORKLOAD),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_when_exclusion_list_requires_join(
    spark, long_list_dir, job, sql
):
    with disable_coalesce_and_broadcast(spark):
        assert_matches_sql(job(spark, long_list_dir), long_list_dir, sql)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (workloads.workload_session, workloads_sql.WORKLOAD_SESSION),
        (
            dependencies.missing_table_downstream,
            dependencies_sql.MISSING_TABLE_DOWNSTREAM,
        ),
        (
            dependencies.session_dependency_groups,
            dependencies_sql.SESSION_DEPENDENCY_GROUPS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_when_broadcast_is_disabled(
    spark, awkward_dir, monkeypatch, job, sql
):
    for module in (relational, graphs):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    with disable_coalesce_and_broadcast(spark):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


def test_join_to_aggregate_allows_aqe_skew_optimization(spark, plan_of):
    key = when(pmod("id", lit(2)) == 0, col("id")).alias("key")
    df = spark.range(40_000, numPartitions=8).select(
        key, md5(F.hex("id")).alias("text")
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with disable_coalesce_and_broadcast(spark), using_settings(spark, skew_settings):
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 40_000
    assert "skew=true" in plan_of(joined)


def test_large_error_cluster_avoids_pairwise_comparison(spark):
    # Synthetic near-duplicate errors; a pairwise comparison would produce 600 million pairs.
    names = ["f_" + "".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    outputs = [
        f"ERROR:  function {n} of {kind} is not known here"
        for n in names
        for kind in "xy"
    ]
    results = make_df(
        spark, "success string, output string", [("False", text) for text in outputs]
    )
    clusters = Counter(
        collect_sorted_tuples(cluster_errors(results), "family", "family_failures")
    )
    assert clusters == {(min(outputs), len(outputs)): len(outputs)}
