"""Streaming behavior with late records, restarts and retried micro-batches."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, udf, xxhash64

from rehearsal.operators.commands import flatten_commands
from rehearsal.plans import streams, streams_sql
from rehearsal.replay.runs import Replayer
from rehearsal.sources.table_store import TableStore
from rehearsal.sources.tables import read_table
from rehearsal.streaming import summaries
from rehearsal.streaming.backfill import backfill
from rehearsal.streaming.batches import catch_up, foreach_batch_idempotent
from rehearsal.streaming.replay import replay_new_statements
from tests.support import (
    assert_matches_sql,
    make_exclusion_list,
    make_df,
    record,
    collect_sorted_tuples,
)


def at(time, **fields):
    return record("q", event_time=f"2025-03-03 {time} UTC", **fields)


def append_and_run_stream(spark, folder, job, *records):
    """Append records to the stream source and restart the job to process them."""
    log_df = make_df(spark, "server_log", records)
    backfill(log_df, lit(0), str(folder), job)
    return log_df


def update(spark, folder, summary, *records):
    log_df = append_and_run_stream(
        spark, folder, lambda stream: summary.writer(stream, str(folder)), *records
    )
    return summary.read(log_df, str(folder))


def test_late_record_merges_adjacent_bursts(spark, tmp_path):
    burst_summary = summaries.activity_burst_summary(30)
    initial_records = [
        at("10:00:00.000000"),
        at("11:00:00.000000"),
        at("11:30:00.000001"),
    ]
    assert update(spark, tmp_path, burst_summary, *initial_records).count() == 3
    merged_df = update(spark, tmp_path, burst_summary, at("10:30:00.000000"))
    assert collect_sorted_tuples(merged_df, "first_at", "records") == [
        (datetime(2025, 3, 3, 10), 3),
        (datetime(2025, 3, 3, 11, 30, 0, 1), 1),
    ]


def test_late_record_updates_command_summary(spark, tmp_path):
    def update_commands(*records):
        summary_df = update(spark, tmp_path, summaries.command_summary(), *records)
        return collect_sorted_tuples(
            flatten_commands(summary_df), "started_at", "duration_us", "failed"
        )

    error_record = at("10:05:00.000000", event_severity="ERROR")
    assert update_commands(error_record) == [(datetime(2025, 3, 3, 10, 5), None, True)]
    duration_record = at("10:06:00.000000", event_message="duration: 1.250 ms")
    assert update_commands(duration_record, at("10:00:00.000000"), duration_record) == [
        (datetime(2025, 3, 3, 10), 1250, True)
    ]


@pytest.mark.parametrize(
    ("summary", "sql"),
    [
        (summaries.activity_burst_summary(30), streams_sql.STREAM_ACTIVITY_BURSTS),
        (summaries.hourly_volume_summary(), streams_sql.STREAM_LOG_VOLUME),
    ],
    ids=["bursts", "volume"],
)
def test_summary_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, summary, sql
):
    log_df = read_table(spark, awkward_dir, "server_log")
    folder = str(tmp_path)
    arrival_hash = xxhash64("event_time", "event_message")
    backfill(
        log_df,
        arrival_hash,
        folder,
        lambda stream: summary.writer(stream, folder),
        shipments=3,
    )
    assert_matches_sql(summary.read(log_df, folder), awkward_dir, sql)


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_batch_is_committed_exactly_once_despite_crash(
    spark, tmp_path, crash_after_commit
):
    spark.range(3).write.parquet(f"{tmp_path}/inbox")
    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/inbox")
    store = TableStore(spark, f"{tmp_path}/store")

    def append_batch(batch_df, label):
        with store.commit(label) as commit:
            commit.append("rows", batch_df)

    def simulate_crash(batch_df, label):
        if crash_after_commit:
            append_batch(batch_df, label)
        raise OSError("crash")

    with pytest.raises(StreamingQueryException):
        catch_up(foreach_batch_idempotent(stream, store, simulate_crash))
    catch_up(foreach_batch_idempotent(stream, store, append_batch))
    assert collect_sorted_tuples(store.read("rows")) == [(0,), (1,), (2,)]


def test_statement_is_replayed_only_when_first_seen(spark, tmp_path):
    replayer = Replayer(spark, str(tmp_path))
    exclusions = make_exclusion_list(spark)

    def job(stream):
        return replay_new_statements(stream, replayer, exclusions, "retail", lanes=2)

    def make_record(value, user):
        return record(
            "SELECT $1", event_detail=f"parameters: $1 = '{value}'", user_name=user
        )

    append_and_run_stream(spark, tmp_path, job, make_record("a", None))
    append_and_run_stream(
        spark, tmp_path, job, make_record("b", None), make_record("c", "ann")
    )
    assert collect_sorted_tuples(replayer.results.read(), "statement", "user_name") == [
        ("EXPLAIN SELECT 'a'", None),
        ("EXPLAIN SELECT 'c'", "ann"),
    ]


def _stop_after_a_batch(writer):
    catch_up(writer)
    raise KeyboardInterrupt


@pytest.mark.parametrize(
    "name",
    [
        "log_ingest_incremental",
        "stream_distinct_workload",
        "stream_command_assembly",
        "stream_error_summary",
        "stream_log_volume",
        "stream_activity_bursts",
        "stream_replay_new_statements",
    ],
)
def test_interrupted_job_restarted_twice_matches_clean_run(
    spark, small_dir, tmp_path, name
):
    job = getattr(streams, name)
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), pytest.MonkeyPatch.context() as patch:
        patch.setattr("rehearsal.streaming.backfill.catch_up", _stop_after_a_batch)
        job(spark, small_dir, str(tmp_path))
    job(spark, small_dir, str(tmp_path))
    result_df = job(spark, small_dir, str(tmp_path))
    assert len(list(tmp_path.glob("inbox/*"))) == 2
    if sql := getattr(streams_sql, name.upper(), None):
        assert assert_matches_sql(result_df, small_dir, sql) > 0
    else:
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            job(spark, small_dir)
        )
    if name == "log_ingest_incremental":
        assert (
            store.read("files").count()
            == read_table(spark, small_dir, "log_deliveries").count()
        )


def test_single_hour_log_is_split_into_two_batches(spark, tmp_path):
    log_df = make_df(spark, "server_log", [record("q", number) for number in range(50)])
    log_df.write.parquet(f"{tmp_path}/server_log.parquet")
    volume_df = streams.stream_log_volume(spark, str(tmp_path), f"{tmp_path}/volume")
    assert collect_sorted_tuples(volume_df, "records") == [(50,)]
    assert TableStore(spark, f"{tmp_path}/volume").has_commit("batch-1")


def test_backfill_reads_only_arrival_column_to_compute_batch_boundaries(
    spark, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)
    batches = []

    @udf("string")
    def to_text(number):
        udf_calls.add(1)
        return str(number)

    def job(stream):
        store = TableStore(spark, f"{tmp_path}/store")
        return foreach_batch_idempotent(
            stream,
            store,
            lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        )

    source_df = spark.range(10, numPartitions=1).withColumn("text", to_text("id"))
    backfill(source_df, col("id") % 2, str(tmp_path), job)
    assert batches == [[(n, str(n)) for n in range(start, 10, 2)] for start in (0, 1)]
    assert udf_calls.value == 10
