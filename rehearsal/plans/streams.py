"""Jobs that backfill streaming tables from historical data, restarting the query between batches.

Each returns the stored table, which the same stream can then keep up to date from live input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, unix_date, zeroifnull

from rehearsal.functions.log_fields import parse_event_time, log_file_day
from rehearsal.operators.commands import flatten_commands
from rehearsal.operators.outcomes import is_success
from rehearsal.plans.defaults import (
    DATABASE,
    TARGET,
    get_cluster_lane_count,
    open_replayer,
    read_exclusions,
)
from rehearsal.replay.targets import Target
from rehearsal.schemas import COMMAND_KEYS
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.log_files import LogTable
from rehearsal.sources.tables import read_table
from rehearsal.streaming import summaries
from rehearsal.streaming.backfill import backfill
from rehearsal.streaming.ingest import ingest
from rehearsal.streaming.replay import replay_new_statements, read_stored_outcomes

# Columns that determine whether a record is replayable and which statement to replay.
_STATEMENT_FIELDS = ("user_name", "event_message", "event_detail", "debug_query_string")


def _read_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    log = read_table(spark, data_dir, "server_log")
    return log.select("log_file", "event_time", "database_name", *columns)


def _log_arrival_key() -> Column:
    """Build an arrival key that orders records by log file date, then by event hour."""
    day = unix_date(log_file_day().try_cast("date"))
    return zeroifnull(day) * 24 + zeroifnull(hour(parse_event_time()))


def _summarize(
    summary: summaries.Summary, df: DataFrame, arrival_key: Column, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(df.sparkSession, "summary")
    backfill(df, arrival_key, output, lambda stream: summary.writer(stream, output))
    return summary.read(df, output)


def log_ingest_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest deliveries incrementally and summarize the log table by file, database and delivery."""
    deliveries = read_table(spark, data_dir, "log_deliveries")
    output = output or new_scratch_path(spark, "log")
    table = LogTable(spark, output)
    backfill(
        deliveries, col("delivery_id"), output, lambda stream: ingest(stream, table)
    )
    return (
        table.records()
        .groupBy("source_file", "database_name", "delivery_id")
        .agg(
            count("*").alias("records"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def stream_distinct_workload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain each database's deduplicated workload."""
    summary = summaries.distinct_workload_summary(read_exclusions(spark, data_dir))
    return _summarize(
        summary,
        _read_log(spark, data_dir, *_STATEMENT_FIELDS),
        _log_arrival_key(),
        output,
    )


def stream_command_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match statements with their durations and errors across micro-batches."""
    fields = ("user_name", "event_severity", "event_message", "debug_query_string")
    log = _read_log(spark, data_dir, *COMMAND_KEYS, *fields)
    commands = _summarize(summaries.command_summary(), log, _log_arrival_key(), output)
    return flatten_commands(commands).select(
        *COMMAND_KEYS, "sql", "started_at", "duration_us", "failed"
    )


def stream_error_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count failures by run and error signature as results arrive."""
    results = read_table(spark, data_dir, "replay_results").select(
        "sequence", "run_timestamp", "success", "output", "timestamp_start"
    )
    return _summarize(summaries.error_summary(), results, col("sequence"), output)


def stream_log_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track hourly log volume and error counts, for monitoring once full logging is enabled."""
    log = _read_log(spark, data_dir, "event_severity", *_STATEMENT_FIELDS)
    return _summarize(
        summaries.hourly_volume_summary(), log, _log_arrival_key(), output
    )


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_minutes: int = 30,
) -> DataFrame:
    """Sessionize each user's activity into bursts to identify busy periods worth replaying."""
    log = _read_log(spark, data_dir, "user_name", "debug_query_string")
    return _summarize(
        summaries.activity_burst_summary(idle_minutes), log, _log_arrival_key(), output
    )


def stream_replay_new_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """Replay each distinct statement when it is first seen."""
    replayer = open_replayer(spark, data_dir, output, target)
    exclusions, lanes = read_exclusions(
        spark, data_dir
    ), lanes or get_cluster_lane_count(spark)
    backfill(
        _read_log(spark, data_dir, *_STATEMENT_FIELDS),
        _log_arrival_key(),
        replayer.folder,
        lambda stream: replay_new_statements(
            stream, replayer, exclusions, database, lanes
        ),
    )
    return read_stored_outcomes(replayer).select(
        "user_name", "sql", "query_length", "statement", is_success().alias("success")
    )
