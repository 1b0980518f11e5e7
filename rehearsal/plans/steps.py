"""Jobs that run each extraction step separately, to inspect its effect on a log."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import extraction, filters
from rehearsal.plans.defaults import (
    DATABASE,
    DISTINCT_LANES,
    SESSION_LANES,
    read_staged_entries,
    read_exclusions,
    read_replayable,
)
from rehearsal.schemas import COMMAND_KEYS, SESSION
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.tables import read_table
from rehearsal.sources.workloads import read_workload, stage_workload

_RECORD_COLUMNS = (*COMMAND_KEYS, "event_time", "debug_query_string")


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "server_log")
    return log.select(*_RECORD_COLUMNS, "database_name", "event_message")


def filter_database(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Return the log records for one database."""
    return filters.of_database(_read_log(spark, data_dir), database)


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out duration records from the log."""
    return filters.without_durations(_read_log(spark, data_dir))


def filter_prepared_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out prepared INSERT executions from the log."""
    return filters.without_prepared_inserts(_read_log(spark, data_dir))


def filter_transaction_control(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Filter out transaction control statements from the log."""
    return filters.without_transaction_control(_read_log(spark, data_dir), strict)


def command_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's session and command numbers and compute its query length."""
    parsed = extraction.parse_ids(_read_log(spark, data_dir))
    return parsed.select(*COMMAND_KEYS, "session_no", "command_no", "query_length")


def propagate_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each command's parameters to all of its replayable records."""
    records = read_replayable(spark, data_dir, None)
    return extraction.propagate_parameters(
        records.select(*_RECORD_COLUMNS, "event_detail")
    )


def first_record_per_command(
    spark: SparkSession, data_dir: str, strict: bool = True
) -> DataFrame:
    """Return the earliest replayable record for each command."""
    records = read_replayable(spark, data_dir, None)
    return extraction.get_earliest_records(records, strict).select(
        *_RECORD_COLUMNS, "user_name", "event_detail"
    )


def distinct_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayable statements per database and user, without applying exclusions."""
    statements = extraction.distinct_statements(read_replayable(spark, data_dir, None))
    return statements.select(*extraction.STATEMENT_KEY, "event_detail")


def lane_by_session(
    spark: SparkSession, data_dir: str, lanes: int = SESSION_LANES
) -> DataFrame:
    """Assign each session to a lane, as in session mode."""
    sessions = extraction.parse_ids(_read_log(spark, data_dir)).select(
        *SESSION, "session_no"
    )
    return extraction.assign_lanes_by_session(sessions.distinct(), lanes)


def lane_round_robin(
    spark: SparkSession, data_dir: str, lanes: int = DISTINCT_LANES
) -> DataFrame:
    """Assign each database's statements to lanes round-robin, as in distinct mode."""
    records = read_replayable(spark, data_dir, None)
    statements = extraction.distinct_statements(
        records, read_exclusions(spark, data_dir)
    )
    assigned = extraction.assign_lanes_round_robin(statements, lanes, ["database_name"])
    return assigned.select(*extraction.STATEMENT_KEY, "lane", "position", "lane_size")


def lane_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged entry with the number of entries in its lane."""
    entries = extraction.with_lane_size(
        read_staged_entries(spark, data_dir), ["run_timestamp"]
    )
    return entries.select("entry_id", "run_timestamp", "lane", "lane_size")


def replay_order(
    spark: SparkSession, data_dir: str, lanes: int = SESSION_LANES
) -> DataFrame:
    """Compute the strict replay order of each database's commands."""
    partition_cols = ["database_name"]
    records = read_replayable(spark, data_dir, None, strict=True)
    statements = extraction.session_statements(
        records, read_exclusions(spark, data_dir), True, partition_cols
    )
    ordered = extraction.order_lanes(
        extraction.assign_lanes_by_session(statements, lanes), True, partition_cols
    )
    return ordered.select(
        *partition_cols, "lane", "position", *extraction.WORKLOAD_SESSION, "command_no"
    )


def workload_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the staged statements to a snapshot and read it back as a later run would."""
    output = output or new_scratch_path(spark, "workload")
    stage_workload(read_staged_entries(spark, data_dir), output)
    return read_workload(spark, output)
