"""Jobs that extract workloads from the log and compare workload options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import extraction, workload_sizing
from rehearsal.operators.filters import of_database
from rehearsal.operators.rewriting import bind_parameters
from rehearsal.plans.defaults import (
    DATABASE,
    DISTINCT_LANES,
    SESSION_LANES,
    read_exclusions,
    read_replayable,
)
from rehearsal.schemas import COMMAND_KEYS
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.tables import read_table
from rehearsal.sources.workloads import stage_workload


def _stage(workload: DataFrame, output: str | None) -> DataFrame:
    return stage_workload(
        workload, output or new_scratch_path(workload.sparkSession, "workload")
    )


def _extract_session_statements(
    spark: SparkSession, data_dir: str, database: str
) -> DataFrame:
    records = read_replayable(spark, data_dir, database)
    return extraction.session_statements(records, read_exclusions(spark, data_dir))


def _extract_distinct_statements(
    spark: SparkSession, data_dir: str, database: str
) -> DataFrame:
    records = read_replayable(spark, data_dir, database)
    return extraction.distinct_statements(records, read_exclusions(spark, data_dir))


def bound_statements(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Return each user's distinct statements for a database, with parameters bound."""
    bound_df = bind_parameters(_extract_distinct_statements(spark, data_dir, database))
    return bound_df.select(*extraction.STATEMENT_KEY, "statement")


def replayable_records(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Return a database's log records that contain a replayable statement."""
    return read_replayable(spark, data_dir, database).select(
        "event_time",
        "user_name",
        "database_name",
        *COMMAND_KEYS,
        "event_message",
        "event_detail",
        "debug_query_string",
    )


def workload_session(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
    strict: bool = False,
) -> DataFrame:
    """Stage all of a database's commands and parameters, assigned to lanes in replay order."""
    records = read_replayable(spark, data_dir, database, strict)
    exclusions = read_exclusions(spark, data_dir)
    return _stage(
        extraction.build_session_workload(records, exclusions, lanes, strict), output
    )


def workload_session_strict(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run ``workload_session`` with one row per command, separating sessions that reuse an ID."""
    return workload_session(spark, data_dir, strict=True, **options)


def workload_distinct(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = DISTINCT_LANES,
) -> DataFrame:
    """Stage each user's distinct statements, with one binding each, round-robin across lanes."""
    statements = _extract_distinct_statements(spark, data_dir, database)
    return _stage(extraction.assign_lanes_round_robin(statements, lanes), output).drop(
        "position"
    )


def workload_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = DISTINCT_LANES,
    per_template: int = 3,
) -> DataFrame:
    """Stage a sample stratified by template, with weights to extrapolate to the full workload."""
    statements = _extract_distinct_statements(spark, data_dir, database)
    sample = workload_sizing.stratified_sample(statements, per_template)
    return _stage(extraction.assign_lanes_by_hash(sample, lanes), output).select(
        "template", "pick", "user_name", "sql", "event_detail", "population", "weight"
    )


def unreplayed_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = DISTINCT_LANES,
) -> DataFrame:
    """Stage the logged statements that have not been replayed in any stored run."""
    results = of_database(read_table(spark, data_dir, "replay_results"), database)
    statements = _extract_distinct_statements(spark, data_dir, database)
    unreplayed_df = workload_sizing.untried_statements(statements, results)
    staged_df = _stage(extraction.assign_lanes_by_hash(unreplayed_df, lanes), output)
    return staged_df.select("user_name", "sql", "statement", "template_tried")


def replay_mode_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session and distinct workload sizes per database to help choose a replay mode."""
    records = read_replayable(spark, data_dir, None)
    return workload_sizing.mode_savings(records, read_exclusions(spark, data_dir))


def prepared_binding_coverage(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Measure the share of each prepared statement's uses covered by its distinct-mode binding."""
    return workload_sizing.binding_coverage(read_replayable(spark, data_dir, database))


def lane_balance(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    lane_counts: Sequence[int] = (5, 10, 20, 40, 80),
) -> DataFrame:
    """Report the session workload's skew and estimated speedup for each lane count."""
    return workload_sizing.lane_balance(
        _extract_session_statements(spark, data_dir, database), lane_counts
    )


def lane_rebalance(
    spark: SparkSession,
    data_dir: str,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
) -> DataFrame:
    """Assign whole sessions to lanes by size, so that a large session gets a dedicated lane."""
    return workload_sizing.rebalance_lanes(
        _extract_session_statements(spark, data_dir, database), lanes
    )
