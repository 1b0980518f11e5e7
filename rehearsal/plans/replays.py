"""Jobs that replay statements against a target.

Each job returns persisted results, so evaluating its DataFrame does not re-execute any statements.
"""

import logging
from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from rehearsal.operators import extraction, outcomes
from rehearsal.operators.commands import command_history
from rehearsal.operators.failures import summarize_failure_classes
from rehearsal.operators.filters import of_database, filter_replayable
from rehearsal.operators.lineage import dependency_groups
from rehearsal.operators.workload_sizing import lanes_by_dependency
from rehearsal.plans.defaults import (
    DATABASE,
    DISTINCT_LANES,
    SESSION_LANES,
    TARGET,
    get_cluster_lane_count,
    open_replayer,
    read_staged_entries,
    read_exclusions,
    read_replayable,
)
from rehearsal.replay import staged
from rehearsal.replay.configured import PipelineSteps, run_pipeline
from rehearsal.replay.execution import Lanes
from rehearsal.replay.monitor import LaneState
from rehearsal.replay.runs import LanesFailedError
from rehearsal.replay.shipped import replay_deliveries
from rehearsal.replay.targets import Settings, Target
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.tables import read_table, table_path


def _select_with_success_flag(results: DataFrame, *columns: str) -> DataFrame:
    return results.withColumn("success", outcomes.is_success()).select(*columns)


def _replay_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    target: Target,
    reset: bool,
    **run
) -> DataFrame:
    replayer = open_replayer(spark, data_dir, output, target)
    if reset:
        replayer.results.reset()
    log = read_table(spark, data_dir, "server_log")
    return replayer.run(log, read_exclusions(spark, data_dir), **run)


def replay_session_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
    target: Target = TARGET,
    reset: bool = False,
) -> DataFrame:
    """Replay every logged command of a database in order, then store and report the outcomes."""
    results = _replay_log(
        spark,
        data_dir,
        output,
        target,
        reset,
        database=database,
        mode="session",
        lanes=lanes,
    )
    return _select_with_success_flag(
        results,
        "lane",
        "position",
        "user_name",
        "statement",
        "query_length",
        "success",
        "output",
    )


def replay_distinct_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = DISTINCT_LANES,
    target: Target = TARGET,
    reset: bool = False,
) -> DataFrame:
    """Replay each user's distinct statements once, with the optimizer and standard strings off."""
    settings = Settings(optimizer_on=False, standard_strings_on=False)
    run_options = {
        "database": database,
        "mode": "distinct",
        "lanes": lanes,
        "settings": settings,
    }
    results = _replay_log(spark, data_dir, output, target, reset, **run_options)
    return _select_with_success_flag(
        results,
        "user_name",
        "sql",
        "statement",
        "query_length",
        "lane",
        "success",
        "output",
    )


def replay_isolated_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
    target: Target = TARGET,
    reset: bool = False,
) -> DataFrame:
    """Replay in strict mode, with a separate connection for each session."""
    run_options = {
        "database": database,
        "mode": "session",
        "lanes": lanes,
        "strict": True,
    }
    results = _replay_log(spark, data_dir, output, target, reset, **run_options)
    return _select_with_success_flag(
        results,
        "lane",
        "position",
        "session_no",
        "command_no",
        "statement",
        "success",
        "output",
    )


def replay_grouped_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
    target: Target = TARGET,
) -> DataFrame:
    """Replay isolated sessions in balanced lanes, assigning dependent sessions to the same lane.

    This avoids spurious failures on tables that another lane has not created yet.
    """
    log = of_database(read_table(spark, data_dir, "server_log"), database)
    statements = extraction.session_statements(
        filter_replayable(log, strict=True),
        read_exclusions(spark, data_dir),
        strict=True,
    )
    assigned_statements = lanes_by_dependency(
        statements, dependency_groups(command_history(log)), lanes
    )
    replayer = open_replayer(spark, data_dir, output, target)
    workload = replayer.stage(
        extraction.order_lanes(assigned_statements, strict=True, max_lanes=lanes)
    )
    layout = Lanes(lanes, session=extraction.WORKLOAD_SESSION)
    results = replayer.run_workload(
        workload, layout, strict=True, database_name=database
    )
    return _select_with_success_flag(
        results,
        "lane",
        "position",
        "session_no",
        "command_no",
        "statement",
        "success",
        "output",
    )


def replay_and_rank_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = DISTINCT_LANES,
    target: Target = TARGET,
) -> DataFrame:
    """Run a strict distinct replay as a quick compatibility check and summarize failure classes."""
    run_options = {
        "database": database,
        "mode": "distinct",
        "lanes": lanes,
        "strict": True,
    }
    results = _replay_log(spark, data_dir, output, target, False, **run_options)
    return summarize_failure_classes(results)


def replay_from_configs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
    declare_log: bool = True,
    reload_patterns: bool = True,
    reset_results: bool = False,
    replay: bool = True,
) -> DataFrame:
    """Run every pending configuration, rejecting those with invalid settings or a missing log."""
    steps = PipelineSteps(
        reset_results=reset_results,
        declare_log=table_path(data_dir, "server_log") if declare_log else None,
        reload_patterns=(
            table_path(data_dir, "exclusion_patterns") if reload_patterns else None
        ),
        replay=replay,
    )
    pending_configs = read_table(spark, data_dir, "run_configs").filter(
        isnull("run_timestamp")
    )
    replayer = open_replayer(spark, data_dir, output, target)
    return run_pipeline(pending_configs, steps, replayer.folder, replayer).drop(
        "faults", "reason"
    )


def replay_shipped_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lanes: int = SESSION_LANES,
    target: Target = TARGET,
    configured: Collection[str] | None = None,
) -> DataFrame:
    """Replay all databases directly from the delivered log files and return a per-file report."""
    replayer = open_replayer(spark, data_dir, output, target)
    deliveries = read_table(spark, data_dir, "log_deliveries")
    exclusions = read_exclusions(spark, data_dir)
    file_report = replay_deliveries(
        replayer, deliveries, exclusions, lanes, configured=configured
    )
    return file_report.drop("refusal")


def _inject_failure_halfway(state: LaneState, lane: int) -> None:
    if state.lane == lane and state.done == state.planned // 2:
        raise RuntimeError("this worker was stopped for a drill")


def replay_monitored_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
    lanes: int = SESSION_LANES,
    target: Target = TARGET,
) -> DataFrame:
    """Simulate a worker failure halfway through a session run's first lane, then resume the run.

    Returns the lane progress reports from both attempts. Each lane is persisted when it completes,
    and the second attempt relies only on the state persisted by the first.
    """
    output = output or new_scratch_path(spark, "replay")
    create_replayer = partial(
        open_replayer, spark, data_dir, output, target, lanes_per_wave=1
    )
    records = read_replayable(spark, data_dir, database)
    exclusions = read_exclusions(spark, data_dir)
    workload = create_replayer().stage(
        extraction.build_session_workload(records, exclusions, lanes)
    )
    failing_replayer = create_replayer(
        guard=partial(
            _inject_failure_halfway, lane=workload.agg(F.min("lane")).first()[0]
        )
    )
    try:
        failing_replayer.run_workload(
            workload, Lanes(lanes), database_name=database, mode="session"
        )
    except LanesFailedError as error:
        logging.getLogger(__name__).warning("attempt 1 lost %s", "; ".join(error.lanes))
        create_replayer().resume()
    reports = create_replayer().lane_reports()
    return reports.select(
        "attempt", "lane", "done", "planned", "fraction", "failed", "reported_at"
    )


def replay_staged_workload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """Execute the staged statements without EXPLAIN, recording their output and timestamps."""
    replayer = open_replayer(spark, data_dir, output, target)
    results = staged.replay_entries(replayer, read_staged_entries(spark, data_dir))
    return _select_with_success_flag(
        results,
        "entry_id",
        "statement",
        "success",
        "output",
        "timestamp_start",
        "timestamp_end",
    )


def explain_staged_workload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """Replay the staged statements in EXPLAIN mode, each in its original run and lane."""
    replayer = open_replayer(spark, data_dir, output, target)
    results = staged.replay_entries(
        replayer, read_staged_entries(spark, data_dir), explain=True
    )
    return _select_with_success_flag(
        results, "entry_id", "lane", "statement", "success", "output"
    )


def staged_answer_mix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """Execute the staged statements and count the response types for each statement type."""
    replayer = open_replayer(spark, data_dir, output, target)
    return outcomes.count_response_types(
        staged.replay_entries(replayer, read_staged_entries(spark, data_dir))
    )


def replay_with_own_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """EXPLAIN each stopped run's staged statements with that run's settings and count outcomes."""
    configs = read_table(spark, data_dir, "run_configs")
    entries = staged.with_run_settings(read_staged_entries(spark, data_dir), configs)
    replayer = open_replayer(spark, data_dir, output, target)
    results = staged.replay_entries(replayer, entries, explain=True)
    return outcomes.compute_run_statistics(
        results, ["run_timestamp", "settings"]
    ).select("run_timestamp", "settings.*", "executed", "succeeded", "failed")


def replay_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Target = TARGET,
    lanes_per_wave: int | None = None,
) -> DataFrame:
    """Simulate a restart: EXPLAIN the staged statements, stop after one wave of lanes, and resume.

    By default, the first wave has as many lanes as can run concurrently, capped at half of the
    total. The second attempt runs all remaining lanes without pausing.
    """
    output = output or new_scratch_path(spark, "replay")
    entries = read_staged_entries(spark, data_dir)
    half_lane_count = max(1, staged.count_lanes(entries) // 2)
    wave_size = lanes_per_wave or min(half_lane_count, get_cluster_lane_count(spark))

    def start_attempt() -> Iterator[DataFrame]:
        replayer = open_replayer(spark, data_dir, output, target)
        return staged.resume_entries(replayer, entries, wave_size, pause_once=True)

    next(start_attempt(), None)
    list(start_attempt())
    results = staged.read_entry_outcomes(open_replayer(spark, data_dir, output, target))
    return _select_with_success_flag(
        results, "entry_id", "statement", "success", "attempt"
    )


def replay_failed_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lanes: int | None = None,
    target: Target = TARGET,
) -> DataFrame:
    """After a fix to the target, replay only the statements whose latest outcome was a failure."""
    replayer = open_replayer(spark, data_dir, output, target)
    lanes = lanes or get_cluster_lane_count(spark)
    results = staged.replay_failures(
        replayer, read_table(spark, data_dir, "replay_results"), lanes
    )
    return _select_with_success_flag(
        results,
        "database_name",
        "user_name",
        "statement",
        "previous_sequence",
        "success",
        "output",
    )
