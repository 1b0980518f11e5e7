"""Execute a table of run configurations as an unattended batch.

All valid configurations are replayed together: the log is joined to them, and each row carries its
run's lane count and settings. This avoids rescanning the log for each configuration.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    when,
)

from rehearsal.operators import extraction
from rehearsal.operators.configs import validate_configs
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.outcomes import COUNT_COLUMNS, compute_run_statistics
from rehearsal.operators.rewriting import rewrite
from rehearsal.replay.execution import Lanes
from rehearsal.replay.runs import Replayer, configured_settings, new_run_columns_by
from rehearsal.replay.targets import ServerTarget
from rehearsal.sources.exclusion_files import ExclusionPatternTable
from rehearsal.sources.folders import materialize
from rehearsal.sources.log_files import ActiveLog

# The run determines the lane count, so grouping by both retains the column at no extra cost.
_RUN_KEYS = ("run_id", "lanes")


@dataclass(frozen=True)
class PipelineSteps:
    """The pipeline steps to run. The declared log and loaded patterns persist across calls."""

    reset_results: bool = False
    declare_log: str | None = (
        None  # Path to log files or a Parquet table of log records.
    )
    reload_patterns: str | None = None  # Path to a CSV file or a Parquet table.
    replay: bool = False


def run_pipeline(
    configs: DataFrame, steps: PipelineSteps, state_dir: str, replayer: Replayer
) -> DataFrame:
    """Run ``steps`` for all ``configs``, storing the log and patterns under ``state_dir``.

    Returns each configuration's ``status``: ``invalid`` if it has validation errors in ``faults``,
    or ``missing_log`` if its file is not in the declared log, with details in ``reason``. Neither
    blocks other configurations. Otherwise the status is ``ready``, or ``done`` with counts after a
    replay. If all configurations are invalid, no steps run. Multiple runs against the same server
    database require a ``TargetPerConfig``.
    """
    run_cols = new_run_columns_by("config_name", configured_settings())
    validated_df = materialize(validate_configs(configs).withColumns(run_cols))
    is_valid = array_size("faults") == 0
    if validated_df.filter(is_valid).isEmpty():
        return _summarize_config_outcomes(
            validated_df.selectExpr(
                "*", "'invalid' AS status", "string(NULL) AS reason"
            )
        )

    active_log = ActiveLog(configs.sparkSession, f"{state_dir}/log")
    patterns = ExclusionPatternTable(configs.sparkSession, f"{state_dir}/exclusions")
    if steps.declare_log:
        active_log.declare(steps.declare_log)
    if steps.reload_patterns:
        patterns.reload(steps.reload_patterns)
    if steps.reset_results:
        replayer.results.reset()

    log = active_log.read()
    available_files = (
        log.select("log_file").distinct().withColumn("status", lit("ready"))
    )
    status = when(~is_valid, "invalid").otherwise(
        coalesce("status", lit("missing_log"))
    )
    unreadable_reason = concat("log_file", lit(" cannot be read: "), "error")
    missing_reason = concat(lit("the declared log has no record of "), "log_file")
    reason = when(
        col("status") == "missing_log", coalesce(unreadable_reason, missing_reason)
    )
    files = available_files.join(active_log.unreadable(), "log_file", "full")
    config_statuses = validated_df.join(files, "log_file", "left")
    config_statuses = materialize(
        config_statuses.withColumn("status", status).withColumn("reason", reason)
    )
    runs = config_statuses.filter("status = 'ready'").drop(
        "status", "faults", "error", "reason"
    )
    lanes_by_mode = dict(runs.groupBy("mode").sum("lanes").collect())
    if not (steps.replay and lanes_by_mode):
        return _summarize_config_outcomes(config_statuses)
    if isinstance(replayer.target, ServerTarget):
        for database, _ in (
            runs.groupBy("database_name").count().filter("count > 1").take(1)
        ):
            raise ValueError(
                f"several runs would share {database}; give each its own target"
            )
    exclusions = ExclusionList(patterns.read())
    return _summarize_config_outcomes(
        config_statuses, _replay_runs(replayer, runs, lanes_by_mode, log, exclusions)
    )


def _extract_workload(
    log: DataFrame,
    exclusions: ExclusionList,
    runs: DataFrame,
    mode: str,
    total_lanes: int,
) -> DataFrame:
    mode_runs = runs.filter(col("mode") == mode).select(
        "log_file", "database_name", *_RUN_KEYS
    )
    records = filter_replayable(log).join(mode_runs, ["log_file", "database_name"])
    if mode == "distinct":
        statements = extraction.distinct_statements(records, exclusions, _RUN_KEYS)
        return extraction.assign_lanes_round_robin(
            statements, col("lanes"), _RUN_KEYS, total_lanes
        )
    statements = extraction.session_statements(records, exclusions, by=_RUN_KEYS)
    assigned_df = extraction.assign_lanes_by_session(statements, col("lanes"))
    return extraction.order_lanes(assigned_df, by=_RUN_KEYS, max_lanes=total_lanes)


def _replay_runs(
    replayer: Replayer,
    runs: DataFrame,
    lanes_by_mode: dict[str, int],
    log: DataFrame,
    exclusions: ExclusionList,
) -> DataFrame:
    workloads = [
        _extract_workload(log, exclusions, runs, *mode_and_lanes)
        for mode_and_lanes in lanes_by_mode.items()
    ]
    workload = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), workloads
    )
    run_metadata = runs.select(
        "run_id", "config_name", "run_timestamp", "settings", "explain_on"
    )
    statements = rewrite(
        replayer.stage(workload).join(run_metadata, "run_id"), col("explain_on")
    )
    layout = Lanes(sum(lanes_by_mode.values()), by=["run_id", "config_name"])
    results = replayer.replay(statements.drop("event_detail"), layout)
    statistics = runs.join(
        compute_run_statistics(results, ["run_id"]), "run_id", "left"
    ).fillna(0, COUNT_COLUMNS)
    replayer.report(results, statistics)
    return statistics


def _summarize_config_outcomes(
    config_statuses: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    if statistics is None:
        summary = config_statuses.withColumns(
            dict.fromkeys(COUNT_COLUMNS, lit(None).cast("bigint"))
        )
    else:
        summary = config_statuses.join(
            statistics.select("run_id", *COUNT_COLUMNS), "run_id", "left"
        )
    status = (
        when(isnotnull("executed"), "done").otherwise(col("status")).alias("status")
    )
    return summary.select(
        "config_name", "mode", status, *COUNT_COLUMNS, "faults", "reason"
    )
