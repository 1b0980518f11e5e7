"""Jobs that report on stored runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rehearsal.functions.times import run_label
from rehearsal.operators import (
    explain_plans,
    families,
    outcomes,
    run_history,
    templates,
)
from rehearsal.plans.defaults import read_commands, read_staged_entries
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.reports import export_error_summaries
from rehearsal.sources.tables import read_table


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_results")


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executed, successful and failed statements per run."""
    return outcomes.compute_run_statistics(_read_results(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure's error signature, for tracing summary rows back to statements."""
    return outcomes.get_failures_with_signature(_read_results(spark, data_dir)).select(
        "sequence", "signature"
    )


def errors_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per database, run and error signature."""
    return outcomes.summarize_errors(
        _read_results(spark, data_dir), ["database_name", "run_timestamp"]
    )


def error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error signatures across all runs, most frequent first."""
    return outcomes.rank_errors(
        outcomes.summarize_errors(_read_results(spark, data_dir), run=()), run=()
    )


def error_summary_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each run's error signatures and export one CSV file per run."""
    results = _read_results(spark, data_dir)
    run_id = run_label(col("run_timestamp")).alias("run_id")
    ranked = outcomes.rank_errors(outcomes.summarize_errors(results))
    output_dir = output or new_scratch_path(spark, "errors")
    export_error_summaries(
        ranked.select("*", run_id), output_dir, results.select(run_id)
    )
    return ranked


def lane_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-lane progress for stopped runs."""
    spool = read_table(spark, data_dir, "result_spool")
    return outcomes.compute_lane_progress(read_staged_entries(spark, data_dir), spool)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's statement outcomes with the previous run of the same database."""
    return run_history.compare_runs(_read_results(spark, data_dir))


def error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run-over-run trend in failures for each error signature."""
    return run_history.compute_error_trend(_read_results(spark, data_dir))


def unstable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that have both passed and failed."""
    return run_history.find_unstable_statements(_read_results(spark, data_dir))


def replay_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish regressions from failures that also occurred on the source."""
    return templates.find_regressions(
        _read_results(spark, data_dir), read_commands(spark, data_dir)
    )


def missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables and columns reported as missing, and whether they now exist on the target."""
    catalog = read_table(spark, data_dir, "target_catalog")
    return outcomes.find_missing_objects(_read_results(spark, data_dir), catalog)


def failure_impact_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's failures by user, with database and run subtotals."""
    return outcomes.summarize_failure_impact(_read_results(spark, data_dir))


def replay_latency(
    spark: SparkSession, data_dir: str, timeout_seconds: int = 15
) -> DataFrame:
    """Summarize statement latency, throughput and timeouts per run."""
    return outcomes.summarize_latency(_read_results(spark, data_dir), timeout_seconds)


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error signatures into families by word similarity, ignoring numbers."""
    return families.cluster_errors(_read_results(spark, data_dir))


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and steps of the two planners' latest plans for each statement."""
    return explain_plans.plan_changes(_read_results(spark, data_dir))


def plan_step_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scan, join and data movement steps in each run's query plans."""
    return explain_plans.step_usage(_read_results(spark, data_dir))


def optimizer_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find templates that fell back to the classic planner while the optimizer was enabled."""
    configs = read_table(spark, data_dir, "run_configs")
    return explain_plans.optimizer_fallbacks(_read_results(spark, data_dir), configs)
