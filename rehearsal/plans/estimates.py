"""Estimation and prediction jobs for planning a replay before incurring its cost."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rehearsal.models import durations, failure_risk, session_kinds
from rehearsal.operators import sketches
from rehearsal.plans.defaults import read_commands, read_replayable
from rehearsal.schemas import COMMAND_KEYS
from rehearsal.sources.folders import materialize, new_scratch_path
from rehearsal.sources.table_store import TableStore
from rehearsal.sources.tables import read_table


def approx_workload_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per database and log file, then estimate distinct workload sizes from them."""
    statement_sketches = sketches.build_statement_sketches(
        read_replayable(spark, data_dir, None)
    )
    with TableStore(
        spark, output or new_scratch_path(spark, "sketches")
    ).commit() as commit:
        return sketches.estimate_workload_sizes(
            commit.replace("sketches", statement_sketches)
        )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, timeout_ms: int = 15_000
) -> DataFrame:
    """Estimate daily duration quantiles on the source server, to help choose a replay timeout."""
    return sketches.estimate_duration_quantiles(
        read_table(spark, data_dir, "server_log"), timeout_ms
    )


def approx_frequent_statements(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find the most frequent statements (heavy hitters) in the log."""
    return sketches.find_frequent_statements(
        read_table(spark, data_dir, "server_log"), min_share
    )


def failure_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier runs, save the model, and score each database's latest day of runs."""
    output = output or new_scratch_path(spark, "failure-model")
    results = read_table(spark, data_dir, "replay_results")
    training_results, holdout_results = failure_risk.split_by_latest_day(results)
    failure_risk.train(training_results, output)
    return failure_risk.score(holdout_results, output).select(
        "sequence", "failed", "risk"
    )


def duration_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2025, 3, 13),
) -> DataFrame:
    """Train a duration model on the commands before ``cutoff``, save it, and score the rest."""
    output = output or new_scratch_path(spark, "duration-model")
    commands = materialize(read_commands(spark, data_dir))
    is_before_cutoff = col("started_at").cast("date") < lit(cutoff.isoformat()).cast(
        "date"
    )
    durations.train(commands.filter(is_before_cutoff), output)
    predictions = durations.predict(commands.filter(~is_before_cutoff), output)
    return predictions.select(*COMMAND_KEYS, "duration_us", "predicted_us")


def session_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, num_clusters: int = 5
) -> DataFrame:
    """Cluster sessions by statement mix, so that a test can cover each client type."""
    shares = session_kinds.session_shares(read_commands(spark, data_dir))
    return session_kinds.cluster_sessions(
        shares, num_clusters, output or new_scratch_path(spark, "clusters")
    )
