"""Default job settings and readers for shared inputs."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators.commands import command_history
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.filters import filter_replayable
from rehearsal.replay.runs import Replayer
from rehearsal.replay.targets import DuckDBTarget, Target
from rehearsal.session import get_task_count
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.tables import read_table

DATABASE = "retail"
SESSION_LANES = 10
DISTINCT_LANES = 20
TARGET = DuckDBTarget()


def get_cluster_lane_count(spark: SparkSession) -> int:
    """Return a lane count that uses every core, for statements that can run in any order."""
    return get_task_count(spark)


def read_exclusions(spark: SparkSession, data_dir: str) -> ExclusionList:
    """Read the exclusion list from the ``exclusion_patterns`` table."""
    return ExclusionList(read_table(spark, data_dir, "exclusion_patterns"))


def read_replayable(
    spark: SparkSession, data_dir: str, database: str | None, strict: bool = False
) -> DataFrame:
    """Read the replayable log records for ``database``, or for all databases if it is None."""
    return filter_replayable(
        read_table(spark, data_dir, "server_log"), database, strict
    )


def read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the server log, aggregated to one row per command."""
    return command_history(read_table(spark, data_dir, "server_log"))


def read_staged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged statements of stopped runs, renaming the query text column to ``sql``."""
    entries = read_table(spark, data_dir, "staged_workload")
    return entries.withColumnRenamed("debug_query_string", "sql")


def open_replayer(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    target: Target = TARGET,
    **options
) -> Replayer:
    """Create a replayer whose target is initialized with empty tables from the catalog.

    ``options`` are passed through to ``Replayer``.
    """
    catalog = read_table(spark, data_dir, "target_catalog")
    return Replayer(
        spark, output or new_scratch_path(spark, "replay"), target, catalog, **options
    )
