"""Workload snapshots that let multiple runs replay identical statements."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.sources.table_store import TableStore


def stage_workload(workload_df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` and return it. Runs reading the old one are unaffected."""
    with TableStore(workload_df.sparkSession, path).commit() as commit:
        return commit.replace("workload", workload_df)


def read_workload(spark: SparkSession, path: str) -> DataFrame:
    """Read the most recently staged snapshot."""
    return TableStore(spark, path).read("workload")
