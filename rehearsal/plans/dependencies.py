"""Jobs that analyze the workload's lineage and its table and column dependencies."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import columns, lineage, readiness
from rehearsal.plans.defaults import read_commands
from rehearsal.sources.tables import read_table


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that the workload reads and writes, and whether each exists in the target."""
    catalog = read_table(spark, data_dir, "target_catalog")
    return lineage.table_usage(read_commands(spark, data_dir), catalog)


def column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statements that would fail because a column is missing from the target."""
    catalog = read_table(spark, data_dir, "target_catalog")
    return columns.column_impact(read_commands(spark, data_dir), catalog)


def function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the functions that the workload calls, and whether each worked in previous replays."""
    results = read_table(spark, data_dir, "replay_results")
    return readiness.summarize_function_usage(read_commands(spark, data_dir), results)


def target_fix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the target's missing objects and show how much workload each successive fix unblocks."""
    catalog = read_table(spark, data_dir, "target_catalog")
    results = read_table(spark, data_dir, "replay_results")
    return readiness.build_fix_plan(read_commands(spark, data_dir), catalog, results)


def session_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions that depend on each other through tables created by the workload."""
    return lineage.dependency_groups(read_commands(spark, data_dir))


def missing_table_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables directly or transitively downstream of a table missing from the target."""
    catalog = read_table(spark, data_dir, "target_catalog")
    return lineage.downstream_of_missing(read_commands(spark, data_dir), catalog)


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failure through failed CREATE TABLE statements to its root cause."""
    return lineage.root_causes(read_table(spark, data_dir, "replay_results"))
