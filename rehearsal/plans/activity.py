"""Jobs that analyze activity on the source server."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import families, sessions, templates
from rehearsal.operators.filter_audit import statement_counts
from rehearsal.plans.defaults import read_commands
from rehearsal.sources.tables import read_table


def command_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per command, with its statement, start time, duration and outcome."""
    return read_commands(spark, data_dir)


def statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct logged statement with its template."""
    statements = statement_counts(read_table(spark, data_dir, "server_log"))
    return templates.with_template(statements.select("sql"))


def similar_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate templates, where a single fix may apply to several."""
    return families.find_similar_templates(read_table(spark, data_dir, "server_log"))


def statement_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each database's workload by statement type."""
    return templates.summarize_statement_types(read_commands(spark, data_dir))


def costliest_templates(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each database's top templates by total duration, which matter most in an upgrade."""
    return templates.get_costliest_templates(read_commands(spark, data_dir), top_n)


def log_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new templates per day to help decide how much of the log to replay."""
    return templates.compute_coverage_curve(read_commands(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's user, command count, busy time and longest pause."""
    return sessions.summarize_sessions(read_commands(spark, data_dir))


def session_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak session concurrency to help choose a realistic number of replay lanes."""
    return sessions.compute_concurrency(read_table(spark, data_dir, "server_log"))


def temp_table_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dependencies of later commands on temporary tables, which rule out distinct mode."""
    return sessions.summarize_temp_table_usage(read_commands(spark, data_dir))


def transaction_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source transactions, including rolled-back work that a replay would commit."""
    return sessions.find_transaction_blocks(read_commands(spark, data_dir))
