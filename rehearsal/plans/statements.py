"""Jobs that rewrite staged statements and audit them before a run."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import rewriting
from rehearsal.plans.defaults import read_staged_entries


def rewrite_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each entry's SQL for replay using the simple rules."""
    rewritten = rewriting.rewrite(read_staged_entries(spark, data_dir))
    return rewritten.select("entry_id", "statement_type", "statement")


def explain_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each entry's SQL for replay using the strict rules."""
    rewritten = rewriting.rewrite(read_staged_entries(spark, data_dir), strict=True)
    return rewritten.select("entry_id", "statement_type", "statement", "wrapped")


def statement_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's statement type under both the strict and the simple rules."""
    simple_rewrites = rewriting.rewrite(read_staged_entries(spark, data_dir))
    classified = rewriting.rewrite(
        simple_rewrites.withColumnRenamed("statement_type", "simple_type"), strict=True
    )
    return classified.select("entry_id", "statement_type", "simple_type")


def extract_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged parameter of each prepared statement."""
    parameters = rewriting.explode_parameters(read_staged_entries(spark, data_dir))
    return parameters.select("entry_id", "number", "value")


def bind_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind each entry's parameters and count its bound and unbound placeholders."""
    bound = rewriting.bind_parameters(read_staged_entries(spark, data_dir))
    return bound.select("entry_id", "statement", "bound", "unbound")


def strip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip SQL comments from each entry."""
    stripped = rewriting.strip_comments(read_staged_entries(spark, data_dir))
    return stripped.select("entry_id", "statement", "comments")


def explain_escape_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find entries that would bypass EXPLAIN and execute on the target in explain mode."""
    bypasses = rewriting.find_explain_bypasses(
        read_staged_entries(spark, data_dir), strict
    )
    return bypasses.select("entry_id", "reason", "statement_type", "statement")


def string_mode_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries affected by how the target interprets backslashes in string literals."""
    affected = rewriting.find_backslash_strings(read_staged_entries(spark, data_dir))
    return affected.select("entry_id", "strings", "backslashes", "breaks_quoting")
