"""Jobs that apply and maintain the filters and the exclusion list."""

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import filter_audit
from rehearsal.operators.exclusion import validate_patterns
from rehearsal.plans.defaults import (
    DATABASE,
    read_commands,
    read_exclusions,
    read_replayable,
)
from rehearsal.sources.exclusion_files import ExclusionPatternTable, write_pattern_file
from rehearsal.sources.folders import materialize, new_scratch_path
from rehearsal.sources.tables import read_table


def exclusion_list_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the list, load it twice to exercise reloading, and flag invalid patterns."""
    pattern_file = new_scratch_path(spark, "pattern-file")
    write_pattern_file(read_table(spark, data_dir, "exclusion_patterns"), pattern_file)
    table = ExclusionPatternTable(
        spark, output or new_scratch_path(spark, "exclusions")
    )
    table.reload(pattern_file)
    table.reload(pattern_file)
    return validate_patterns(table.read())


def exclude_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct logged statement, flagged if it matches the exclusion list."""
    statement_counts = filter_audit.statement_counts(
        read_table(spark, data_dir, "server_log")
    )
    return read_exclusions(spark, data_dir).flag(statement_counts, "sql")


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each filter drops before replay, and the records that remain."""
    log = read_table(spark, data_dir, "server_log")
    return filter_audit.build_filter_funnel(log, read_exclusions(spark, data_dir))


def exclusion_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each exclusion pattern, to identify unused and redundant patterns."""
    log = read_table(spark, data_dir, "server_log")
    return filter_audit.pattern_hits(log, read_exclusions(spark, data_dir))


def exclusion_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that would be excluded without their leading whitespace or comments."""
    log = read_table(spark, data_dir, "server_log")
    return filter_audit.find_near_misses(log, read_exclusions(spark, data_dir))


def exclusion_pattern_proposals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Suggest patterns for frequent generated statements and write them as a new pattern file."""
    records = read_replayable(spark, data_dir, database)
    exclusions = read_exclusions(spark, data_dir)
    proposals = materialize(filter_audit.suggest_patterns(records, exclusions))
    write_pattern_file(proposals, output or new_scratch_path(spark, "proposals"))
    return proposals


def keyword_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false positives and false negatives of the simple transaction control filter."""
    return filter_audit.audit_transaction_filter(read_commands(spark, data_dir))
