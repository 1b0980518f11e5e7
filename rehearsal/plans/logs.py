"""Jobs that load, archive and audit the server log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rehearsal.operators import log_audit
from rehearsal.operators.configs import validate_configs
from rehearsal.sources import log_files
from rehearsal.sources.folders import new_scratch_path
from rehearsal.sources.shipped_files import land_deliveries
from rehearsal.sources.tables import read_table


def _read_deliveries(
    spark: SparkSession, data_dir: str, suffixes: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "log_deliveries").filter(
        log_files.file_name_ends_with(suffixes)
    )


def log_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write plain and gzip deliveries to a landing directory and load them into a log table."""
    output = output or new_scratch_path(spark, "log")
    table = log_files.LogTable(spark, output)
    table.load(
        land_deliveries(
            _read_deliveries(spark, data_dir, log_files.FILE_ENDINGS),
            f"{output}/landing",
        )
    )
    return table.records().drop("delivery_id", "member")


def log_archives_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered archives into a log table without extracting them to disk."""
    table = log_files.LogTable(spark, output or new_scratch_path(spark, "log"))
    table.load(_read_deliveries(spark, data_dir, log_files.ARCHIVE_ENDINGS))
    return table.records().drop("delivery_id")


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery is usable, with its valid and invalid record counts."""
    return log_files.audit_deliveries(read_table(spark, data_dir, "log_deliveries"))


def log_daily_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the log as compressed CSV by day, then read it back and compute control totals."""
    output = output or new_scratch_path(spark, "archive")
    log_files.archive_by_day(read_table(spark, data_dir, "server_log"), output)
    return log_audit.compute_field_totals(log_files.read_archive(spark, output), "day")


def log_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded log files with those referenced by the run configurations."""
    log = read_table(spark, data_dir, "server_log")
    return log_audit.audit_provenance(log, read_table(spark, data_dir, "run_configs"))


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, late and malformed records in each log file."""
    return log_audit.audit_quality(read_table(spark, data_dir, "server_log"))


def command_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's command numbers, which show where the log is incomplete."""
    return log_audit.find_command_gaps(read_table(spark, data_dir, "server_log"))


def source_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the errors that statements raised on the source server."""
    return log_audit.summarize_source_errors(read_table(spark, data_dir, "server_log"))


def run_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run configuration's parsed settings and validation errors."""
    configs = read_table(spark, data_dir, "run_configs")
    return validate_configs(configs).drop("database_name", "log_file")
