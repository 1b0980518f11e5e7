"""Aggregate each command's log records into a single row.

The aggregation uses only min and max, so duplicate, late and out-of-order records do not affect the
result. Its output can also be re-aggregated, which lets the streaming job update it incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from rehearsal.functions.expressions import nulls_last_key
from rehearsal.functions.log_fields import (
    duration_us,
    parse_event_time,
    parse_id_number,
    is_error,
)
from rehearsal.operators.relational import aggregate_by_hash
from rehearsal.schemas import COMMAND_KEYS


def command_facts(log: DataFrame) -> DataFrame:
    """Extract command facts from each log record, in the schema that ``fold_commands`` expects."""
    record = nulls_last_key(
        "event_time", "debug_query_string", "user_name", "database_name"
    )
    return log.filter(
        isnotnull("gp_command_count") & isnotnull("debug_query_string")
    ).select(
        *COMMAND_KEYS,
        record.alias("first_record"),
        parse_event_time().alias("started_at"),
        duration_us().alias("duration_us"),
        is_error().alias("failed"),
    )


def fold_commands(facts: DataFrame) -> DataFrame:
    """Aggregate facts into one row per command."""
    return aggregate_by_hash(
        facts,
        COMMAND_KEYS,
        F.min("first_record").alias("first_record"),
        F.min("started_at").alias("started_at"),
        F.max("duration_us").alias("duration_us"),
        F.max("failed").alias("failed"),
    )


def flatten_commands(aggregated: DataFrame) -> DataFrame:
    """Flatten aggregated command facts into top-level columns."""
    return aggregated.select(
        *COMMAND_KEYS,
        parse_id_number("gp_command_count").alias("command_no"),
        "first_record.user_name",
        "first_record.database_name",
        col("first_record.debug_query_string").alias("sql"),
        "started_at",
        "duration_us",
        "failed",
    )


def command_history(log: DataFrame) -> DataFrame:
    """Return each source command's statement, user, database, start time, duration and outcome."""
    return flatten_commands(fold_commands(command_facts(log)))
