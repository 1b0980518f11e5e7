"""Audits of log provenance, data quality, completeness and errors on the source database."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from rehearsal.functions.expressions import integer_divide
from rehearsal.functions.log_fields import (
    parse_event_time,
    parse_id_number,
    is_error,
    log_file_day,
)
from rehearsal.functions.outputs import error_signature
from rehearsal.schemas import LOG_FIELDS, SESSION

_NUMBERS_PER_BLOCK = 4096


def audit_provenance(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Reconcile loaded and configured files, marking each ``ok``, ``missing`` or ``unexpected``."""
    loaded = log.groupBy("log_file").agg(count("*").alias("records"))
    configured = (
        configs.select(col("log_file_name").alias("log_file"))
        .dropna()
        .groupBy("log_file")
        .agg(count("*").alias("configs"))
    )
    status = (
        when(isnull("records"), "missing")
        .when(isnull("configs"), "unexpected")
        .otherwise("ok")
    )
    return (
        loaded.join(configured, "log_file", "full")
        .withColumn("status", status)
        .fillna(0)
    )


def audit_quality(log: DataFrame) -> DataFrame:
    """Count the data quality issues in each log file that would distort an extraction."""
    has_sql = isnotnull("debug_query_string")
    quality_checks = {
        "bad_times": isnull("instant"),
        "late": col("instant").cast("date").cast("string") < log_file_day(),
        "bad_session_ids": has_sql & parse_id_number("gp_session_id").isNull(),
        "bad_command_ids": has_sql & parse_id_number("gp_command_count").isNull(),
        "no_database": has_sql & isnull("database_name"),
    }
    issue_counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in quality_checks.items()
    ]
    return (
        log.groupBy("log_file", *LOG_FIELDS)
        .count()
        .withColumn("instant", parse_event_time())
        .groupBy("log_file")
        .agg(
            F.sum("count").alias("records"),
            F.sum(col("count") - 1).alias("repeated"),
            *issue_counts
        )
    )


def compute_field_totals(log: DataFrame, by: str) -> DataFrame:
    """Count records, nulls, empty strings and characters, for reconciling two copies of a log."""
    lengths = array(*[length(name) for name in LOG_FIELDS])
    non_null_count = array_size("lengths")
    return (
        log.select(by, array_compact(lengths).alias("lengths"))
        .groupBy(by)
        .agg(
            count("*").alias("records"),
            F.sum(len(LOG_FIELDS) - non_null_count).alias("null_fields"),
            F.sum(non_null_count - array_size(array_remove("lengths", 0))).alias(
                "empty_fields"
            ),
            F.sum(aggregate("lengths", lit(0), lambda total, n: total + n)).alias(
                "characters"
            ),
        )
    )


def find_command_gaps(log: DataFrame) -> DataFrame:
    """Find the ranges of command numbers missing from each session, between 1 and its maximum.

    Numbers are collected into blocks of bounded size. Gaps within a block are found locally, so
    the window over the session only processes each block's minimum and maximum.
    """

    def build_gap(lower: Column, upper: Column) -> Column:
        return struct(
            (lower + 1).alias("first_missing"), (upper - 1).alias("last_missing")
        )

    blocks = (
        log.select(*SESSION, parse_id_number("gp_command_count").alias("number"))
        .filter(col("number") >= 1)
        .groupBy(
            *SESSION, integer_divide(col("number"), _NUMBERS_PER_BLOCK).alias("block")
        )
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )
    pair_count = array_size("numbers") - 1
    inner_gaps = zip_with(
        F.slice("numbers", 1, pair_count), F.slice("numbers", 2, pair_count), build_gap
    )
    session_window = Window.partitionBy(*SESSION).orderBy("block")
    boundary_gap = build_gap(lag("last", default=0).over(session_window), col("first"))
    bounds = blocks.withColumns(
        {"first": array_min("numbers"), "last": array_max("numbers")}
    )
    missing_count = col("last_missing").cast("bigint") - col("first_missing") + 1
    return (
        blocks.select(*SESSION, explode(inner_gaps).alias("gap"))
        .union(bounds.select(*SESSION, boundary_gap))
        .select(*SESSION, "gap.*")
        .withColumn("missing", missing_count)
        .filter(col("missing") > 0)
    )


def summarize_source_errors(log: DataFrame) -> DataFrame:
    """Summarize statement errors on the source database, as a baseline for replay failures."""
    error_keys = ["database_name", "sql_state_code", "signature"]
    return (
        log.filter(is_error())
        .withColumn("signature", error_signature(col("event_message")))
        .groupBy(*error_keys, *SESSION)
        .agg(count("*").alias("records"), F.min("debug_query_string").alias("example"))
        .groupBy(*error_keys)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("sessions"),
            F.min("example").alias("example"),
        )
    )
