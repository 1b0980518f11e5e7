"""Reports on the result table: failures, affected users, latency and trends across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from rehearsal.functions import outputs
from rehearsal.functions.expressions import quantile_position, integer_divide
from rehearsal.functions.times import SECOND_US, micros_between
from rehearsal.operators.ordering import with_row_number
from rehearsal.operators.relational import null_safe_join

RUN_KEYS = ("run_timestamp",)
COUNT_COLUMNS = ("executed", "succeeded", "failed")


def is_success() -> Column:
    """Return whether ``success`` is exactly the string ``True``; never null."""
    return col("success").eqNullSafe("True")


def is_failure() -> Column:
    """Return whether ``success`` is exactly the string ``False``; never null."""
    return col("success").eqNullSafe("False")


def get_failures_with_signature(results: DataFrame) -> DataFrame:
    """Return the failed rows with their error ``signature``."""
    signature = outputs.error_signature(col("output"))
    return results.filter(is_failure()).withColumn("signature", signature)


def compute_run_statistics(
    results: DataFrame, run: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Count the statements ``executed`` per run; any that did not succeed count as ``failed``."""
    return results.groupBy(*run).agg(
        count("*").alias("executed"),
        count_if(is_success()).alias("succeeded"),
        count_if(~is_success()).alias("failed"),
    )


def peak_lanes(results: DataFrame) -> DataFrame:
    """Return the maximum number of concurrently active lanes for each ``run_id``."""
    intervals = results.groupBy("run_id", "database_name", "lane").agg(
        array(F.min("timestamp_start"), F.max("timestamp_end")).alias("ends")
    )
    events = intervals.select("run_id", posexplode("ends").alias("is_end", "at"))
    running_window = Window.partitionBy("run_id").orderBy("at", "is_end")
    active_lanes = events.withColumn(
        "lanes", F.sum(1 - 2 * col("is_end")).over(running_window)
    )
    return active_lanes.groupBy("run_id").agg(F.max("lanes").alias("peak_lanes"))


def summarize_errors(results: DataFrame, run: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Count ``failures`` per run and error ``signature``."""
    return (
        get_failures_with_signature(results)
        .groupBy(*run, "signature")
        .agg(count("*").alias("failures"))
    )


def rank_errors(summary: DataFrame, run: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Add each signature's ``position`` in its run, most frequent first."""
    return with_row_number(summary, [desc("failures"), "signature"], run).drop(
        "group_size"
    )


def count_response_types(results: DataFrame) -> DataFrame:
    """Count statements by type and response: error, no result set, empty output or values."""
    output = col("output")
    response_type = (
        when(~is_success(), "error")
        .when(output == outputs.NO_RESULT_SET, "no_result_set")
        .when(output == "", "empty")
        .otherwise("values")
    )
    grouped = results.groupBy("statement_type", response_type.alias("answer"))
    return grouped.agg(count("*").alias("statements"))


def compute_lane_progress(planned: DataFrame, completed: DataFrame) -> DataFrame:
    """Count the ``planned`` and ``done`` rows for each run and lane of a workload."""
    lane_keys = [*RUN_KEYS, "lane"]
    progress = null_safe_join(
        planned.groupBy(*lane_keys).agg(count("*").alias("planned")),
        completed.groupBy(*lane_keys).agg(count("*").alias("done")),
        lane_keys,
        "left",
    )
    return progress.fillna(0, "done").withColumn(
        "fraction", col("done") / col("planned")
    )


def summarize_failure_impact(results: DataFrame) -> DataFrame:
    """Roll up failures by user, database and run, with ``level`` identifying each row's grain."""
    levels = ["run_timestamp", "database_name", "user_name"]
    failed_statement = when(~is_success(), col("statement")).alias("broken")
    per_statement = results.groupBy(*levels, failed_statement).agg(
        count("*").alias("executed"), count_if(~is_success()).alias("failed")
    )
    level = (
        when(grouping("database_name") == 1, "run")
        .when(grouping("user_name") == 1, "database")
        .otherwise("user")
    )
    totals = per_statement.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        level.alias("level"),
        F.sum("executed").alias("executed"),
        F.sum("failed").alias("failed"),
        count_distinct("broken").alias("broken_statements"),
    )
    failure_rate = (col("failed") / col("executed")).alias("failure_rate")
    return totals.select(
        "level", *levels, "executed", "failed", failure_rate, "broken_statements"
    )


def summarize_latency(results: DataFrame, timeout_seconds: int) -> DataFrame:
    """Summarize statement latency (in whole seconds), throughput and timeouts for each run.

    The exact 95th percentile is computed from a histogram, which has one row per distinct number
    of seconds regardless of the size of the run.
    """
    start = col("timestamp_start")
    end = col("timestamp_end")
    seconds = col("seconds")
    histogram = (
        results.filter(start <= end)
        .groupBy(
            *RUN_KEYS,
            integer_divide(micros_between(start, end), SECOND_US).alias("seconds")
        )
        .agg(
            count("*").alias("rows"),
            F.min(start).alias("start"),
            F.max(end).alias("end"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEYS)
    reaches_p95 = F.sum("rows").over(run_window.orderBy(seconds)) >= quantile_position(
        F.sum("rows").over(run_window), 95
    )
    timeout_count = when(seconds >= timeout_seconds, col("rows")).otherwise(0)
    elapsed = micros_between(F.min("start"), F.max("end")) / SECOND_US
    return (
        histogram.withColumn("reaches_p95", reaches_p95)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("rows").alias("statements"),
            F.sum(col("rows") * seconds).alias("total_seconds"),
            F.min(when(col("reaches_p95"), seconds)).alias("p95_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.sum(timeout_count).alias("at_timeout"),
            try_divide(F.sum("rows"), elapsed).alias("per_second"),
        )
    )


def find_missing_objects(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find tables and columns that errors report as missing, and flag those now in the target."""
    output = col("output")
    table = coalesce(
        outputs.missing_relation(output), outputs.relation_of_missing_column(output)
    )
    reported = (
        results.filter(is_failure() & output.contains('" does not exist'))
        .withColumns(
            {"table_name": table, "column_name": outputs.missing_column(output)}
        )
        .groupBy("database_name", "table_name", "column_name")
        .agg(
            count("*").alias("failures"),
            count_distinct("statement").alias("statements"),
            F.max("run_timestamp").alias("last_run"),
        )
        .dropna(how="all", subset=["table_name", "column_name"])
    )
    column_or_table = explode(array("column_name", lit(None))).alias("column_name")
    catalog_objects = catalog.select(
        "database_name", "table_name", column_or_table
    ).distinct()
    existing = catalog_objects.withColumn("found", lit(True))
    joined = null_safe_join(reported, existing, catalog_objects.columns, "left")
    in_target = when(isnotnull("table_name"), isnotnull("found"))
    return joined.withColumn("in_target", in_target).drop("found")
