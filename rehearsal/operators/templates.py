"""Aggregate the workload by statement type and template, and use it to classify replay failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from rehearsal.functions.expressions import (
    optimization_barrier,
    quantile_position,
    integer_divide,
)
from rehearsal.functions.sql_tokens import statement_kind, template
from rehearsal.functions.times import SECOND_US
from rehearsal.operators.ordering import with_running_aggregates
from rehearsal.operators.outcomes import get_failures_with_signature
from rehearsal.operators.relational import null_safe_join, spread
from rehearsal.sources.folders import materialize

_TEMPLATE_KEYS = ["database_name", "template"]


def with_template(df: DataFrame, sql_col: str = "sql") -> DataFrame:
    """Add a ``template`` column from ``sql_col``. This is expensive, so group by the SQL first."""
    return spread(df).withColumn(
        "template", optimization_barrier(template(col(sql_col)))
    )


def with_template_lookup(df: DataFrame) -> DataFrame:
    """Compute the ``template`` once per distinct ``sql`` value and join it back to the input.

    Use this instead of ``with_template`` when the rows cannot be grouped by ``sql``.
    """
    df = materialize(df)
    return null_safe_join(df, with_template(df.select("sql").distinct()), ["sql"])


def summarize_statement_types(commands: DataFrame) -> DataFrame:
    """Aggregate command counts, failures and duration by database and ``statement_type``."""
    statement_stats = commands.groupBy("database_name", "sql").agg(
        F.count("*").alias("commands"),
        count_if("failed").alias("failed"),
        F.sum("duration_us").alias("duration_us"),
    )
    share = col("commands") / F.sum("commands").over(
        Window.partitionBy("database_name")
    )
    return (
        statement_stats.groupBy(
            "database_name", statement_kind(col("sql")).alias("statement_type")
        )
        .agg(
            F.sum("commands").alias("commands"),
            F.count("*").alias("statements"),
            F.sum("failed").alias("failed"),
            F.sum("duration_us").alias("duration_us"),
        )
        .withColumn("share", share)
    )


def get_costliest_templates(commands: DataFrame, top_n: int) -> DataFrame:
    """Return each database's ``top_n`` templates by total duration, with exact median and p95."""
    duration = col("duration_us")
    count = col("count")
    timed_commands = commands.filter(duration.isNotNull()).select(
        "database_name", "sql", duration
    )
    durations = materialize(with_template_lookup(timed_commands).drop("sql"))
    template_totals = durations.groupBy(*_TEMPLATE_KEYS).agg(
        F.count("*").alias("commands"),
        F.sum(duration).alias("total_us"),
        F.max(duration).alias("max_us"),
    )
    cost_window = Window.partitionBy("database_name").orderBy(
        desc("total_us"), "template"
    )
    top_templates = materialize(
        template_totals.withColumn("position", row_number().over(cost_window)).filter(
            col("position") <= top_n
        )
    )

    rank_keys = ["database_name", "position", "commands"]
    histogram = (
        null_safe_join(durations, top_templates, _TEMPLATE_KEYS)
        .groupBy(*rank_keys, duration)
        .count()
    )
    cumulative = with_running_aggregates(
        histogram,
        rank_keys,
        ["duration_us"],
        integer_divide(duration, SECOND_US),
        sums={"through": count},
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("through") >= quantile_position(col("commands"), percent)
        return F.min(when(reaches_rank, duration))

    quantiles = cumulative.groupBy(*rank_keys).agg(
        compute_percentile(50).alias("median_us"),
        compute_percentile(95).alias("p95_us"),
    )
    database_totals = durations.groupBy("database_name").agg(
        F.sum(duration).alias("overall_us")
    )
    template_stats = null_safe_join(top_templates, quantiles, rank_keys)
    return null_safe_join(template_stats, database_totals, ["database_name"]).select(
        *_TEMPLATE_KEYS,
        "position",
        "commands",
        "total_us",
        "median_us",
        "p95_us",
        "max_us",
        try_divide("total_us", "overall_us").alias("share"),
    )


def compute_coverage_curve(commands: DataFrame) -> DataFrame:
    """Compute new template counts and coverage per database and day.

    Coverage is the share of commands whose template was first seen on an earlier day.
    """
    day = col("started_at").cast("date").alias("day")
    daily_counts = (
        commands.filter(isnotnull("started_at"))
        .groupBy("database_name", day, "sql")
        .count()
    )
    is_new = col("day") == F.min("day").over(Window.partitionBy(*_TEMPLATE_KEYS))
    covered_share = F.sum(when(col("is_new"), 0).otherwise(col("commands"))) / F.sum(
        "commands"
    )
    known_templates = F.sum("new_templates").over(
        Window.partitionBy("database_name").orderBy("day")
    )
    return (
        with_template(daily_counts)
        .groupBy(*_TEMPLATE_KEYS, "day")
        .agg(F.sum("count").alias("commands"))
        .withColumn("is_new", is_new)
        .groupBy("database_name", "day")
        .agg(
            F.sum("commands").alias("commands"),
            F.count("*").alias("templates"),
            count_if("is_new").alias("new_templates"),
            covered_share.alias("covered_share"),
        )
        .select(
            "database_name",
            "day",
            "commands",
            "templates",
            "new_templates",
            known_templates.alias("known_templates"),
            "covered_share",
        )
    )


def find_regressions(results: DataFrame, commands: DataFrame) -> DataFrame:
    """Find templates that fail in each database's latest run and join their source statistics.

    The ``verdict`` is ``not_logged``, ``failed_at_source`` or ``regression``.
    """
    latest_runs = results.groupBy("database_name").agg(
        F.max("run_timestamp").alias("run_timestamp")
    )
    failed_statements = (
        get_failures_with_signature(results.dropna(subset="statement"))
        .groupBy(*latest_runs.columns, "statement")
        .agg(F.count("*").alias("failures"), F.min("signature").alias("signature"))
        .join(latest_runs, latest_runs.columns, "left_semi")
    )
    failed_templates = (
        with_template(failed_statements, "statement")
        .groupBy(*_TEMPLATE_KEYS)
        .agg(F.sum("failures").alias("failures"), F.min("signature").alias("signature"))
    )
    usage_by_user = commands.groupBy("database_name", "sql", "user_name").agg(
        F.count("*").alias("commands"), count_if("failed").alias("failed")
    )
    source_stats = (
        with_template(usage_by_user)
        .groupBy(*_TEMPLATE_KEYS)
        .agg(
            F.sum("commands").alias("source_commands"),
            F.sum("failed").alias("source_failed"),
            count_distinct("user_name").alias("source_users"),
        )
    )
    verdict = (
        when(col("source_commands") == 0, "not_logged")
        .when(col("source_failed") == col("source_commands"), "failed_at_source")
        .otherwise("regression")
    )
    return (
        failed_templates.join(source_stats, _TEMPLATE_KEYS, "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
