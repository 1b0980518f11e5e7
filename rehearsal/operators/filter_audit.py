"""Audit what the filters and the exclusion list remove or miss, and suggest new patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lower,
    regexp_replace,
    when,
)

from rehearsal.functions.patterns import escape_pattern
from rehearsal.functions.sql_tokens import TOKEN_SEPARATOR
from rehearsal.operators import filters
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.relational import broadcast_if_small
from rehearsal.sources.folders import materialize


def statement_counts(log: DataFrame) -> DataFrame:
    """Return each distinct statement as ``sql``, with its number of log ``records``."""
    texts = log.select(col("debug_query_string").alias("sql")).dropna()
    return texts.groupBy("sql").agg(count("*").alias("records"))


def build_filter_funnel(log: DataFrame, exclusions: ExclusionList) -> DataFrame:
    """Count each database's records by the first rule that drops them, or as kept if none does."""
    message_verdict = (
        when(~filters.has_text(), "no_text")
        .when(filters.is_duration(), "duration")
        .when(filters.is_prepared_insert(), "prepared_insert")
    )
    # The more expensive rules depend only on the SQL text, so run them once per distinct text.
    texts = log.groupBy(
        "database_name",
        message_verdict.alias("verdict"),
        col("debug_query_string").alias("sql"),
    ).count()
    text_verdict = (
        when(filters.mentions_transaction(col("sql")), "transaction_word")
        .when(col("excluded"), "excluded")
        .otherwise("kept")
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("database_name"))
    return (
        exclusions.flag(texts, "sql")
        .groupBy("database_name", coalesce("verdict", text_verdict).alias("verdict"))
        .agg(F.sum("count").alias("records"), count("sql").alias("statements"))
        .withColumn("share", share)
    )


def pattern_hits(log: DataFrame, exclusions: ExclusionList) -> DataFrame:
    """Return match counts and an example statement for each pattern.

    A pattern is unused if ``statements`` is 0, and redundant if ``sole_statements`` is 0.
    """
    hits = (
        exclusions.matching(statement_counts(log), "sql")
        .withColumn("query_pattern", explode_outer("matches"))
        .groupBy("query_pattern")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("statements"),
            count_if(array_size("matches") == 1).alias("sole_statements"),
            F.min("sql").alias("example"),
        )
    )
    return exclusions.patterns.join(hits, "query_pattern", "left").fillna(0)


def find_near_misses(log: DataFrame, exclusions: ExclusionList) -> DataFrame:
    """Find statements that would be excluded without their leading whitespace or comments."""
    padded = log.filter(col("debug_query_string").rlike(r"\A(?:\s|/\*|--)"))
    unmatched = (
        exclusions.remove_groups(statement_counts(padded), "sql")
        .withColumn("remainder", regexp_replace("sql", rf"\A{TOKEN_SEPARATOR}", ""))
        .filter(col("remainder") != "")
    )
    return exclusions.matching(unmatched, "remainder").select(
        "sql", array_min("matches").alias("query_pattern"), "records"
    )


def suggest_patterns(
    records: DataFrame, exclusions: ExclusionList, one_in_n: int = 1000
) -> DataFrame:
    """Suggest exclusion patterns for frequent statements that differ only in numbers.

    A pattern must cover at least ``1 / one_in_n`` of the records that are not already excluded.
    """
    pattern = regexp_replace(escape_pattern(lower("sql")), "[0-9]+", r"(\\d)*")
    counts = records.groupBy(
        col("debug_query_string").alias("sql"), "user_name"
    ).count()
    counts = materialize(
        exclusions.remove_groups(counts, "sql").withColumn("query_pattern", pattern)
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    # At most ``one_in_n`` patterns can meet the frequency threshold.
    frequent_patterns = (
        counts.groupBy("query_pattern")
        .agg(F.sum("count").alias("records"))
        .filter(col("records") * one_in_n >= total)
    )
    return (
        counts.join(broadcast_if_small(frequent_patterns, one_in_n), "query_pattern")
        .groupBy("query_pattern", "records")
        .agg(
            count_distinct("sql").alias("statements"),
            count_distinct("user_name").alias("users"),
        )
        .filter(col("statements") >= 2)
    )


def audit_transaction_filter(commands: DataFrame) -> DataFrame:
    """Find statements on which the simple and strict transaction filters disagree.

    The simple filter's false positives are marked ``lost``, and its false negatives ``leaked``.
    """
    sql = col("sql")
    simple = filters.mentions_transaction(sql)
    strict = filters.is_transaction_control(sql)
    kind = when(simple, "lost").otherwise("leaked").alias("kind")
    return (
        commands.filter(simple != strict)
        .groupBy("database_name", "sql", kind)
        .agg(count("*").alias("commands"))
    )
