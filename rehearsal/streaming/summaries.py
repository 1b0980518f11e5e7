"""Incremental aggregations over streaming log records and replay outcomes.

Records can arrive days late and must still be included, so no watermark could safely evict Spark's
aggregation state. The stored table holds the state instead: each micro-batch is aggregated and
merged into it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, octet_length
from pyspark.sql.streaming import DataStreamWriter

from rehearsal.functions.expressions import optimization_barrier, integer_divide
from rehearsal.functions.log_fields import parse_event_time, is_error, parameter_detail
from rehearsal.functions.times import MINUTE_US, hour_start, to_micros, micros_between
from rehearsal.operators import commands
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.outcomes import get_failures_with_signature
from rehearsal.operators.relational import aggregate_by_hash
from rehearsal.sources.merged_table import MergeFunction, MergedTable
from rehearsal.streaming.batches import foreach_batch_idempotent


@dataclass(frozen=True)
class Summary:
    """An aggregation where ``facts`` maps rows to partial aggregates and ``fold`` merges them."""

    facts: Callable[[DataFrame], DataFrame]
    fold: MergeFunction

    def writer(self, stream_df: DataFrame, path: str) -> DataStreamWriter:
        """Return a stream writer that updates the table at ``path`` after every micro-batch."""
        table = MergedTable(stream_df.sparkSession, path, self.fold)
        return foreach_batch_idempotent(self.facts(stream_df), table.store, table.merge)

    def read(self, source_df: DataFrame, path: str) -> DataFrame:
        """Read the summary table at ``path``, deriving its schema from the input ``source_df``."""
        schema = self.facts(source_df).schema
        return MergedTable(source_df.sparkSession, path, self.fold).read(schema)


def _unit_count() -> Column:
    return lit(1).cast("bigint")


def _with_event_time(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn("at", optimization_barrier(parse_event_time())).filter(
        isnotnull("at")
    )


def command_summary() -> Summary:
    """Aggregate records by command for ``flatten_commands``. Late records update existing rows."""
    return Summary(commands.command_facts, commands.fold_commands)


def distinct_workload_summary(exclusions: ExclusionList) -> Summary:
    """Deduplicate replayable statements per database, keeping one binding and a record count."""

    def to_partials(log_df: DataFrame) -> DataFrame:
        return filter_replayable(log_df).select(
            "database_name",
            "user_name",
            col("debug_query_string").alias("sql"),
            parameter_detail().alias("event_detail"),
            _unit_count().alias("records"),
        )

    def merge_partials(df: DataFrame) -> DataFrame:
        statements_df = aggregate_by_hash(
            df,
            ["database_name", "user_name", "sql"],
            F.max("event_detail").alias("event_detail"),
            F.sum("records").alias("records"),
        )
        return exclusions.remove_groups(statements_df, "sql")

    return Summary(to_partials, merge_partials)


def error_summary() -> Summary:
    """Count failures by run and error signature, with first-seen and last-seen timestamps."""

    def to_partials(results_df: DataFrame) -> DataFrame:
        return get_failures_with_signature(results_df).select(
            "run_timestamp",
            "signature",
            _unit_count().alias("failures"),
            col("timestamp_start").alias("first_at"),
            col("timestamp_start").alias("last_at"),
            col("sequence").alias("first_sequence"),
        )

    def merge_partials(df: DataFrame) -> DataFrame:
        return df.groupBy("run_timestamp", "signature").agg(
            F.sum("failures").alias("failures"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("first_sequence").alias("first_sequence"),
        )

    return Summary(to_partials, merge_partials)


def hourly_volume_summary() -> Summary:
    """Count records, text bytes and errors by database and event-time hour."""

    def to_partials(log_df: DataFrame) -> DataFrame:
        text_cols = ("event_message", "event_detail", "debug_query_string")
        sizes = [
            coalesce(octet_length(name), lit(0)).cast("bigint") for name in text_cols
        ]
        return _with_event_time(log_df).select(
            "database_name",
            hour_start(col("at")).alias("hour"),
            _unit_count().alias("records"),
            sum(sizes).alias("text_bytes"),
            is_error().cast("bigint").alias("errors"),
        )

    def merge_partials(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("records", "text_bytes", "errors")]
        return df.groupBy("database_name", "hour").agg(*sums)

    return Summary(to_partials, merge_partials)


def activity_burst_summary(idle_minutes: int) -> Summary:
    """Sessionize each user's activity into bursts separated by gaps longer than ``idle_minutes``.

    Bursts that start in the same time bucket of that length always merge. They are pre-aggregated
    so that the per-user window sees at most one row per bucket, even for very active users.
    """
    user_key = ["database_name", "user_name"]
    idle_us = idle_minutes * MINUTE_US

    def to_partials(log_df: DataFrame) -> DataFrame:
        return _with_event_time(
            log_df.dropna(subset=[*user_key, "debug_query_string"])
        ).select(
            *user_key,
            col("at").alias("first_at"),
            col("at").alias("last_at"),
            _unit_count().alias("records"),
        )

    def aggregate_bursts(df: DataFrame) -> DataFrame:
        bursts_df = df.groupBy(*user_key, "burst").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
        )
        return bursts_df.drop("burst")

    def merge_partials(df: DataFrame) -> DataFrame:
        buckets_df = aggregate_bursts(
            df.withColumn("burst", integer_divide(to_micros(col("first_at")), idle_us))
        )
        window = Window.partitionBy(*user_key).orderBy("first_at")
        prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        buckets_df = buckets_df.withColumn(
            "starts", micros_between(prev_end, col("first_at")) > idle_us
        )
        return aggregate_bursts(
            buckets_df.withColumn("burst", count_if("starts").over(window))
        )

    return Summary(to_partials, merge_partials)
