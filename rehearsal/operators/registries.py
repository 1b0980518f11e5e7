"""Tables with one row per statement, updated incrementally as log files and runs are merged in.

A merge writes only its own rows and occasionally compacts similar-sized parts; see ``MergedTable``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_set,
    flatten,
    lit,
    struct,
)

from rehearsal.functions.log_fields import parameter_detail
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.relational import aggregate_by_hash, broadcast_if_small
from rehearsal.sources.folders import materialize
from rehearsal.sources.merged_table import MergedTable

_STATEMENT_KEYS = ("database_name", "user_name", "sql")
_REPLAYED_STATEMENT_KEYS = ("database_name", "user_name", "statement")
# Order matters: the first two columns determine which outcome is the latest.
_OUTCOME_COLUMNS = ("run_timestamp", "sequence", "success", "output", "query_length")


def to_statement_occurrences(records: DataFrame) -> DataFrame:
    """Project replayable records to the schema that ``fold_sightings`` expects."""
    return records.select(
        "database_name",
        "user_name",
        col("debug_query_string").alias("sql"),
        col("log_file").alias("first_file"),
        col("log_file").alias("last_file"),
        lit(1).cast("bigint").alias("records"),
        parameter_detail().alias("event_detail"),
    )


def fold_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate statement occurrences by database, user and SQL text.

    Each row has the first and last log file, the record count and one set of bind parameters.
    """
    return aggregate_by_hash(
        sightings,
        _STATEMENT_KEYS,
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        F.sum("records").alias("records"),
        F.max("event_detail").alias("event_detail"),
    )


class StatementRegistry:
    """Registry of distinct replayable statements, independent of load order and batching."""

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 4):
        self._table = MergedTable(spark, path, fold_sightings, max_parts)

    def merge(self, log: DataFrame) -> None:
        """Merge the complete log files in ``log``, skipping any that were already merged."""
        incoming_files = log.select("log_file").distinct()
        new_files = materialize(
            incoming_files.join(self.files(), "log_file", "left_anti")
        )
        if count := new_files.count():
            new_records = log.join(
                broadcast_if_small(new_files, count), "log_file", "left_semi"
            )
            with self._table.store.commit() as commit:
                commit.append("files", new_files)
                self._table.write(
                    commit, to_statement_occurrences(filter_replayable(new_records))
                )

    def files(self) -> DataFrame:
        """Return the log files merged so far."""
        return self._table.store.read("files", "log_file string")

    def read(self) -> DataFrame:
        """Return the current contents of the registry."""
        return self._table.read(
            "database_name string, user_name string, sql string, first_file string, "
            "last_file string, records bigint, event_detail string"
        )


def _aggregate_latest(outcomes: DataFrame, *extra_aggregates: Column) -> DataFrame:
    latest = F.max(struct(*_OUTCOME_COLUMNS)).alias("latest")
    aggregated = aggregate_by_hash(
        outcomes, _REPLAYED_STATEMENT_KEYS, latest, *extra_aggregates
    )
    return aggregated.select("*", "latest.*").drop("latest")


def _select_timestamped_outcomes(results: DataFrame) -> DataFrame:
    return results.select(*_REPLAYED_STATEMENT_KEYS, *_OUTCOME_COLUMNS).dropna(
        subset=["run_timestamp", "statement"]
    )


def get_latest_outcomes(results: DataFrame) -> DataFrame:
    """Return the latest outcome per database, user and statement, by run and then sequence."""
    return _aggregate_latest(_select_timestamped_outcomes(results))


def _merge_outcomes(outcomes: DataFrame) -> DataFrame:
    # This set has at most one entry per run, regardless of how often a statement is replayed.
    run_timestamps = array_distinct(flatten(collect_set("seen_in")))
    return _aggregate_latest(outcomes, run_timestamps.alias("seen_in"))


class OutcomeRegistry:
    """Registry of each statement's latest outcome. Handles late, partial and duplicate run loads."""

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 4):
        self._table = MergedTable(spark, path, _merge_outcomes, max_parts)

    def merge(self, results: DataFrame) -> None:
        """Upsert ``results``, keeping the latest outcome for each statement."""
        self._table.merge(
            _select_timestamped_outcomes(results).withColumn(
                "seen_in", array("run_timestamp")
            )
        )

    def read(self) -> DataFrame:
        """Return the latest outcomes, with the number of ``runs`` that included each statement."""
        stored = self._table.read(
            "database_name string, user_name string, statement string, sequence bigint, "
            "run_timestamp timestamp_ntz, success string, output string, query_length int, "
            "seen_in array<timestamp_ntz>"
        )
        run_count = array_size("seen_in").cast("bigint")
        return stored.withColumn("runs", run_count).drop("seen_in", "query_length")
