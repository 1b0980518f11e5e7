"""Null-safe, skew-tolerant joins and aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, equal_null, xxhash64

from rehearsal.session import get_task_count
from rehearsal.sources.folders import count_input_files, materialize

# A join side gets a broadcast hint only if it is known to have at most this many narrow rows.
BROADCAST_ROWS = 200_000
HOT_GROUP_ROWS = 100_000

# Only the top N groups are treated as hot; any other group holds just a small share of the rows.
_MAX_HOT_GROUPS = 1000
_SAMPLED_PER_HOT_GROUP = 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Also useful when the right side was just aggregated on ``keys``. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting skewed
    partitions. This join shuffles both sides, so AQE can split them.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the upper bound ``max_rows`` is small; otherwise let Spark decide."""
    return (
        broadcast(rows) if max_rows is not None and max_rows <= BROADCAST_ROWS else rows
    )


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in a large ``history`` whose ``keys`` occur in ``batch``.

    If the batch has few keys, a broadcast semi join drops the other rows before any shuffle.
    """
    hashes = materialize(batch.select(xxhash64(*keys).alias("_hash")).distinct())
    if hashes.count() > BROADCAST_ROWS:
        return history
    return history.join(broadcast(hashes), xxhash64(*keys) == col("_hash"), "left_semi")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition so that expensive downstream text processing uses every core.

    SQL text compresses so well that Spark reads a moderate input in only one or two tasks. An
    input with at least one file per core is returned unchanged.
    """
    task_count = get_task_count(rows.sparkSession)
    return (
        rows.repartition(task_count) if count_input_files(rows) < task_count else rows
    )


def aggregate_by_hash(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, optimized for sort-based aggregates over strings.

    Timestamps and statements tend to share prefixes, which makes them slow to sort. Prepending a
    hash of the keys resolves nearly every comparison within the sorter's eight-byte prefix.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column, hot_rows: int) -> list[int]:
    """Return the key hashes of the groups estimated by sampling to exceed ``hot_rows`` rows."""
    sample = rows.sample(min(1.0, _SAMPLED_PER_HOT_GROUP / hot_rows), seed=1)
    key_counts = (
        sample.groupBy(key_hash).count().filter(col("count") >= _SAMPLED_PER_HOT_GROUP)
    )
    return [row[0] for row in key_counts.orderBy(desc("count")).take(_MAX_HOT_GROUPS)]


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add each group's ``aggregates`` to all of its rows, for groups of any size.

    Regular groups use a window. The few hot groups are aggregated and broadcast-joined back, so
    their rows stay in their input partitions. Sampling only selects the strategy and does not
    affect the result. The input is materialized first so that its source is read only once.
    """
    rows = materialize(rows)
    key_hash = xxhash64(*keys)
    window = Window.partitionBy(key_hash, *keys)
    windowed = {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    hot_hashes = _find_hot_key_hashes(rows, key_hash, hot_rows)
    if not hot_hashes:
        return rows.withColumns(windowed)
    skewed = rows.filter(key_hash.isin(hot_hashes))
    totals = skewed.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    joined = null_safe_join(
        skewed.drop(*aggregates), broadcast_if_small(totals, len(hot_hashes)), keys
    )
    return (
        rows.filter(~key_hash.isin(hot_hashes))
        .withColumns(windowed)
        .unionByName(joined)
    )
