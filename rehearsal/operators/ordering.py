"""Row numbers and running totals over groups of any size.

A window function processes each group in a single task, and here a group may be a lane, a pooled
session or a whole table. These operators split groups into partitions that are processed in
parallel, and apply the group-wide window to only one summary row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from rehearsal.operators.relational import broadcast_if_small, null_safe_join
from rehearsal.sources.folders import materialize


def _to_sort_columns(columns: Sequence[str | Column]) -> list[Column]:
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in columns
    ]


def with_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    max_groups: int | None = None,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number, sorted by ``order`` within each ``by`` group, and ``group_size``.

    Columns given by name sort ascending with nulls last. Spark picks the range partitions by
    sampling, so they are balanced regardless of key skew. ``max_groups`` is a known upper bound on
    the number of groups; a small one enables a broadcast join, which avoids a shuffle.
    """
    sort_keys = _to_sort_columns([*by, *order])
    # The source partition ID breaks ties, so long runs of equal keys can span range partitions.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    stats = partitioned.groupBy(*by, "_slice").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    with_offsets = (
        _with_group_offsets(partitioned, stats, by, max_groups)
        if by
        else _with_global_offsets(partitioned, stats)
    )
    row_number = (col("_row") + col("_shift")).alias(name)
    return with_offsets.select(*df.columns, row_number, "group_size")


def _with_group_offsets(
    partitioned: DataFrame, stats: DataFrame, by: Sequence[str], max_groups: int | None
) -> DataFrame:
    """Add ``_shift``, the offset from a row's ID in its partition to its number in its group."""
    window = Window.partitionBy(*by)
    offset = F.sum("_rows").over(window.orderBy("_slice")) - col("_last")
    offsets = stats.withColumns(
        {"_shift": offset, "group_size": F.sum("_rows").over(window)}
    )
    return null_safe_join(
        partitioned, broadcast_if_small(offsets, max_groups), [*by, "_slice"]
    )


def _with_global_offsets(partitioned: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``_shift`` to ungrouped rows. One offset per partition fits in the plan as a literal."""
    total, offsets = 0, {}
    for partition_id, row_count, last_row_id in sorted(stats.collect()):
        total += row_count
        offsets[partition_id] = total - last_row_id
    offsets_csv = ",".join(
        str(offsets.get(partition_id, 0))
        for partition_id in range(max(offsets, default=0) + 1)
    )
    offset = split(lit(offsets_csv), ",").cast("array<bigint>")[col("_slice")]
    return partitioned.withColumns(
        {"_shift": offset, "group_size": lit(total).cast("bigint")}
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per group in ``order``, including the current row.

    ``block`` splits each group into blocks and must be non-decreasing in ``order``: for example, a
    command number divided by a constant, or a timestamp truncated to the minute.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    df = materialize(df.withColumns({"_block": block, **sums, **maxima}))

    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*by, "_block")
        .agg(*[func(name).alias(name) for name, func in agg_funcs.items()])
        .withColumns(
            {
                name: func(name).over(preceding_blocks)
                for name, func in agg_funcs.items()
            }
        )
        .dropna(how="all", subset=list(agg_funcs))
        .withColumn("_carried", lit(True))
    )
    # Seed each block with an extra first row holding the aggregates of all preceding blocks.
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*_to_sort_columns(["_carried", *order]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
        .filter(isnull("_carried"))
        .drop("_block", "_carried")
    )
