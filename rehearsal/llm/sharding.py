"""Reshard Parquet files with minimal data movement.

A shard is a list of files. A minimum-cost flow determines how many bytes of each file go to each
shard, and blocks of rows are assigned to those transfers. Only files split across multiple shards
are rewritten. The new layout references all other files in place, and nothing is deleted.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    map_values,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rehearsal.llm.batches import unique_column_name, align_batches_by_key
from rehearsal.llm.flow import Edge, min_cost_flow
from rehearsal.operators.relational import broadcast_if_small
from rehearsal.sources.folders import materialize, scratch_scope

BLOCKS_PER_SHARD = 256

_ID_BYTES = 8
_MANIFEST_SCHEMA = "path string, shard int, n_rows bigint"
# Spark formats local file URIs inconsistently, as either file:/ or file:///.
_HOSTLESS_URI = r"^(\w+):///"


class ShardFile(NamedTuple):
    """A manifest entry: a Parquet file's URI, shard and row count."""

    path: str
    shard: int
    n_rows: int


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from a file to a shard."""

    path: str
    shard: int
    size: int


def document_size() -> Column:
    """Return the row size in bytes: the text length (0 if null) plus 8 for the ID."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + _ID_BYTES


def _file_path(df: DataFrame) -> Column:
    return regexp_replace(
        df.metadataColumn("_metadata")["file_path"], _HOSTLESS_URI, "$1:/"
    )


def _row_index(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["row_index"]


def _create_file_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a lookup table with about one row per file, with a broadcast hint if it is small."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return broadcast_if_small(spark.createDataFrame(table, schema), len(rows))


def _read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    return spark.read.schema(schema).parquet(*escaped_paths)


class Layout:
    """A mapping of ``files`` to shards. Like Spark's file listing, it holds one entry per file."""

    def __init__(
        self, spark: SparkSession, schema: StructType, files: Sequence[ShardFile]
    ):
        self.spark = spark
        self.schema = schema
        self.files = sorted(files)

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Build a layout from a plain Parquet table, with one shard per file."""
        df = spark.read.parquet(path)
        row_counts = sorted(df.groupBy(_file_path(df)).count().collect())
        files = [
            ShardFile(path, shard, count)
            for shard, (path, count) in enumerate(row_counts)
        ]
        return cls(spark, df.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load the layout that ``reshard`` saved in ``folder``."""
        files = [
            ShardFile(*row)
            for row in spark.read.parquet(f"{folder}/manifest").collect()
        ]
        return cls(spark, spark.read.parquet(f"{folder}/schema").schema, files)

    def save(self, folder: str) -> None:
        _read_files(self.spark, [], self.schema).write.parquet(f"{folder}/schema")
        _create_file_lookup(self.spark, self.files, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )

    def scan(self) -> DataFrame:
        """Read all rows as stored."""
        return _read_files(self.spark, [file.path for file in self.files], self.schema)

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot`` (0-based index in the shard)."""
        shard_row_counts, offsets = defaultdict(int), []
        for file in self.files:
            offsets.append((file.path, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.n_rows
        df = self.scan()
        files = _create_file_lookup(
            self.spark, offsets, "path string, shard int, at bigint"
        )
        data_cols = [df[f"`{name}`"] for name in df.drop("shard", "slot").columns]
        slot = (files["at"] + _row_index(df)).alias("slot")
        return df.join(files, _file_path(df) == files["path"]).select(
            *data_cols, files["shard"], slot
        )


def plan_transfers(
    held: Sequence[Transfer], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that move the fewest bytes, given the current assignments in ``held``.

    Bytes that stay in their shard cost nothing; all others pass through a single hub node at a
    cost of 1 per byte. This keeps the network size linear in the number of files and shards.
    """
    total_bytes = sum(file.size for file in held)
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into shards of {sum(capacities)}"
        )
    edges = [
        Edge(shard, "sink", capacity, 0) for shard, capacity in enumerate(capacities)
    ]
    edges += [
        Edge("hub", shard, capacity, 0) for shard, capacity in enumerate(capacities)
    ]
    for file in held:
        edges += [
            Edge("source", file, file.size, 0),
            Edge(file, file.shard, file.size, 0),
        ]
        edges.append(Edge(file, "hub", file.size, 1))
    edge_flows = [
        pair for pair in zip(edges, min_cost_flow(edges, "source", "sink")) if pair[1]
    ]

    demands = deque(
        [edge.head, size] for edge, size in edge_flows if edge.tail == "hub"
    )
    transfers = []
    for edge, size in edge_flows:
        if isinstance(edge.tail, Transfer) and edge.head != "hub":
            transfers.append(Transfer(edge.tail.path, edge.head, size))
        while edge.head == "hub" and size:
            transfer_size = min(size, demands[0][1])
            transfers.append(Transfer(edge.tail.path, demands[0][0], transfer_size))
            size, demands[0][1] = size - transfer_size, demands[0][1] - transfer_size
            if not demands[0][1]:
                demands.popleft()
    return transfers


def _assign_blocks_to_transfers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each file's blocks, largest first, to its transfer with the most remaining quota."""
    for batch, groups in align_batches_by_key(batches, ["file"]):
        sizes = batch["size"].to_pylist()
        assigned_shards = []
        for group in groups:
            shards, remaining = (
                batch[name][group.start].as_py() for name in ("shards", "quotas")
            )
            remaining = np.array(remaining)
            for size in sizes[group]:
                target_index = remaining.argmax()
                remaining[target_index] -= size
                assigned_shards.append(shards[target_index])
        blocks = batch.select(["file", "bucket", "part"])
        yield blocks.append_column("shard", pa.array(assigned_shards, pa.int32()))


def _route_blocks(row_sizes: DataFrame, files: DataFrame) -> DataFrame:
    """Return the target ``shards`` for each ``file`` and ``bucket``.

    Each bucket of a file is normally one block, so identical texts stay together. A bucket is only
    split into multiple blocks if it is too large for the file's transfers, as with many duplicates.
    """
    bucket_keys = ["file", "bucket"]
    df = row_sizes.join(files.drop("shards", "quotas"), "path")
    df = df.withColumn("bucket", pmod("text_hash", "buckets"))
    skewed_buckets = materialize(
        df.groupBy(*bucket_keys)
        .agg(
            least(ceil(F.sum("size") / F.max("heaviest")), F.count("*")).alias("parts")
        )
        .where("parts > 1")
    )
    skewed_buckets = broadcast_if_small(skewed_buckets, skewed_buckets.count())
    blocks = (
        df.join(skewed_buckets, bucket_keys, "left")
        .groupBy(
            *bucket_keys, coalesce(pmod("position_hash", "parts"), lit(0)).alias("part")
        )
        .agg(F.sum("size").alias("size"))
    )
    sort_cols = [desc("size"), "bucket", "part"]
    # Attach the transfer list to only the first block of each file.
    is_first = row_number().over(Window.partitionBy("file").orderBy(*sort_cols)) == 1
    transfers = files.select("file", "shards", "quotas", lit(True).alias("is_first"))
    routed = (
        blocks.withColumn("is_first", is_first)
        .join(transfers, ["file", "is_first"], "left")
        .repartition("file")
        .sortWithinPartitions("file", *sort_cols)
        .mapInArrow(
            _assign_blocks_to_transfers,
            "file int, bucket bigint, part bigint, shard int",
        )
    )
    shards = map_from_entries(collect_list(struct("part", "shard"))).alias("shards")
    return (
        routed.groupBy(*bucket_keys)
        .agg(shards)
        .join(skewed_buckets, bucket_keys, "left")
        .fillna({"parts": 1})
    )


def _write_shards(
    df: DataFrame, files: DataFrame, routes: DataFrame, folder: str
) -> list[ShardFile]:
    """Write rows partitioned by target shard. Tasks write what they read, without repartitioning."""
    spark = df.sparkSession
    shard_col = unique_column_name(df, "shard")
    keyed = df.select(struct("*").alias("row"), *_row_keys(df))
    routed = (
        keyed.join(files.select("path", "file", "buckets"), "path")
        .withColumn("bucket", pmod("text_hash", "buckets"))
        .join(broadcast_if_small(routes, routes.count()), ["file", "bucket"])
        .select("row.*", col("shards")[pmod("position_hash", "parts")].alias(shard_col))
    )
    routed.write.parquet(folder, partitionBy=shard_col)
    written = spark.read.schema(routed.schema).parquet(folder)
    return [
        ShardFile(*row)
        for row in written.groupBy(_file_path(written), shard_col).count().collect()
    ]


def _row_keys(df: DataFrame) -> list[Column]:
    return [
        _file_path(df).alias("path"),
        xxhash64("text").alias("text_hash"),
        xxhash64(_row_index(df)).alias("position_hash"),
    ]


def reshard(source: Layout, shares: Sequence[int], output_path: str) -> Layout:
    """Reshard ``source`` in proportion to ``shares``, then save and return the new layout.

    Shards are numbered from 0, and source shards beyond the new range are emptied. A shard deviates
    from its target size by at most one block per contributing file. ``output_path`` must be new.
    The source layout stays valid. The manifest is written last and commits the new layout.

    Every row goes to exactly one shard with all its columns, regardless of column names, duplicates
    or nulls. Texts are never split. Empty input produces a layout with no files.
    """
    spark, df = source.spark, source.scan()
    with scratch_scope():
        row_sizes = materialize(
            df.select(*_row_keys(df), document_size().alias("size"))
        )
        file_sizes = dict(row_sizes.groupBy("path").sum("size").collect())
        nonempty_files = [file for file in source.files if file.path in file_sizes]
        total_bytes = sum(file_sizes.values())
        capacities = [-(-total_bytes * share // sum(shares)) for share in shares]
        current_assignments = [
            Transfer(file.path, file.shard, file_sizes[file.path])
            for file in nonempty_files
        ]
        transfers = defaultdict(dict)
        for path, shard, size in plan_transfers(current_assignments, capacities):
            transfers[path][shard] = size

        block_bytes = total_bytes // (len(shares) * BLOCKS_PER_SHARD) + 1
        lookup_rows = []
        for file_id, (path, _, size) in enumerate(current_assignments):
            shards, quotas = zip(*transfers[path].items())
            max_bucket_bytes = max(max(quotas) // 2, 4 * block_bytes)
            lookup_rows.append(
                (
                    path,
                    file_id,
                    size // block_bytes + 1,
                    max_bucket_bytes,
                    shards,
                    quotas,
                )
            )
        files = _create_file_lookup(
            spark,
            lookup_rows,
            "path string, file int, buckets bigint, heaviest bigint,"
            " shards array<int>, quotas array<bigint>",
        )
        routes = materialize(_route_blocks(row_sizes, files))
        targets = routes.select("file", explode(map_values("shards")).alias("shard"))
        targets = targets.groupBy("file").agg(F.min("shard"), F.max("shard")).collect()
        output_files = [
            nonempty_files[file_id]._replace(shard=low)
            for file_id, low, high in targets
            if low == high
        ]
        if split_paths := [
            nonempty_files[file_id].path
            for file_id, low, high in targets
            if low != high
        ]:
            output_files += _write_shards(
                _read_files(spark, split_paths, source.schema),
                files,
                routes,
                f"{output_path}/files",
            )
    layout = Layout(spark, source.schema, output_files)
    layout.save(output_path)
    return layout
