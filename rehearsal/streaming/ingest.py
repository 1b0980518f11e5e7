"""Ingest log files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    shiftleft,
    shiftrightunsigned,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from rehearsal.sources.log_files import LogTable
from rehearsal.sources.shipped_files import extract_file_name
from rehearsal.streaming.batches import foreach_batch_idempotent


def read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one delivery row per non-empty file that arrives in ``folder`` or its subdirectories.

    IDs increase with modification time in seconds. A path hash breaks ties within a second.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", "true")
        # Copied files keep their modification time, and by default Spark skips files more than a
        # week older than the newest one.
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    time_bits = shiftleft(unix_seconds("modificationTime"), 31)
    return files_df.select(
        (time_bits + shiftrightunsigned(xxhash64("path"), 33)).alias("delivery_id"),
        extract_file_name(col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_path").alias("path"),
    )


def ingest(deliveries_df: DataFrame, table: LogTable) -> DataStreamWriter:
    """Return a stream writer that loads each file name once, from its first readable delivery."""
    return foreach_batch_idempotent(deliveries_df, table.store, table.load)
