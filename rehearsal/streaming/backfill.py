"""Backfill a streaming job's output table by running the job over historical data."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, xxhash64, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from rehearsal.session import using_settings
from rehearsal.sources.folders import Folder, materialize, scratch_scope
from rehearsal.streaming.batches import catch_up

# There are few output partitions, so each task keeps one file open per partition to avoid a sort.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _shipment_number(df: DataFrame, arrival_order: Column, shipments: int) -> Column:
    """Return a column that assigns each row to one of ``shipments`` equal-width range buckets."""
    # If all rows have the same arrival value, bucket by row hash. Only then are all columns read.
    for candidate_key in (arrival_order, xxhash64(*df.columns)):
        key = candidate_key.cast("decimal(20,0)")
        min_key, max_key = (
            df.select(key.alias("order")).agg(F.min("order"), F.max("order")).first()
        )
        if min_key != max_key:
            return zeroifnull(
                floor((key - min_key) * shipments / (max_key - min_key + 1))
            )
    return lit(0)


def _stage_shipments(
    df: DataFrame, arrival_order: Column, shipments: int, folder: str
) -> None:
    """Partition ``df`` into batches and atomically stage them in ``waiting`` as the next load."""
    batched_df = df.withColumn(
        "shipment", _shipment_number(df, arrival_order, shipments)
    )
    spark = df.sparkSession
    temp_path = f"{folder}/drafts/{uuid.uuid4().hex}"
    with using_settings(spark, _CONCURRENT_WRITER_CONF):
        batched_df.write.partitionBy("shipment").parquet(temp_path)
    staging_dir = Folder(spark, f"{folder}/waiting")
    staging_dir.create()
    Folder(spark, temp_path).move_to(f"{folder}/waiting/{len(staging_dir.names()):09d}")


def _process_shipments(
    spark: SparkSession, folder: str, writer: DataStreamWriter
) -> None:
    """Move each staged batch into ``inbox`` and run the streaming job on it."""
    for load_id in Folder(spark, f"{folder}/waiting").names():
        path = f"{folder}/waiting/{load_id}"
        partitions = [
            name for name in Folder(spark, path).names() if name.startswith("shipment=")
        ]
        for index in sorted(int(name.partition("=")[2]) for name in partitions):
            Folder(spark, f"{path}/shipment={index}").move_to(
                f"{folder}/inbox/{load_id}-{index}"
            )
            catch_up(writer)


def backfill(
    df: DataFrame,
    arrival_order: Column,
    folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
    shipments: int = 2,
) -> None:
    """Stream ``df`` into ``job`` through ``<folder>/inbox``, ordered by numeric ``arrival_order``.

    The range of ``arrival_order`` is split into ``shipments`` equal-width batches. The job stops
    after each batch and restarts from its checkpoint for the next, as it would under a scheduler.

    A later call on the same directory first resumes any interrupted work, then streams only the
    rows missing from ``inbox``, so each row is processed exactly once across reruns.
    """
    spark, inbox = df.sparkSession, f"{folder}/inbox"
    Folder(spark, inbox).create()
    writer = job(
        spark.readStream.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
    )
    with scratch_scope():
        if Folder(spark, f"{folder}/waiting").names():
            catch_up(writer)
            _process_shipments(spark, folder, writer)
            processed_df = spark.read.schema(df.schema).parquet(
                inbox, recursiveFileLookup=True
            )
            df = materialize(df.exceptAll(processed_df))
            if df.isEmpty():
                return
        _stage_shipments(df, arrival_order, shipments, folder)
    _process_shipments(spark, folder, writer)
