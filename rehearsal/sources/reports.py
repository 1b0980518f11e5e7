"""Export per-run reports in human-readable and spreadsheet-friendly formats."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import asc_nulls_last, desc

from rehearsal.functions.delimited import CSV_WRITE_OPTIONS


def _run_partition_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites only the ``run_id`` partitions present in ``df``."""
    writer = df.write.partitionBy("run_id").mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def export_error_summaries(
    summary_df: DataFrame, folder: str, runs_df: DataFrame
) -> None:
    """Write one headerless CSV per ``run_id``: signature and failure count, most frequent first.

    Runs in ``runs_df`` with no failures get an empty file.
    """
    sorted_df = (
        summary_df.select("run_id", "signature", "failures")
        .repartition("run_id")
        .sortWithinPartitions("run_id", desc("failures"), asc_nulls_last("signature"))
    )
    _run_partition_writer(sorted_df).options(**CSV_WRITE_OPTIONS).csv(folder)
    spark = summary_df.sparkSession
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    for (run_id,) in (
        runs_df.select("run_id")
        .distinct()
        .subtract(summary_df.select("run_id"))
        .collect()
    ):
        path = f"{folder}/{catalog_utils.getPartitionPathString('run_id', run_id)}"
        spark.range(0, numPartitions=1).write.csv(path, mode="overwrite")


def export_run_records(runs_df: DataFrame, folder: str) -> None:
    """Write each run's row, with its settings and counts, as JSON."""
    _run_partition_writer(runs_df).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).json(folder)
