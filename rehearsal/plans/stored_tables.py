"""Jobs that load, export and maintain the result table and the registries."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, octet_length, regexp_extract

from rehearsal.functions.times import run_label
from rehearsal.operators.registries import OutcomeRegistry, StatementRegistry
from rehearsal.replay.closeout import finalize_runs
from rehearsal.schemas import RESULT_FIELDS
from rehearsal.sources import spool
from rehearsal.sources.folders import materialize, new_scratch_path, scratch_scope
from rehearsal.sources.results import ResultTable
from rehearsal.sources.table_store import TableStore
from rehearsal.sources.tables import read_table


def _open_result_table(spark: SparkSession, output: str | None) -> ResultTable:
    return ResultTable(spark, output or new_scratch_path(spark, "results"))


def result_spool_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the spool into a table of existing results and return the appended rows."""
    table = _open_result_table(spark, output)
    table.create(read_table(spark, data_dir, "replay_results"))
    loaded = spool.load_spool(read_table(spark, data_dir, "result_spool"), table)
    return loaded.select("spool_file", "record_no", "sequence", *RESULT_FIELDS)


def result_spool_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the spool records that a load would reject, with the reason for each."""
    rejects = spool.rejected_records(
        spool.parse_spool(read_table(spark, data_dir, "result_spool"))
    )
    with TableStore(
        spark, output or new_scratch_path(spark, "quarantine")
    ).commit() as commit:
        return commit.replace("rejects", rejects)


def rejects_by_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the spool and summarize the load's error log by file and reason."""
    table = _open_result_table(spark, output)
    spool.load_spool(read_table(spark, data_dir, "result_spool"), table)
    return (
        spool.error_log(table)
        .groupBy("spool_file", "reason")
        .agg(
            count("*").alias("records"),
            min_by("raw_record", "record_no").alias("example"),
        )
    )


def result_spool_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the results in the bulk-load format and validate that the files can be loaded."""
    results = read_table(spark, data_dir, "replay_results")
    output = output or new_scratch_path(spark, "spool")
    spool.write_spool_files(results, output)
    parsed = spool.parse_spool(spool.read_spool_files(spark, [output]))
    if reject_count := spool.rejected_records(parsed).count():
        raise ValueError(f"{reject_count} records in {output} would not load")
    return results.select("sequence", spool.format_spool_record().alias("record"))


def spool_export_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the results in the bulk-load format and return record and byte counts per run."""
    output = output or new_scratch_path(spark, "spool")
    spool.write_spool_files(read_table(spark, data_dir, "replay_results"), output)
    return (
        spool.read_spool_files(spark, [output])
        .groupBy(regexp_extract("spool_file", r"/run=([^/]*)/[^/]*\z", 1).alias("run"))
        .agg(
            count("*").alias("records"),
            F.sum(octet_length("raw_record") + 1).alias("bytes"),
        )
    )


def import_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append earlier runs to a result table and return the sequence range assigned to each."""
    results = read_table(spark, data_dir, "replay_results")
    renamed = results.withColumnRenamed("sequence", "source_sequence")
    stored = _open_result_table(spark, output).append(
        renamed, ["run_timestamp", "source_sequence"]
    )
    return stored.groupBy("run_timestamp").agg(
        F.min("sequence").alias("first_sequence"),
        F.max("sequence").alias("last_sequence"),
    )


def result_table_reset_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise renumbering: populate and reset a table, append the first run, then the rest."""
    results = read_table(spark, data_dir, "replay_results")
    table = _open_result_table(spark, output)
    table.create(results)
    table.reset()
    is_first_run = _equals_extreme_value(results, "run_timestamp", F.min)
    renamed = results.withColumnRenamed("sequence", "source_sequence")
    for batch in (renamed.filter(is_first_run), renamed.filter(~is_first_run)):
        table.append(batch, ["run_timestamp", "source_sequence"])
    stored = table.read("source_sequence bigint")
    return stored.select(
        "source_sequence", "sequence", "run_timestamp", "statement", "success"
    )


def result_concurrent_append(
    spark: SparkSession, data_dir: str, output: str | None = None, writers: int = 8
) -> DataFrame:
    """Append runs to an empty table concurrently, using a separate writer for each run."""
    table = _open_result_table(spark, output)
    table.reset()
    results = read_table(spark, data_dir, "replay_results")
    renamed = results.withColumnRenamed("sequence", "source_sequence")

    def append_run(run_id: str) -> None:
        with scratch_scope():
            run_results = partitioned.filter(col("run_id") == run_id)
            ResultTable(spark, table.store.path).append(
                run_results, ["source_sequence"]
            )

    with scratch_scope(), ThreadPoolExecutor(writers) as pool:
        labelled = renamed.withColumn("run_id", run_label(col("run_timestamp")))
        partitioned = materialize(labelled, partition_by="run_id")
        list(
            pool.map(
                append_run,
                [run_id for (run_id,) in partitioned[["run_id"]].distinct().collect()],
            )
        )
    stored = table.read("source_sequence bigint")
    return stored.select("source_sequence", "sequence", *RESULT_FIELDS)


def run_closeout_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize each finished or stopped run and report its settings, counts, rejects and errors."""
    results = read_table(spark, data_dir, "replay_results")
    spool_records = read_table(spark, data_dir, "result_spool")
    configs = read_table(spark, data_dir, "run_configs")
    return finalize_runs(
        results, spool_records, configs, output or new_scratch_path(spark, "closeout")
    )


def statement_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert older log files into the registry, then the latest twice to exercise idempotency."""
    log = read_table(spark, data_dir, "server_log")
    registry = StatementRegistry(spark, output or new_scratch_path(spark, "statements"))
    is_latest_file = _equals_extreme_value(log, "log_file", F.max)
    for batch_filter in (~is_latest_file, is_latest_file, is_latest_file):
        registry.merge(log.filter(batch_filter))
    return registry.read()


def latest_outcome_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert runs into the outcome registry out of order: latest, older, then latest again."""
    results = read_table(spark, data_dir, "replay_results")
    registry = OutcomeRegistry(spark, output or new_scratch_path(spark, "outcomes"))
    is_latest_run = _equals_extreme_value(results, "run_timestamp", F.max)
    for batch_filter in (is_latest_run, ~is_latest_run, is_latest_run):
        registry.merge(results.filter(batch_filter))
    return registry.read()


def _equals_extreme_value(
    df: DataFrame, col_name: str, agg_func: Callable[[str], Column]
) -> Column:
    """Build a null-safe predicate matching rows with the column's minimum or maximum value."""
    value = df.agg(agg_func(col_name).cast("string")).first()[0]
    return col(col_name).eqNullSafe(lit(value).cast(df.schema[col_name].dataType))
