"""Scan, archive, audit and load CSV server logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    endswith,
    exists,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from rehearsal.functions import delimited
from rehearsal.functions.expressions import optimization_barrier
from rehearsal.functions.log_fields import log_file_day
from rehearsal.operators.relational import broadcast_if_small, null_safe_join, spread
from rehearsal.schemas import LOG_FIELDS, LOG_SCHEMA, TABLE_SCHEMAS
from rehearsal.sources.folders import materialize, scratch_scope
from rehearsal.sources.shipped_files import (
    repartition_blocks,
    extract_file_name,
    list_files,
    split_raw_records,
    unpack,
)
from rehearsal.sources.table_store import RESET, TableStore

FILE_ENDINGS = (".csv", ".csv.gz")
ARCHIVE_ENDINGS = (".tbz2",)

_ARCHIVE_PARTS_PER_DAY = 8
_FILES_SCHEMA = "delivery_id bigint, file_name string, status string, error string"
_RECORDS_SCHEMA = (
    f"delivery_id bigint, source_file string, member string, {LOG_SCHEMA}, "
    "raw_record string, piece int, section string"
)


def scan_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read well-formed log files in place, adding a ``log_file`` column.

    The codec is inferred from each file's extension, so codecs may be mixed. A missing path or a
    malformed record raises an error; use ``LogTable`` for files that may be corrupt.
    """
    reader = spark.read.schema(LOG_SCHEMA).options(
        **delimited.CSV_OPTIONS, mode="FAILFAST"
    )
    log_df = reader.csv(
        paths if isinstance(paths, str) else list(paths), recursiveFileLookup=True
    )
    return log_df.withColumn("log_file", extract_file_name(col("_metadata.file_path")))


def archive_by_day(log: DataFrame, folder: str, compression: str = "bzip2") -> None:
    """Write the log as CSV partitioned by ``day``, overwriting only the days it contains.

    Every value is quoted so that readers do not strip a byte-order mark from the start of a file.
    Records are written as text because Spark's CSV writer would quote nulls as well.
    """
    record = delimited.join_fields(
        [delimited.quote_field(col(name)) for name in LOG_FIELDS], ","
    )
    day = coalesce(log_file_day(), lit("unknown")).alias("day")
    # Salt the key: compression is slow, and shuffling on a few distinct days would skew the tasks.
    salt = pmod(F.hash("event_time"), lit(_ARCHIVE_PARTS_PER_DAY)).alias("part")
    records_df = log.select(record.alias("record"), day, salt).hint(
        "rebalance", "day", "part"
    )
    writer = records_df.drop("part").write.partitionBy("day").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").text(folder, compression)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``archive_by_day``, including the ``day`` partition column."""
    reader = spark.read.schema(f"{LOG_SCHEMA}, day string")
    return reader.options(**delimited.CSV_OPTIONS, mode="FAILFAST").csv(folder)


def file_name_ends_with(suffixes: Sequence[str]) -> Column:
    """Return whether a delivery's ``file_name`` ends with any of ``suffixes``."""
    return exists(lit(list(suffixes)), lambda suffix: endswith("file_name", suffix))


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Parse each raw record into ``fields`` and add the validity flag ``good``.

    The flag is null for trailer rows and for all but the first fragment of a split record.
    """
    record = col("raw_record")
    fields = optimization_barrier(delimited.parse_fields(record, LOG_FIELDS, ","))
    is_well_formed = isnull("fields.miscounted") & delimited.has_balanced_quotes(record)
    is_valid = when(col("piece") == 0, is_well_formed).when(col("piece") == 1, False)
    return records_df.withColumn("fields", fields).withColumn("good", is_valid)


def _with_status(files_df: DataFrame, default_status: Column) -> DataFrame:
    """Add a ``status`` column: ``unreadable``, ``repeated`` or the value of ``default_status``.

    A delivery is ``repeated`` if an earlier readable delivery has the same file name.
    """
    is_supported = file_name_ends_with(FILE_ENDINGS + ARCHIVE_ENDINGS)
    files_df = files_df.withColumn(
        "error", when(is_supported, col("error")).otherwise("unknown format")
    )
    is_readable = isnull("error")
    first_readable_df = files_df.groupBy("file_name").agg(
        F.min(when(is_readable, col("delivery_id"))).alias("first_readable")
    )
    is_duplicate = col("delivery_id") > col("first_readable")
    status = (
        when(~is_readable, "unreadable")
        .when(is_duplicate, "repeated")
        .otherwise(default_status)
    )
    return null_safe_join(files_df, first_readable_df, ["file_name"]).withColumn(
        "status", status
    )


def audit_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Count valid and invalid records per delivery to distinguish corrupt files from low traffic.

    ``status`` is ``unreadable``, ``repeated``, ``empty``, ``damaged`` or ``ok``.
    """
    counts_df = materialize(
        _with_fields(split_raw_records(repartition_blocks(unpack(deliveries_df))))
        .groupBy("delivery_id", "file_name")
        .agg(
            count_if("good").alias("good"),
            count_if(~col("good")).alias("bad"),
            F.max("bytes").alias("bytes"),
            F.max("error").alias("error"),
        )
    )
    num_valid = col("good")
    num_invalid = col("bad")
    status = (
        when(num_valid + num_invalid == 0, "empty")
        .when(num_invalid > 0, "damaged")
        .otherwise("ok")
    )
    return _with_status(counts_df, status).select(
        "delivery_id",
        "file_name",
        "bytes",
        when(isnull("error"), num_valid).alias("good_records"),
        when(isnull("error"), num_invalid).alias("bad_records"),
        "status",
    )


class LogTable:
    """Log records stored in Parquet, with a quarantine and a manifest of all deliveries.

    Deliveries are deduplicated by file name across loads, keeping the first readable one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def load(self, deliveries_df: DataFrame, label: str = "load") -> None:
        """Append the deliveries' records, or overwrite the table if ``label`` is ``RESET``.

        Corruption can only be ruled out by reading a file to the end. Each file is therefore
        decompressed once into a temporary staging table, and only new, readable files are parsed.
        """
        with scratch_scope(), self.store.commit(label) as commit:
            blocks_df = materialize(unpack(deliveries_df))
            loaded_df = self.files().filter(
                (col("status") == "loaded") & lit(label != RESET)
            )
            trailers_df = blocks_df.filter(isnotnull("bytes")).join(
                loaded_df.select("file_name", lit("repeated").alias("seen")),
                "file_name",
                "left",
            )
            files_df = _with_status(trailers_df, coalesce("seen", lit("loaded")))
            new_files_df = commit.append(
                "files", files_df.select(loaded_df.columns)
            ).filter("status = 'loaded'")
            new_files_df = broadcast_if_small(new_files_df, new_files_df.count())
            new_blocks_df = spread(blocks_df).join(
                new_files_df, "delivery_id", "left_semi"
            )
            # Sort by file name so that queries for one log file can skip unrelated row groups.
            records_df = self._parsed(new_blocks_df).sortWithinPartitions(
                "section", "source_file"
            )
            commit.append("records", records_df, partition_by=["section"])

    @staticmethod
    def _parsed(blocks_df: DataFrame) -> DataFrame:
        is_valid = col("good")
        records_df = _with_fields(
            split_raw_records(blocks_df).filter(isnotnull("raw_record"))
        )
        return records_df.select(
            "delivery_id",
            col("file_name").alias("source_file"),
            "member",
            *[f"fields.{name}" for name in LOG_FIELDS],
            when(is_valid, None).otherwise(col("raw_record")).alias("raw_record"),
            "piece",
            when(is_valid, "log").otherwise("quarantine").alias("section"),
        )

    def _section(self, name: str) -> DataFrame:
        return self.store.read("records", _RECORDS_SCHEMA).filter(
            col("section") == name
        )

    def records(self) -> DataFrame:
        """Return valid records with ``delivery_id``, ``source_file`` and archive ``member``."""
        return self._section("log").select(
            "delivery_id", "source_file", "member", *LOG_FIELDS
        )

    def read(self) -> DataFrame:
        """Return valid records in the operators' input schema: the log fields and ``log_file``."""
        return self.records().select(*LOG_FIELDS, col("source_file").alias("log_file"))

    def quarantine(self) -> DataFrame:
        """Return the raw records that have an unclosed quote or the wrong number of fields.

        An oversized unterminated record is split across rows, with ``piece`` numbered from 1.
        For all other records, ``piece`` is 0.
        """
        return self._section("quarantine").select(
            "delivery_id", "source_file", "member", "raw_record", "piece"
        )

    def files(self) -> DataFrame:
        """Return all deliveries: ``loaded``, ``repeated``, or ``unreadable`` with an ``error``."""
        return self.store.read("files", _FILES_SCHEMA)


class ActiveLog:
    """The current log source for configured runs, replaced by each call to ``declare``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loaded = LogTable(spark, path)

    def declare(self, source: str) -> None:
        """Load ``source`` as the active log. A Parquet table is referenced instead of copied."""
        if source.endswith(".parquet"):
            link_df = self._spark.range(1, numPartitions=1).select(
                lit(source).alias("path")
            )
            with self._loaded.store.commit(RESET) as commit:
                commit.replace("link", link_df)
        else:
            self._loaded.load(list_files(self._spark, [source]), RESET)

    def read(self) -> DataFrame:
        """Return the records with their ``log_file``, or an empty DataFrame if no log is set."""
        if link := self._loaded.store.read("link", "path string").first():
            return self._spark.read.schema(TABLE_SCHEMAS["server_log"]).parquet(
                link.path
            )
        return self._loaded.read()

    def unreadable(self) -> DataFrame:
        """Return each unreadable ``log_file`` in the active log, with an ``error``."""
        unreadable_df = self._loaded.files().filter("status = 'unreadable'")
        grouped_by_file = unreadable_df.groupBy(col("file_name").alias("log_file"))
        return grouped_by_file.agg(F.min("error").alias("error"))
