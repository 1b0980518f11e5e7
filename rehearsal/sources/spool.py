"""Read and write results in the bulk-load format: nine ``~``-delimited fields with quoted strings.

A *spool* is a DataFrame of raw records from these files, with the columns ``spool_file``,
``record_no`` and ``raw_record``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    raise_error,
    regexp_replace,
    shiftleft,
    substring_index,
    when,
)

from rehearsal.functions import delimited
from rehearsal.functions.expressions import (
    optimization_barrier,
    parse_integer,
    replace_all,
)
from rehearsal.functions.times import run_label
from rehearsal.operators.relational import prefilter_by_keys
from rehearsal.schemas import RESULT_FIELDS
from rehearsal.sources.folders import materialize
from rehearsal.sources.results import ResultTable, with_serial_number
from rehearsal.sources.shipped_files import (
    repartition_blocks,
    list_files,
    split_raw_records,
    unpack,
)

SEPARATOR = "~"
# The separator between the date (yyyyMMdd) and time (HH:mm:ss) in each timestamp field.
_DATETIME_SEPARATORS = {
    "run_timestamp": "  ",
    "timestamp_start": " ",
    "timestamp_end": " ",
}

_RECORD_KEY = ("spool_file", "record_no")
_RECORD_KEY_SCHEMA = "spool_file string, record_no bigint"


def _format_field(name: str) -> Column:
    text = col(name).cast("string")
    if name in _DATETIME_SEPARATORS:
        truncated_timestamp = replace_all(substring_index(text, ".", 1), "-", "")
        return replace_all(truncated_timestamp, " ", _DATETIME_SEPARATORS[name])
    return delimited.quote_field(text) if RESULT_FIELDS[name] == "string" else text


def _parse_field(name: str, text: Column) -> Column:
    if name in _DATETIME_SEPARATORS:
        pattern = rf"\A(?!0000)(\d{{4}})(\d\d)(\d\d){_DATETIME_SEPARATORS[name]}(\d\d:\d\d:\d\d)\z"
        normalized = regexp_replace(text, pattern, "$1-$2-$3 $4")
        return when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))
    return text if RESULT_FIELDS[name] == "string" else parse_integer(text)


def format_spool_record() -> Column:
    """Serialize a result row without a trailing line feed, truncating timestamps to seconds."""
    return delimited.join_fields(map(_format_field, RESULT_FIELDS), SEPARATOR)


def write_spool_files(results_df: DataFrame, folder: str) -> None:
    """Write results as text files to a new directory, partitioned by run."""
    records_df = results_df.select(
        format_spool_record(), run_label(col("run_timestamp")).alias("run")
    )
    records_df.write.partitionBy("run").text(folder)


def read_spool_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read completed spool files. Record numbers increase but are not consecutive."""
    files_df = list_files(spark, paths).withColumn("file_name", col("path"))
    raise_read_error = raise_error(concat_ws(": ", "file_name", "error"))
    return (
        split_raw_records(repartition_blocks(unpack(files_df)))
        .filter(
            when(isnull("error"), isnotnull("raw_record")).otherwise(raise_read_error)
        )
        .select(
            col("file_name").alias("spool_file"),
            (shiftleft("block_no", 32) + col("record_in_block") + 1).alias("record_no"),
            "raw_record",
        )
    )


def parse_spool(spool_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse records into typed result fields, adding a rejection ``reason`` to invalid records.

    The reason is the first that applies of ``quoting``, ``field_count``, ``bad_time`` and
    ``bad_length``. ``keep`` lists additional input columns to pass through.
    """
    record = col("raw_record")
    fields = delimited.parse_fields(record, RESULT_FIELDS, SEPARATOR)
    raw_fields = {name: col(f"fields.{name}") for name in RESULT_FIELDS}

    def has_parse_error(name: str) -> Column:
        return raw_fields[name].isNotNull() & isnull(name)

    reason = (
        when(~delimited.has_valid_field_quoting(record, SEPARATOR), "quoting")
        .when(isnotnull("fields.miscounted"), "field_count")
        .when(reduce(or_, map(has_parse_error, _DATETIME_SEPARATORS)), "bad_time")
        .when(has_parse_error("query_length"), "bad_length")
    )
    return (
        spool_df.select(
            *_RECORD_KEY,
            *keep,
            "raw_record",
            optimization_barrier(fields).alias("fields"),
        )
        .withColumns(
            {name: _parse_field(name, text) for name, text in raw_fields.items()}
        )
        .withColumn("reason", reason)
        .drop("fields")
    )


def rejected_records(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the records that failed validation, with their rejection reason."""
    return parsed_df.filter(isnotnull("reason")).select(
        *_RECORD_KEY, *keep, "reason", "raw_record"
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return parsed_df.filter(isnull("reason")).select(*_RECORD_KEY, *RESULT_FIELDS)


def error_log(table: ResultTable) -> DataFrame:
    """Return the records rejected by previous loads into ``table``."""
    return table.store.read(
        "rejects", f"{_RECORD_KEY_SCHEMA}, reason string, raw_record string"
    )


def load_spool(spool_df: DataFrame, table: ResultTable) -> DataFrame:
    """Append valid records to ``table`` and return them, writing invalid ones to its error log.

    The load is idempotent: records already in the table or error log are skipped, so a file can be
    reloaded even after more records have been appended to it.
    """
    existing_keys_df = (
        table.read(_RECORD_KEY_SCHEMA)
        .select(*_RECORD_KEY)
        .union(error_log(table).select(*_RECORD_KEY))
    )
    existing_keys_df = prefilter_by_keys(existing_keys_df, spool_df, ["spool_file"])
    parsed_df = materialize(
        parse_spool(spool_df.join(existing_keys_df, list(_RECORD_KEY), "left_anti"))
    )
    with table.store.commit() as commit:
        commit.append("rejects", rejected_records(parsed_df))
        return table.write(
            commit, with_serial_number(filter_valid_records(parsed_df), _RECORD_KEY)
        )
