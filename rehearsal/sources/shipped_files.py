"""Ingest plain, compressed and archived CSV files.

Spark's CSV source cannot read tar archives or detect truncated files and unclosed quotes. Instead,
tasks stream each file through its decompressor and split it into blocks of complete records for
Spark to parse. Blocks are repartitioned first so that a single large compressed file can be
parsed in parallel.

A *deliveries* DataFrame has a unique ``delivery_id``, a ``file_name`` whose extension determines
the format, and either the file's ``content`` or its ``path``.
"""

import bz2
import gzip
import re
import tarfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    make_valid_utf8,
    posexplode_outer,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rehearsal.functions.delimited import split_records
from rehearsal.functions.expressions import replace_all
from rehearsal.session import get_task_count
from rehearsal.sources.folders import Folder, materialize

BLOCK_BYTES = 4 << 20
# An unmatched quote makes the rest of a file look like one record. Records above this size are
# therefore not buffered, but reread once their end offset is known.
MAX_BUFFER_BYTES = 256 << 20
# Close to the maximum row size. A complete record above this size fails the job.
MAX_RECORD_BYTES = 1 << 30

_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open, "tbz2": bz2.open}
_BLOCK_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "file_name": pa.string(),
        "member": pa.string(),
        "block_no": pa.int64(),
        "data": pa.binary(),
        "piece": pa.int32(),
        "bytes": pa.int64(),
        "error": pa.string(),
    }
)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for use in a task."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@%"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _open_delivery(delivery: dict) -> pa.NativeFile:
    if "content" in delivery:
        return pa.BufferReader(delivery["content"])
    fs, path = resolve_uri(delivery["path"])
    return fs.open_input_file(path)


def _iter_csv_streams(
    file_name: str, raw_file: pa.NativeFile
) -> Iterator[tuple[str | None, BinaryIO]]:
    """Yield ``(member_name, stream)`` for each CSV in a file. The name is None for non-archives."""
    stream = raw_file
    if decompress := _DECOMPRESSORS.get(file_name.rpartition(".")[2]):
        if raw_file.size() == 0:
            raise EOFError("the compressed file has no bytes")
        stream = decompress(raw_file)
    if file_name.endswith(".tbz2"):
        with tarfile.open(fileobj=stream, mode="r|", errors="replace") as archive:
            for member in archive:
                if member.isfile() and member.name.endswith(".csv"):
                    yield member.name, archive.extractfile(member)
    else:
        yield None, stream
    # Read compressed streams to EOF to detect truncation or corruption.
    while decompress and stream.read(BLOCK_BYTES):
        pass


def _is_corrupt_file_error(error: Exception) -> bool:
    """Return whether the file is corrupt. Storage errors must fail the task so it is retried."""
    corruption_errors = (EOFError, gzip.BadGzipFile, zlib.error, tarfile.TarError)
    return isinstance(error, corruption_errors) or str(error) == "Invalid data stream"


def _last_record_end(data: bytes, ends_in_quotes: bool) -> int:
    """Return the offset just past the last unquoted line feed, or 0 if there is none."""
    end, in_quotes = len(data), ends_in_quotes
    while (line_feed := data.rfind(b"\n", 0, end)) >= 0:
        in_quotes ^= data.count(b'"', line_feed, end) & 1
        if not in_quotes:
            return line_feed + 1
        end = line_feed
    return 0


def _read_byte_range(
    delivery: dict, member: int, size: int, start: int, stop: int
) -> Iterator[bytes]:
    """Yield bytes ``[start, stop)`` of the CSV at index ``member``, in chunks of up to ``size``."""
    with _open_delivery(delivery) as raw_file:
        for _, stream in islice(
            _iter_csv_streams(delivery["file_name"], raw_file), member, member + 1
        ):
            offset = 0
            while offset < stop and (chunk := stream.read(min(size, stop - offset))):
                if offset + len(chunk) > start:
                    yield chunk[max(start - offset, 0) :]
                offset += len(chunk)


def _split_into_blocks(
    stream: BinaryIO, read_range: Callable, size: int, held: int
) -> Iterator[tuple[bytes, int]]:
    """Split a stream into blocks at record boundaries.

    A final record that has an unclosed quote and exceeds the buffer limit ``held`` is yielded in
    fragments numbered from 1.
    """
    buffer, start, offset, in_quotes = bytearray(), 0, 0, False

    def read_pending_record() -> bytes:
        if offset - start > MAX_RECORD_BYTES:
            raise ValueError(f"the record at byte {start} is too long for any row")
        return buffer if offset - start <= held else b"".join(read_range(start, offset))

    while chunk := stream.read(size):
        in_quotes ^= chunk.count(b'"') & 1
        if end := _last_record_end(chunk, in_quotes):
            yield read_pending_record() + chunk[:end], 0
            buffer, start = bytearray(), offset + end
        offset += len(chunk)
        if offset - start <= held:
            buffer += chunk[end:]
    if in_quotes and offset - start > held:
        yield from zip(read_range(start, offset), count(1))
    elif offset > start:
        yield read_pending_record(), 0


def _read_delivery_blocks(delivery: dict, size: int, held: int) -> Iterator[dict]:
    with _open_delivery(delivery) as raw_file:
        trailer = {"bytes": raw_file.size()}
        try:
            for member_index, (member, stream) in enumerate(
                _iter_csv_streams(delivery["file_name"], raw_file)
            ):
                read_range = partial(_read_byte_range, delivery, member_index, size)
                for block, fragment_no in _split_into_blocks(
                    stream, read_range, size, held
                ):
                    yield {"member": member, "data": block, "piece": fragment_no}
        except Exception as error:
            if not _is_corrupt_file_error(error):
                raise
            trailer["error"] = str(error)
        yield trailer


def _unpack_deliveries(
    batches: Iterator[pa.RecordBatch], parts: Callable
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for delivery in _rows(batches):
        metadata = {name: delivery[name] for name in ("delivery_id", "file_name")}
        for block_no, block in enumerate(parts(delivery)):
            rows.append({**metadata, "block_no": block_no, **block})
            buffered_bytes += len(block.get("data", delivery["file_name"]))
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def unpack(
    deliveries: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Unpack each delivery into ``data`` blocks and a trailer row with ``bytes`` and ``error``.

    ``piece`` is 0 for blocks of complete records. Within a file or archive member, blocks with
    ``piece`` of 1 or more are fragments of a single record with an unclosed quote.
    """
    if "path" in deliveries.columns:
        # A list of paths is tiny, so Spark would otherwise assign all the files to one task.
        deliveries = deliveries.repartition(get_task_count(deliveries.sparkSession))
    read_blocks = partial(_read_delivery_blocks, size=block_bytes, held=held_bytes)
    return deliveries.mapInArrow(
        partial(_unpack_deliveries, parts=read_blocks), from_arrow_schema(_BLOCK_SCHEMA)
    )


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Repartition blocks for parallel parsing when they are not materialized first."""
    return blocks_df.repartition("delivery_id", "block_no")


def split_raw_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``raw_record``, numbered within each block.

    Trailer rows are kept with a null ``raw_record``. Invalid UTF-8 becomes replacement characters.
    """
    text = make_valid_utf8(col("data").cast("string"))
    records = when(col("piece") > 0, array(text)).otherwise(split_records(text))
    exploded_records = posexplode_outer(records).alias("record_in_block", "raw_record")
    return blocks_df.select("*", exploded_records).drop("data")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    # A retried or speculative task must not overwrite files that another attempt has reported.
    attempt_dir = f"task-{TaskContext.get().taskAttemptId()}"
    fs, root = resolve_uri(folder)
    for batch in batches:
        fs.create_dir(f"{root}/{attempt_dir}")
        paths = []
        for delivery in batch.to_pylist():
            safe_name = re.sub("[^A-Za-z0-9._-]", "_", delivery["file_name"])[-200:]
            relative_path = f"{attempt_dir}/{delivery['delivery_id']}-{safe_name}"
            with fs.open_output_stream(
                f"{root}/{relative_path}", compression=None
            ) as file:
                file.write(delivery["content"])
            paths.append(f"{folder}/{relative_path}")
        yield batch.drop_columns("content").append_column(
            "path", pa.array(paths, pa.string())
        )


def land_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write each delivery's content as a file under ``folder``; return deliveries with paths."""
    uri = Folder(deliveries.sparkSession, folder).uri()
    landed_df = deliveries.select("delivery_id", "file_name", "content").mapInArrow(
        partial(_write_files, folder=uri),
        "delivery_id bigint, file_name string, path string",
    )
    return materialize(landed_df)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list files as deliveries, sorted by path. A missing path raises an error."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    file_paths = sorted(reader.load(list(paths)).inputFiles())
    listing = pa.table(
        {
            "delivery_id": pa.array(range(1, len(file_paths) + 1), pa.int64()),
            "path": pa.array(file_paths, pa.string()),
        }
    )
    return spark.createDataFrame(listing).withColumn(
        "file_name", extract_file_name(col("path"))
    )


def extract_file_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return url_decode(replace_all(substring_index(uri, "/", -1), "+", "%2B"))
