"""Pass untruncated text to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rehearsal.functions.expressions import optimization_barrier
from rehearsal.sources.folders import count_input_files

# Text processing uses roughly 20x the input size in memory.
SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "5m"
_SMALL_BYTES_PER_CORE = 16 << 20


class PortableBroadcast:
    """Broadcast an object from this package to executors that do not have the package installed."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        """The broadcast object, deserialized once per Python worker."""
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless it is already configured.

    Spark defaults to 64 MB, and the JVM and each Python worker hold multiple copies off-heap.
    The setting is only read at query execution time, so it cannot be scoped to a code block.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition inputs too small to give each core a split. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < count_input_files(df) < cores:
        return df
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(cores)
        if estimated_bytes <= cores * _SMALL_BYTES_PER_CORE
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into evenly sized slices that exceed ``max_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // max_bytes) + 1)
    bounds = np.unique(np.searchsorted(end_offsets, target_offsets, side="right"))
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


def map_text_batches(func: Callable[[pa.Array], Sequence], return_type: str) -> Column:
    """Apply ``func`` to slices of the ``text`` column, producing a column of ``return_type``.

    Select the result directly, without nesting it in another expression. It is then evaluated
    only once, even if downstream filters reference it.
    """
    use_small_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[s]), arrow_type) for s in slice_by_bytes(texts)]
        )

    return optimization_barrier(arrow_udf(map_slices, return_type)(sanitize_text()))


def with_text_fields(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the ``schema`` columns computed by ``func`` from each text, replacing existing ones."""
    struct_col = unique_column_name(docs, "fields")
    df = repartition_if_small(docs).withColumn(
        struct_col, map_text_batches(func, schema)
    )
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: df[struct_col][name] for name in field_names}).drop(
        struct_col
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch sorted input so no key group spans batches. Yield each with its group slices."""

    def find_group_starts(batch: pa.RecordBatch) -> list[int]:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return [0, *(np.flatnonzero(key_changed) + 1).tolist()]

    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_group_starts(combined)
        if len(bounds) > 1:
            yield combined[: bounds[-1]], [
                slice(start, stop) for start, stop in pairwise(bounds)
            ]
        pending_group = combined[bounds[-1] :]
    if pending_group is not None:
        yield pending_group, [slice(0, len(pending_group))]
