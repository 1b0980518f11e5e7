"""Pack tokenised documents into training sequences using first-fit decreasing."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rehearsal.llm.batches import slice_by_bytes, use_small_batches, sanitize_text
from rehearsal.llm.tokenization import Encoder
from rehearsal.llm.words import lengths_to_offsets
from rehearsal.session import get_task_count

SEQUENCE_TOKENS = 1024
GROUP_BYTES = 3 << 20

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
_GROUPS_PER_TASK = 64


class Bins:
    """Ordered bins, indexed by a tournament tree of each subtree's maximum remaining capacity."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    bins = Bins(len(sizes), capacity)
    placements = np.zeros((len(sizes), 2), np.int64)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        placements[index] = bins.place(sizes[index])
    return placements


def _pack_groups(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    capacity: int,
    end_id: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for group in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"], size)
    ):
        encoded = encoder.encode(group["text"])
        counts = encoded.value_lengths().to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(counts), end_id).astype(
            "<u4"
        )
        doc_tokens = counts + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_index = np.repeat(np.arange(len(group)), piece_counts)
        start = (
            np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
        ) * capacity
        length = np.minimum(doc_tokens[doc_index] - start, capacity)
        sequence_index, offset = first_fit_decreasing(length.tolist(), capacity).T
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(length)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": group["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_index), buffers
                ).cast("binary"),
                "doc_tokens": doc_tokens[doc_index],
                "sequence_id": sequence_index + next_sequence_id,
                "offset": offset,
            }
        )
        next_sequence_id += int(sequence_index.max()) + 1
    pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity``; return one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it
    exceeds ``capacity``. A piece has ``doc_id``, its ``start`` in the document, ``length``, ``ids``
    (little-endian uint32), the document's ``doc_tokens``, and its assigned ``sequence_id`` and
    ``offset``. Sequence ids are unique but not consecutive.

    Documents are repartitioned round-robin regardless of key, sorted by a hash seeded with
    ``seed``, and packed in independent groups of about ``group_bytes`` of text. The output is
    deterministic across task retries and across runs with the same input and settings.

    Null or empty text is encoded as ``end_id`` alone. Duplicate rows and rows with a null id are
    packed like any other. Empty input produces empty output. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    text_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    num_groups = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // group_bytes
    num_partitions = max(
        1,
        min(num_groups, get_task_count(docs.sparkSession)),
        num_groups // _GROUPS_PER_TASK,
    )
    pack_partition = partial(
        _pack_groups,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        size=group_bytes,
    )
    return (
        text_df.repartition(num_partitions)
        .withColumn("lot", xxhash64(lit(seed), "doc_id", "text"))
        .sortWithinPartitions("lot", "doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    The ids are padded to ``capacity`` unless the token count is a power of two, in which case a
    trainer can batch the sequence without padding.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, lit(4 * capacity), lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
