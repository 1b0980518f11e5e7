"""Detect short benchmark items in long documents using MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that contains it. Items are
therefore partitioned by size (Zhu et al., "LSH Ensemble"), and for each partition, documents are
split into windows as long as its longest items. A leaked item falls within two adjacent windows
and has a known minimum similarity to them, which determines how many hash functions the partition
needs. An item that shares a MinHash value with any window becomes a candidate, and every candidate
is verified against all of the document's shingles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from rehearsal.llm.batches import (
    PortableBroadcast,
    unique_column_name,
    map_text_batches,
    repartition_if_small,
    sanitize_text,
)
from rehearsal.llm.words import (
    Hashes,
    lengths_to_offsets,
    permute_hashes,
    shingle_hashes,
    sorted_unique,
    word_hashes,
)
from rehearsal.sources.folders import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)
_ASCII_WORD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Latin-1 symbols, plus general and CJK punctuation and spaces.
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}]"
_MIN_SIMILARITY = 0.05
_MAX_FILTER_BITS = 25


@dataclass(frozen=True)
class LeakRules:
    """Settings for benchmark leak detection.

    An item has leaked if a document contains at least ``percent`` of its ``width``-word shingles.
    ``miss_rate`` bounds the false negative probability for such a passage. The benchmark is split
    into blocks of about ``block_bytes`` of text to limit the broadcast size; each block requires
    one pass over the documents.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    block_bytes: int = 16 << 20

    def needed(self, n_shingles: int) -> int:
        """Return how many of an item's shingles must match to count as a leak."""
        return -(-n_shingles * self.percent // 100)


def _shingles(texts: pa.Array, width: int) -> Hashes:
    """Compute shingle hashes, ignoring case, punctuation and whitespace."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    normalized = [
        text.translate(_ASCII_WORD_TABLE)
        for text in lowercased.cast(pa.binary()).to_pylist()
    ]
    return shingle_hashes(
        word_hashes(pa.array(normalized, pa.binary()).view(pa.string())), width
    )


def _min_hashes(
    values: np.ndarray, starts: np.ndarray, n_hashes: int
) -> Iterator[np.ndarray]:
    """For each hash function, yield every segment's minimum hash, tagged with the function index."""
    truncated = values.astype(np.uint32)
    multipliers = permute_hashes(np.arange(1, n_hashes + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    hashed = np.empty_like(truncated)
    for hash_idx, multiplier in enumerate(multipliers):
        minima = np.minimum.reduceat(
            np.multiply(truncated, multiplier, out=hashed), starts
        )
        yield minima.astype(np.int64) + (hash_idx << 32)


class _SizePartition:
    """A MinHash index of the items that fit within ``window_size`` shingles."""

    def __init__(
        self,
        window_size: int,
        n_hashes: int,
        item_indices: list[int],
        shingle_sets: list[np.ndarray],
    ):
        self._window = window_size
        self._functions = n_hashes
        starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        keys = np.concatenate(
            list(_min_hashes(np.concatenate(shingle_sets), starts, n_hashes))
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(np.int32(item_indices), n_hashes)[order]
        # A bitmap filter on the low bits rejects nearly all of a document's MinHash values.
        self._filter = np.zeros(
            1 << min(len(keys).bit_length() + 6, _MAX_FILTER_BITS), bool
        )
        self._filter[keys % len(self._filter)] = True

    def candidates(self, docs: Hashes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for each MinHash match on a document window."""
        n_windows = -(-docs.counts // self._window)
        doc_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = (
            docs.offsets[doc_idx]
            + (np.arange(len(doc_idx)) - lengths_to_offsets(n_windows)[doc_idx])
            * self._window
        )
        for keys in _min_hashes(docs.values, starts, self._functions):
            filter_hits = np.flatnonzero(self._filter[keys & len(self._filter) - 1])
            left = self._keys.searchsorted(keys[filter_hits], "left")
            right = self._keys.searchsorted(keys[filter_hits], "right")
            for hit in np.flatnonzero(right > left):
                yield doc_idx[filter_hits[hit]], self._items[left[hit] : right[hit]]


class BenchmarkIndex:
    """A search index over one block of benchmark items, partitioned by size in powers of two."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        shingles = _shingles(items["text"].combine_chunks(), rules.width)
        self._sets = [sorted_unique(hashes) for hashes in shingles]
        by_window = defaultdict(list)
        for item_idx, (length, shingle_set) in enumerate(
            zip(shingles.counts.tolist(), self._sets)
        ):
            window_size = 1 << max(length - 1, 0).bit_length()
            min_overlap = rules.needed(len(shingle_set))
            similarity = min_overlap / (
                len(shingle_set) + 2 * window_size - min_overlap
            )
            if window_size > 1 and similarity >= _MIN_SIMILARITY:
                by_window[window_size].append((similarity, item_idx, shingle_set))
            else:
                # Too few distinct shingles to detect within a window, so index each individually.
                for shingle in shingle_set:
                    by_window[1].append((1.0, item_idx, np.array([shingle])))
        self._partitions = []
        for window_size, entries in by_window.items():
            similarities, item_indices, shingle_sets = zip(*entries)
            miss_prob = 1 - min(similarities)
            n_hashes = (
                math.ceil(math.log(rules.miss_rate, miss_prob)) if miss_prob else 1
            )
            self._partitions.append(
                _SizePartition(window_size, n_hashes, item_indices, shingle_sets)
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as (item ID, shared shingle count, item shingle count) tuples."""
        docs = _shingles(texts, self._rules.width)
        candidates = defaultdict(set)
        for partition in self._partitions:
            for doc_idx, item_indices in partition.candidates(docs):
                candidates[doc_idx].update(item_indices.tolist())
        matches = [[] for _ in range(len(texts))]
        for doc_idx, item_indices in candidates.items():
            doc_hashes = np.sort(docs[doc_idx])
            for item_idx in sorted(item_indices):
                item_hashes = self._sets[item_idx]
                overlap = int(
                    (
                        doc_hashes.take(
                            doc_hashes.searchsorted(item_hashes), mode="clip"
                        )
                        == item_hashes
                    ).sum()
                )
                if overlap >= self._rules.needed(len(item_hashes)):
                    matches[doc_idx].append(
                        (self._ids[item_idx], overlap, len(item_hashes))
                    )
        return matches


def _build_leak_columns(benchmark: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Build one column per benchmark block, listing the block's items found in ``text``."""
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    # Apply a minimum size per item, since even the shortest needs space for its MinHash values.
    total_bytes = (
        items.agg(F.sum(greatest(octet_length("text"), lit(256)))).first()[0] or 0
    )
    n_blocks = total_bytes // rules.block_bytes + 1

    def build_column(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = PortableBroadcast(
            benchmark.sparkSession, BenchmarkIndex(block_items.toArrow(), rules)
        )
        return map_text_batches(lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA)

    return map(build_column, range(n_blocks))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per (document, leaked item) pair, without shuffling documents by key.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and
    ``containment``, the ratio of the two counts. Matching ignores case, punctuation and
    whitespace, and texts are not truncated.

    Null or empty texts never match. An item shorter than one shingle only matches a document
    consisting of exactly the same words. Duplicate items are counted once, while duplicate
    documents are each reported. Null IDs are passed through. Other columns are ignored.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    block_results = [
        texts.select("doc_id", column.alias("leaks"))
        for column in _build_leak_columns(benchmark, rules)
    ]
    return (
        reduce(DataFrame.union, block_results)
        .select("doc_id", inline("leaks"))
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    temp_name = unique_column_name(docs, "leaks")
    for block, leaks_col in enumerate(_build_leak_columns(benchmark, rules)):
        # Materialize the remaining rows so that no task holds several blocks at once.
        remaining = materialize(docs) if block else repartition_if_small(docs)
        docs = (
            remaining.withColumn(temp_name, leaks_col)
            .filter(size(temp_name) == 0)
            .drop(temp_name)
        )
    return docs
