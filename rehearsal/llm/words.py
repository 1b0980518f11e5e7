"""Compute 64-bit hashes of words and word shingles for batches of texts.

The collision probability for two distinct shingles is about 2**-64.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers with well-distributed bits.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Hashes:
    """A ragged array of hashes, where text ``i`` maps to ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def permute_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random permutation of the 64-bit integers to each value."""
    values = (values.view(np.uint64) + np.uint64(seed)) * _STEP
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on short random arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def word_hashes(texts: pa.Array) -> Hashes:
    """Split each text on ASCII whitespace and hash its words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.values.dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Hashes(hashes[words.indices.to_numpy()[is_word]], offsets)


def shingle_hashes(words: Hashes, width: int) -> Hashes:
    """Hash each sliding window of ``width`` words, in order.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    lengths = words.counts + pad_lengths
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * _STEP + padded[position : position + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - width + 1, 0)
    offsets = lengths_to_offsets(counts)
    index_shifts = np.repeat((lengths_to_offsets(lengths) - offsets)[:-1], counts)
    return Hashes(
        permute_hashes(rolling_hashes[np.arange(offsets[-1]) + index_shifts]), offsets
    )
