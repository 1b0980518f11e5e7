"""Reject text whose compression ratio is an outlier for natural language of the same length."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2

from rehearsal.llm.batches import with_text_fields
from rehearsal.llm.words import shingle_hashes, word_hashes

# Each band is a length in bytes with the min and max accepted ratio of compressed to raw size.
# Prose drops from about 0.7 at 256 bytes to 0.35 at 64 KiB; random Base64 never gets below 0.75.
# Up to 128 bytes the frame header outweighs any saving, so nothing is flagged as incompressible.
# These fallbacks are wide enough for any language, and apply only if a corpus is too small to fit.
BANDS = (
    (128, 0.40, 10.0),
    (256, 0.34, 0.93),
    (512, 0.30, 0.82),
    (1 << 10, 0.26, 0.76),
    (1 << 12, 0.20, 0.70),
    (1 << 16, 0.13, 0.64),
    (1 << 20, 0.10, 0.62),
)
REPETITIVE = "repetitive"
INCOMPRESSIBLE = "incompressible"

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, compression_ratio double, n_chunks bigint,"
    " n_repetitive_chunks bigint, n_incompressible_chunks bigint, rejected_as string"
)

_FAMILY_SHINGLE_WIDTH = 5
# Histogram resolution: bins per doubling of length, and bins per unit of ratio.
_LENGTH_STEPS, _RATIO_STEPS = 16, 1000
_STEPS_PER_CLASS, _TREND_CLASSES = 8, 4
_MAX_TEXT_BYTES = 1 << 31
# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution,
# and the relative standard error of that estimate multiplied by sqrt(sample size).
_SIGMA_PER_MAD, _MAD_ERROR = 1.4826, 1.17


@dataclass(frozen=True)
class CompressionRules:
    """Accepted ratio ``bands`` at a zstandard ``level``, and the max fraction of outlier chunks."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.4

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max accepted ratios for ``sizes``, interpolated over log size."""
        band_sizes, low, high = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), low), np.interp(
            log_sizes, np.log(band_sizes), high
        )


@dataclass(frozen=True)
class BandFitConfig:
    """Band widths, in standard deviations ``below`` and ``above`` the median ratio for a length.

    The upper margin is wider because names, numbers and quotations raise the ratio of valid prose.
    The standard deviation is floored at ``least_spread`` of the median, since a corpus's minority
    languages differ from its main one by a few percent. ``least_texts`` is the minimum number of
    texts per length bucket.
    """

    below: float = 4.0
    above: float = 8.0
    least_spread: float = 0.015
    least_texts: int = 30


def _check_compression(texts: list[bytes], rules: CompressionRules) -> list[tuple]:
    """Return the compression ratio, chunk counts and rejection reason for each text."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes
    chunk_low, chunk_high = map(float, rules.limits(chunk_size))

    def check_text(text: bytes, low: float, high: float) -> tuple:
        if not text:
            return None, 0, 0, 0, None
        ratio = len(compress(text)) / len(text)
        # The last chunk may overlap the previous one, so equal-sized chunks cover every byte.
        starts = (
            [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
            if len(text) > chunk_size
            else []
        )
        chunk_ratios = [
            len(compress(text[start : start + chunk_size])) / chunk_size
            for start in starts
        ]
        n_repetitive = sum(chunk_ratio < chunk_low for chunk_ratio in chunk_ratios)
        n_incompressible = sum(chunk_ratio > chunk_high for chunk_ratio in chunk_ratios)
        rejection_reason = None
        if not low <= ratio <= high:
            rejection_reason = REPETITIVE if ratio < low else INCOMPRESSIBLE
        elif n_repetitive + n_incompressible > rules.max_odd_chunks * len(chunk_ratios):
            rejection_reason = (
                REPETITIVE if n_repetitive >= n_incompressible else INCOMPRESSIBLE
            )
        return (
            ratio,
            len(chunk_ratios),
            n_repetitive,
            n_incompressible,
            rejection_reason,
        )

    return list(
        map(check_text, texts, *rules.limits(np.array([len(text) for text in texts])))
    )


def _count_repeated_words(windows: np.ndarray) -> int:
    """Count the words covered by an n-gram window that occurs more than once."""
    sorted_hashes = np.sort(windows)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(windows), mode="clip") == windows
    )
    return int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum()) + _WINDOW_WORDS


def _compute_text_counts(
    text: bytes, n_words: int, windows: np.ndarray
) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        n_words,
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(windows),
    )


def _compute_quality_metrics(texts: pa.Array, rules: CompressionRules) -> list[tuple]:
    encoded = texts.cast(pa.binary()).to_pylist()
    words = word_hashes(texts)
    text_counts = map(
        _compute_text_counts,
        encoded,
        words.counts.tolist(),
        shingle_hashes(words, _WINDOW_WORDS),
    )
    return [
        counts + compression
        for counts, compression in zip(text_counts, _check_compression(encoded, rules))
    ]


def _profile_compression(texts: pa.Array, level: int) -> list[tuple]:
    """Return each text's size, ratio and MinHash; nulls if it has no words or mostly repeats."""
    compress = zstandard.ZstdCompressor(level=level).compress
    words = word_hashes(texts)

    def profile_text(
        text: bytes, n_words: int, windows: np.ndarray, shingles: np.ndarray
    ) -> tuple:
        if not n_words or 2 * _count_repeated_words(windows) > n_words:
            return None, None, None
        return (
            len(text),
            len(compress(text)) / len(text),
            int(shingles.view(np.int64).min()),
        )

    hashes = shingle_hashes(words, _WINDOW_WORDS), shingle_hashes(
        words, _FAMILY_SHINGLE_WIDTH
    )
    return list(
        map(
            profile_text,
            texts.cast(pa.binary()).to_pylist(),
            words.counts.tolist(),
            *hashes
        )
    )


def _build_ratio_histogram(docs: DataFrame, rules: CompressionRules) -> np.ndarray:
    """Return sorted rows of (length bin, ratio bin, number of near-duplicate clusters)."""
    schema = "size bigint, ratio double, family bigint"
    histogram_df = (
        with_text_fields(
            docs.select("text"),
            partial(_profile_compression, level=rules.level),
            schema,
        )
        .filter(col("size") > rules.bands[0][0])
        .select(
            "family",
            floor(log2("size") * _LENGTH_STEPS).alias("length"),
            floor(col("ratio") * _RATIO_STEPS).alias("ratio"),
        )
        .groupBy("family", floor(col("length") / _STEPS_PER_CLASS))
        .agg(
            *(
                F.round(avg(name)).cast("int").alias(name)
                for name in ("length", "ratio")
            )
        )
        .groupBy("length", "ratio")
        .count()
    )
    return np.array(sorted(histogram_df.collect()), dtype=np.int64).reshape(-1, 3)


def _bucket_by_length(
    length_bins: np.ndarray, counts: np.ndarray, min_texts: int
) -> list[slice]:
    """Slice histogram rows into length buckets, merging sparse ones forward (the last backward)."""
    ends = [0]
    for end in [
        *(np.flatnonzero(np.diff(length_bins // _STEPS_PER_CLASS)) + 1),
        len(length_bins),
    ]:
        if counts[ends[-1] : end].sum() >= min_texts:
            ends.append(end)
    return list(map(slice, ends[:-1], [*ends[1:-1], len(length_bins)]))


def fit_bands(
    docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    config: BandFitConfig = BandFitConfig(),
) -> CompressionRules:
    """Return ``rules`` with bands fitted to the compression ratios of ``docs`` in one full pass.

    Texts are bucketed by length, two buckets per doubling. Each band is placed around its bucket's
    median log ratio, with a width based on the MAD from the curve through all bucket medians. No
    labels are needed, but most texts in a bucket must be good quality. Mostly repetitive texts are
    excluded. Texts in a bucket with the same minimum shingle hash (duplicates and most
    near-duplicates) count once. Fit writing systems that compress very differently separately.

    Ratios decline more slowly as length grows. Beyond the longest bucket, the lower bound therefore
    keeps declining while the upper bound is constant. Below the shortest, the lower bound is
    constant and the upper bound comes from ``rules``. If the corpus is too small to fill one
    bucket, ``rules`` is returned unchanged.

    Only three values per text are shuffled, and only a bounded histogram is collected.
    """
    length_bins, ratio_bins, counts = _build_ratio_histogram(docs, rules).T
    buckets = _bucket_by_length(length_bins, counts, config.least_texts)
    if not buckets:
        return rules

    def compute_medians(values: np.ndarray) -> np.ndarray:
        median = partial(np.quantile, q=0.5, method="inverted_cdf")
        return np.array(
            [median(values[bucket], weights=counts[bucket]) for bucket in buckets]
        )

    log_lengths = (length_bins + 0.5) / _LENGTH_STEPS * np.log(2)
    log_ratios = np.log((ratio_bins + 0.5) / _RATIO_STEPS)
    knots = compute_medians(log_lengths)
    medians = compute_medians(log_ratios)
    sigmas = _SIGMA_PER_MAD * compute_medians(
        np.abs(log_ratios - np.interp(log_lengths, knots, medians))
    )
    relative_errors = _MAD_ERROR / np.sqrt([counts[bucket].sum() for bucket in buckets])
    sigmas = np.maximum(sigmas * (1 + relative_errors), config.least_spread)
    lows = np.exp(medians - config.below * sigmas)
    highs = np.exp(medians + config.above * sigmas)
    sizes = np.exp(knots).round()

    if len(buckets) > 1:
        decay = min(
            2 ** np.polyfit(knots[-_TREND_CLASSES:], medians[-_TREND_CLASSES:], 1)[0], 1
        )
    else:
        decay = rules.limits(2 * sizes[0])[0] / rules.limits(sizes[0])[0]
    doublings = np.arange(1, np.log2(_MAX_TEXT_BYTES / sizes[-1]) + 1)
    bands = [
        (n, lows[0], max(high, highs[0])) for n, _, high in rules.bands if n < sizes[0]
    ]
    bands += zip(sizes, lows, highs)
    bands += [(sizes[-1] * 2**n, lows[-1] * decay**n, highs[-1]) for n in doublings]
    return replace(
        rules, bands=tuple((int(n), float(low), float(high)) for n, low, high in bands)
    )


def apply_quality_rules(
    docs: DataFrame, rules: CompressionRules | None = None
) -> DataFrame:
    """Add each text's rejection reason, ``rejected_as``, and the underlying quality metrics.

    If ``rules`` is omitted, an initial pass fits the bands to ``docs``; see ``fit_bands``.

    The reason is ``repetitive`` or ``incompressible`` if the overall ``compression_ratio`` is
    outside the band for the text's length, or if too many of its ``n_chunks`` are outliers
    (``n_repetitive_chunks``, ``n_incompressible_chunks``); otherwise it is null. Chunk checks catch
    a mix of repetitive and random content whose overall ratio looks normal. Bounds are inclusive.

    The same pass computes basic counts for downstream rules: ``n_words``, ``word_chars``,
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one)
    and ``n_repeat_words`` (words in trigrams that occur more than once).

    Null or empty text has zero counts and a null ratio and reason. Each row is evaluated
    independently and in full, so ids and duplicates do not matter. Existing columns with these
    names are overwritten.
    """
    return with_text_fields(
        docs,
        partial(_compute_quality_metrics, rules=rules or fit_bands(docs)),
        _METRICS_SCHEMA,
    )
