"""Find sets with high Jaccard similarity without an all-pairs comparison.

Two similar sets must share two of the rarest items of each (prefix filtering; Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection"), so sets are bucketed by pairs of such
items and compared only within a bucket. A cluster of near-duplicates can still produce a very
large bucket. Members are therefore first compared with just a few pivots, which resolves such a
cluster in linear time. Only the unresolved members are then compared with the rest of their
buckets.

That search is exact, but slows down when there are so many sets that even their rarest items are
common. The approximate search buckets by MinHash LSH bands instead, which only similar sets are
likely to share. Its false negative rate is small and independent of the input size. Both modes
report exact similarities.

Candidate pairs far outnumber sets, so they carry only two row IDs. A compact bitmap sketch of each
set gives an upper bound on a pair's similarity, and items are joined in only for pairs that the
bound cannot prune (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations").

Each input row is a set with a unique string ``id`` and an array of distinct ``items``.
"""

from fractions import Fraction
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from rehearsal.functions.expressions import optimization_barrier, integer_divide
from rehearsal.operators.graphs import connected_components, with_component
from rehearsal.operators.relational import null_safe_join, spread
from rehearsal.sources.folders import materialize, scratch_scope

PIVOTS_PER_BUCKET = 16

_MEMBERS_PER_SHARD = 4096
# Larger sets produce too many item pairs, so they are bucketed by single items.
_MAX_PAIRED_SIZE = 48
_HASHES_PER_BAND = 8
# LSH false negative probability for a pair exactly at the similarity threshold.
_MISS_PROBABILITY = 0.002
# Bitmap sketch columns, 64 bits each.
_SKETCH_COLUMNS = tuple(f"bits_{word_index}" for word_index in range(4))


def _build_bit_sketch(items: Column) -> list[Column]:
    """Build a bitmap sketch in which each item toggles one bit.

    The Hamming distance between two sketches is a lower bound on the number of differing items.
    """

    def build_word(word_index: int) -> Column:
        word_positions = F.filter(
            bit_positions, lambda pos: integer_divide(pos, 64) == word_index
        )
        return aggregate(word_positions, lit(0).cast("bigint"), toggle_bit)

    def toggle_bit(bits: Column, pos: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), pos % 64)
        )

    bit_positions = transform(
        items, lambda item: pmod(F.hash(item), lit(64 * len(_SKETCH_COLUMNS)))
    )
    return [
        build_word(word_index).alias(name)
        for word_index, name in enumerate(_SKETCH_COLUMNS)
    ]


def _minhash_bands(items: Column, threshold: Fraction) -> Column:
    """Return a set's key per band. Sets of similarity s collide in a band with probability s**8."""
    num_bands = ceil(
        log(_MISS_PROBABILITY) / log(1 - min(threshold**_HASHES_PER_BAND, 0.5))
    )
    seeds = np.random.default_rng(1).integers(
        1 << 63, size=num_bands * _HASHES_PER_BAND, dtype="u8"
    )

    def compute_band_keys(hashes: np.ndarray) -> np.ndarray:
        # Multiplying by an odd number, with overflow, is a permutation of the 64-bit hashes.
        min_hashes = np.outer(hashes.view("u8"), seeds * 2 + 1).min(axis=0)
        return min_hashes.reshape(num_bands, _HASHES_PER_BAND).sum(axis=1).view("i8")

    def compute_band_keys_batch(sets: pd.Series) -> pd.Series:
        return sets.map(compute_band_keys)

    item_hashes = transform(items, lambda item: xxhash64(item))
    return pandas_udf(compute_band_keys_batch, "array<bigint>")(item_hashes)


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    return integer_divide(
        value * factor.numerator + factor.denominator - 1, factor.denominator
    )


def _with_key_count(df: DataFrame, key_col: str) -> DataFrame:
    return null_safe_join(df, df.groupBy(key_col).count(), [key_col])


def _max_per_row(pairs: DataFrame, *columns: str) -> DataFrame:
    max_struct = F.max(struct(*columns)).alias("greatest")
    return pairs.groupBy("row").agg(max_struct).select("row", "greatest.*")


class SimilarityIndex:
    """Index for finding sets whose Jaccard similarity is at least ``threshold``."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        pivots: int = PIVOTS_PER_BUCKET,
        approximate: bool = False,
    ):
        # ``row`` increases with ``id``, so both columns break ties the same way.
        self._sets = materialize(
            sets.select("id", "items")
            .orderBy("id")
            .withColumns(
                {"row": monotonically_increasing_id(), "size": array_size("items")}
            )
            .transform(spread)
            .select("*", *_build_bit_sketch(col("items")))
        )
        self._threshold = threshold
        # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
        self._overlap = threshold / (1 + threshold)
        buckets = self._band_buckets() if approximate else self._prefix_buckets()
        posting_columns = {
            # The first item two similar sets share lies in the smaller set's ``early`` prefix.
            "early": col("remaining") >= _ceil_multiply(2 * col("size"), self._overlap),
            "pivot": pmod(xxhash64("bucket", "id"), "count") < pivots,
            "shards": _ceil_multiply(col("count"), Fraction(1, _MEMBERS_PER_SHARD)),
        }
        with scratch_scope():
            buckets = materialize(buckets)
            shared_buckets = materialize(
                buckets.groupBy("bucket").count().where("count > 1")
            )
            postings = buckets.join(shared_buckets, "bucket").join(
                self._sets.drop("items"), "row"
            )
            postings = postings.withColumns(posting_columns).drop("count")
            self._postings = materialize(postings, outlast_scope=True)
        self._rest = self._postings.where(~col("pivot"))

    def partners(self) -> DataFrame:
        """Return one match (``other``) and its ``similarity`` for each set that has a match."""
        pair_columns = "row", "other_row"
        both_directions = stack(lit(2), *pair_columns, *reversed(pair_columns)).alias(
            *pair_columns
        )
        pivot_pairs = materialize(self._pivot_candidates()).select(
            both_directions, "bound"
        )
        pivot_matches = materialize(self._closest(pivot_pairs))
        unmatched = self._rest.join(pivot_matches, "row", "left_anti")
        fallback_matches = self._closest(
            materialize(self._candidates(unmatched, self._rest))
        )
        return pivot_matches.union(fallback_matches).select("id", "similarity", "other")

    def families(self) -> DataFrame:
        """Return the ``connected_components`` of the graph whose edges link similar sets."""
        pivot_components = connected_components(
            self._similar(self._pivot_candidates()).select("id", "other")
        )
        if self._rest.isEmpty():
            return pivot_components
        non_pivots = with_component(self._rest, pivot_components, "id")
        # Edges within a component are redundant, so a bucket's largest component need not probe it.
        largest_components = (
            non_pivots.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(F.max(struct("count", "component"))["component"].alias("component"))
        )
        probes = non_pivots.join(
            largest_components, ["bucket", "component"], "left_anti"
        )
        additional_edges = self._similar(self._candidates(probes, self._rest)).select(
            "id", "other"
        )
        return connected_components(pivot_components.union(additional_edges))

    def _band_buckets(self) -> DataFrame:
        banded = self._sets.withColumn(
            "bands", _minhash_bands(col("items"), self._threshold)
        )
        return banded.selectExpr("row", "explode(bands) AS bucket", "size AS remaining")

    def _prefix_buckets(self) -> DataFrame:
        """Return each set's prefix buckets, with an upper bound on its overlap with sets in each."""
        ranked = (
            _with_key_count(
                self._sets.select("row", explode("items").alias("item")), "item"
            )
            .groupBy("row")
            .agg(
                sort_array(collect_list(struct("count", "item")))["item"].alias("items")
            )
            .withColumn("size", array_size("items"))
        )
        size = col("size")
        min_overlap = _ceil_multiply(size, self._threshold).cast("int")

        def build_posting(pos: Column, *items: Column) -> Column:
            return struct(
                xxhash64(*items).alias("bucket"), (size - pos).alias("remaining")
            )

        def build_pair_postings(second: Column, pos: Column) -> Column:
            preceding_items = F.slice("items", 1, pos)
            return transform(
                preceding_items, lambda first: build_posting(pos - 1, first, second)
            )

        # Single-item buckets cover pairs that share only one item or include a large set.
        needs_singles = (min_overlap == 1) | (
            size > int(_MAX_PAIRED_SIZE * self._threshold)
        )
        single_prefix = F.slice(
            "items", 1, when(needs_singles, size - min_overlap + 1).otherwise(0)
        )
        pair_prefix_length = when(
            size <= _MAX_PAIRED_SIZE, size - min_overlap + 2
        ).otherwise(0)
        postings = concat(
            transform(single_prefix, lambda item, pos: build_posting(pos, item)),
            flatten(
                transform(F.slice("items", 1, pair_prefix_length), build_pair_postings)
            ),
        )
        return ranked.select("row", inline(postings))

    def _pivot_candidates(self) -> DataFrame:
        return self._candidates(self._postings.where("pivot"), self._postings)

    def _candidates(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the (``row``, ``other_row``) pairs that share a bucket and may be similar.

        ``bound`` is an upper bound on their similarity. Members of a large bucket are hashed into
        shards, and each probe is replicated to every shard.
        """
        shard = explode(sequence(lit(0), col("shards") - 1))
        # ``early`` probes join to all members; other probes join only to ``early`` members.
        early_join_key = explode(array_distinct(array(lit(True), ~col("early"))))
        replicated_probes = probes.withColumn("shard", shard).withColumn(
            "early", early_join_key
        )
        sharded_members = members.select(
            "bucket",
            "early",
            pmod(xxhash64("row"), "shards").alias("shard"),
            *[
                col(name).alias(f"other_{name}")
                for name in ("row", "size", "remaining")
            ],
            *[col(name).alias(f"other_{name}") for name in _SKETCH_COLUMNS],
        )
        total_size = col("size") + col("other_size")
        hamming_distance = sum(
            bit_count(col(c).bitwiseXOR(col(f"other_{c}"))) for c in _SKETCH_COLUMNS
        )
        max_overlap = least(
            integer_divide(total_size - hamming_distance, 2), "size", "other_size"
        )
        min_overlap = _ceil_multiply(total_size, self._overlap)
        return (
            replicated_probes.join(
                sharded_members.hint("merge"), ["bucket", "early", "shard"]
            )
            .where("row != other_row")
            .where(least("remaining", "other_remaining", max_overlap) >= min_overlap)
            .select(
                "row",
                "other_row",
                (max_overlap / (total_size - max_overlap)).alias("bound"),
            )
            .distinct()
        )

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that meet the threshold, with ``id``, ``other`` and ``similarity``."""
        # Force a sort-merge join: items compress so well that Spark underestimates the table size.
        sets = self._sets.select("row", "id", "size", "items").hint("merge")
        total_size = col("size") + col("other_size")
        overlap = col("shared")
        intersection_size = array_size(array_intersect("items", "other_items"))
        return (
            candidates.join(sets, "row")
            .join(
                sets.toDF("other_row", "other", "other_size", "other_items"),
                "other_row",
            )
            .withColumn("shared", optimization_barrier(intersection_size))
            .where(overlap >= _ceil_multiply(total_size, self._overlap))
            .withColumn("similarity", overlap / (total_size - overlap))
            .select("row", "other_row", "id", "other", "similarity")
        )

    def _closest(self, candidates: DataFrame) -> DataFrame:
        """Return the most similar candidate for each row.

        The candidate with the highest upper bound is scored first, followed by only those that
        could outrank it.
        """
        initial_matches = materialize(
            self._similar(_max_per_row(candidates, "bound", "other_row"))
        )
        current_best = struct(col("similarity").alias("bound"), "other_row").alias(
            "reached"
        )
        unpruned = candidates.join(
            initial_matches.select("row", current_best), "row", "left"
        ).where(isnull("reached") | (struct("bound", "other_row") > col("reached")))
        return _max_per_row(
            initial_matches.union(self._similar(unpruned)), "similarity", "other", "id"
        )
