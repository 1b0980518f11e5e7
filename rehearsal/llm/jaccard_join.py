"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Under any global ordering of shingles, two similar sets share a shingle among their first few,
called the *prefix* (Chaudhuri et al., "A Primitive Operator for Similarity Joins"). Here a pair
must pass this prefix filter under several orderings before it is verified (Rong et al., "Efficient
and Scalable Processing of String Similarity Join"). Document pairs are never materialized as rows:

1. Deduplicate documents with identical shingle sets.
2. Prune a set if, among its leading shingles in hash order, at least a prefix's length of them
   occur in no other set. This eliminates most sets far more cheaply than counting all shingles.
3. Count shingle frequencies in the remaining sets and build several rare-first orderings, which
   keeps boilerplate out of the prefixes.
4. Group sets that share a prefix shingle under the first ordering into a *cell*, keyed by the
   minimum ID of the sets with that shingle.
5. Compare the sets in each oversized cell with its center. Those close to it form a *clique*: the
   triangle inequality guarantees that they are all linked.
6. Split cells into blocks. Each pair of blocks forms a *tile*, unless both are in the same clique.
7. In each tile, intersect the filters of all orderings and verify the remaining candidates. Return
   link counts and a spanning forest, from which the connected components are computed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rehearsal.functions.expressions import nulls_last_key, integer_divide
from rehearsal.llm.batches import (
    unique_column_name,
    map_text_batches,
    align_batches_by_key,
    with_text_fields,
)
from rehearsal.llm.words import (
    lengths_to_offsets,
    permute_hashes,
    shingle_hashes,
    sorted_unique,
    word_hashes,
)
from rehearsal.operators.graphs import connected_components, with_component
from rehearsal.operators.relational import broadcast_if_small, null_safe_join
from rehearsal.session import SKEW_JOIN_SETTINGS, using_settings
from rehearsal.sources.folders import materialize, scratch_scope

# Every step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ROW_KEY = ["doc_id", "text_hash"]
_SHINGLES = pa.list_(pa.int64())
_PREFIXES = "set_id bigint, n_shingles bigint, shingles array<bigint>, prefixes array<array<bigint>>"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for the Jaccard similarity join.

    Documents are linked if the similarity of their ``width``-word shingles is at least ``percent``.
    The other fields only affect performance: ``orders`` is the number of rare-first orderings, and
    ``block_sets`` and ``block_shingles`` cap the average number of sets and shingles per block.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3
    block_sets: int = 512
    block_shingles: int = 500_000


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles = shingle_hashes(word_hashes(pc.ascii_lower(texts)), width)
    return [sorted_unique(hashes.view(np.int64)) for hashes in shingles]


def _summarize_shingle_sets(texts: pa.Array, rules: JaccardConfig) -> list[tuple]:
    """Return each set's digest, size and ``head`` (its hash-order prefix, extended by a third)."""
    summaries = []
    for shingles in _shingle_sets(texts, rules.width):
        prefix_length = len(shingles) * (100 - rules.percent) // 100 + 1
        head = shingles[: prefix_length + prefix_length // 3]
        summaries.append((xxhash.xxh3_128_digest(shingles), len(shingles), head))
    return summaries


def _find_candidate_sets(
    rows: DataFrame, sets: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Return the sets that may have a match, based on their extended prefixes (``head``).

    If two sets are similar, their prefixes extended by ``k`` share at least ``k + 1`` shingles
    (Wang et al., "Can We Beat the Prefix Filtering?"). The bound uses the smallest possible
    matching set, which has the lowest ``k`` and the fewest shingles to share.
    """
    set_hash = xxhash64("digest")
    unshared_counts = (
        rows.select("row", set_hash.alias("owner"), "head")
        .select("row", "owner", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("row").alias("set_id"),
            (F.min("owner") == F.max("owner")).alias("alone"),
        )
        .filter("alone")
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    min_size = integer_divide(col("n_shingles") * rules.percent + 99, 100)
    extension = integer_divide(
        integer_divide(min_size * (100 - rules.percent), 100) + 1, 3
    )
    n_shared = col("head_size") - coalesce("unshared", lit(0))
    return sets.join(unshared_counts, "set_id", "left").filter(
        n_shared >= least(extension + 1, min_size)
    )


def _prefilter_documents(
    docs: DataFrame, rules: JaccardConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document rows, their distinct sets, and the first row of each candidate set.

    The intermediate ``head`` data is released on return.
    """
    summaries = with_text_fields(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text"),
        partial(_summarize_shingle_sets, rules=rules),
        "digest binary, n_shingles bigint, head array<bigint>",
    )
    extra_columns = {"row": monotonically_increasing_id(), "head_size": size("head")}
    materialize_output = partial(materialize, outlast_scope=True)
    with scratch_scope():
        rows = materialize(summaries.drop("text").withColumns(extra_columns))
        sets = materialize_output(
            rows.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "head_size")
            .agg(
                F.min("row").alias("set_id"),
                count("*").alias("copies"),
                F.min(nulls_last_key(*_ROW_KEY)).alias("first"),
            )
        )
        candidates = _find_candidate_sets(rows, sets, rules).select(
            "set_id", "first.doc_id", "first.text_hash"
        )
        return (
            materialize_output(rows.select(*_ROW_KEY, "digest", "n_shingles")),
            sets,
            materialize_output(candidates),
        )


def _compute_prefixes(
    batches: Iterator[pa.RecordBatch], rules: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each set's prefix under every ordering from its shared shingles and their counts.

    Shingles unique to one set sort first in every ordering. They cannot match, so they only
    shorten the remaining prefix. A set with no prefix remaining has no match and is dropped.
    """
    for batch, groups in align_batches_by_key(batches, ["set_id"]):
        ids, sizes, shingles, counts = (column.to_numpy() for column in batch.columns)
        # The first ordering sorts by frequency. Later ones use progressively coarser frequency
        # buckets, each with its own tiebreaker, so that all orderings differ.
        buckets = [counts] + [
            np.frexp(counts)[1] // step for step in range(1, rules.orders)
        ]
        tiebreakers = [permute_hashes(shingles, seed) for seed in range(rules.orders)]
        starts, shingle_sets, prefixes = [], [], []
        for group in groups:
            shared_shingles = shingles[group]
            prefix_length = (
                len(shared_shingles) + sizes[group.start] * rules.percent // -100 + 1
            )
            if prefix_length > 0:
                orders = (
                    np.lexsort((tie[group], bucket[group]))
                    for tie, bucket in zip(tiebreakers, buckets)
                )
                starts.append(group.start)
                shingle_sets.append(shared_shingles)
                prefixes.append(
                    [shared_shingles[order[:prefix_length]] for order in orders]
                )
        yield pa.record_batch(
            {
                "set_id": ids[starts],
                "n_shingles": sizes[starts],
                "shingles": pa.array(shingle_sets, _SHINGLES),
                "prefixes": pa.array(prefixes, pa.list_(_SHINGLES)),
            }
        )


def _with_prefixes(
    docs: DataFrame, candidates: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Return the remaining candidate sets with their shared ``shingles`` and ``prefixes``."""
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    texts = null_safe_join(
        texts, broadcast_if_small(candidates, candidates.count()), _ROW_KEY
    )
    shingles = map_text_batches(
        partial(_shingle_sets, width=rules.width), "array<bigint>"
    )
    sets = materialize(
        texts.dropDuplicates(["set_id"]).select("set_id", shingles.alias("all"))
    )
    postings = sets.withColumn("n_shingles", size("all").cast("bigint")).select(
        "set_id", "n_shingles", explode("all").alias("shingle")
    )
    counts = postings.groupBy("shingle").count().filter("count > 1")
    return (
        null_safe_join(postings, counts, ["shingle"])
        .repartition("set_id")
        .sortWithinPartitions("set_id")
        .mapInArrow(partial(_compute_prefixes, rules=rules), _PREFIXES)
    )


def _assign_cells(ordered: DataFrame) -> DataFrame:
    """Assign each set to every ``cell`` where it shares a prefix shingle with another set."""
    postings = ordered.select(
        "set_id", "n_shingles", explode(col("prefixes")[0]).alias("shingle")
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.min("set_id").alias("cell"), count("*").alias("n")
    )
    members = null_safe_join(postings, shingle_cells.filter("n > 1"), ["shingle"])
    return members.select("set_id", "n_shingles", "cell").distinct()


def _count_blocks(sets: Column, shingles: Column, rules: JaccardConfig) -> Column:
    """Return the number of blocks needed for the given set and shingle counts."""
    fractional_blocks = greatest(
        sets / rules.block_sets, shingles / rules.block_shingles
    )
    return least(ceil(fractional_blocks), sets)


def _find_cliques(
    ordered: DataFrame, members: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Return the sets that belong to a ``clique``, keyed by the largest cell they are in.

    The center consists of the shingles found in a majority of these sets, so it is less than twice
    their average size. Jaccard distance is a metric, so two sets that are each within half the
    distance threshold of the center are guaranteed to be similar.
    """
    cells = members.groupBy("cell").agg(
        count("*").alias("n"), F.sum("n_shingles").alias("load")
    )
    oversized_cells = cells.filter(_count_blocks(col("n"), col("load"), rules) > 1)
    candidates = materialize(
        null_safe_join(members, oversized_cells, ["cell"])
        .groupBy("set_id")
        .agg(F.max(struct("n", "cell"))["cell"].alias("clique"))
        .join(ordered.drop("prefixes"), "set_id")
    )
    postings = candidates.select("clique", explode("shingles").alias("shingle"))
    sizes = candidates.groupBy("clique").agg(count("*").alias("n"))
    centers = (
        null_safe_join(postings.groupBy("clique", "shingle").count(), sizes, ["clique"])
        .filter("2 * count > n")
        .groupBy("clique")
        .agg(collect_list("shingle").alias("centre"))
    )
    overlap = size(array_intersect("shingles", "centre")).cast("bigint")
    total_size = col("n_shingles") + size("centre")
    is_close = 200 * overlap >= (100 + rules.percent) * (total_size - overlap)
    return (
        null_safe_join(candidates, centers, ["clique"])
        .filter(is_close)
        .select("set_id", "clique")
    )


def _clique_links(cliques: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the roots and link counts that ``_join_tiles`` would find within each clique."""
    members = cliques.join(sets.select("set_id", "copies"), "set_id")
    totals = members.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    links = (col("total") - col("copies")).alias("links")
    return null_safe_join(members, totals, ["clique"]).select("set_id", "root", links)


def _assign_blocks(members: DataFrame, rules: JaccardConfig) -> DataFrame:
    """Assign each set to a block in each of its cells.

    Each entry of ``homes`` holds the cell, the block and the number of blocks it is paired with.
    A cell's largest clique takes the last (``inner``) blocks, paired only with ``outer`` blocks.
    """
    clique_stats = members.groupBy("cell", "clique").agg(
        count("*").alias("n"), F.sum("n_shingles").alias("load")
    )
    largest = F.max(when(isnotnull("clique"), struct("n", "load", "clique")))
    n_sets = zeroifnull(largest["n"])
    n_shingles = zeroifnull(largest["load"])
    cells = clique_stats.groupBy("cell").agg(
        largest["clique"].alias("largest"),
        _count_blocks(n_sets, n_shingles, rules).alias("inner"),
        _count_blocks(F.sum("n") - n_sets, F.sum("load") - n_shingles, rules).alias(
            "outer"
        ),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    set_hash = xxhash64("set_id")
    is_inner = col("clique") == col("largest")
    block = when(is_inner, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    assignment = struct("cell", block.alias("block"), n_paired_blocks.alias("meets"))
    # The collected list is bounded: a set belongs to at most one cell per prefix shingle.
    return (
        null_safe_join(members, cells.filter(n_outer > 0), ["cell"])
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(assignment)).alias("homes"),
            F.max("clique").alias("clique"),
        )
    )


def _tiles(ordered: DataFrame, homes: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set to all of its tiles, then partition and sort by tile."""
    # Treat a clique as an already compared cell. Negative IDs cannot collide with real cells.
    clique_cell = array_compact(array(-1 - col("clique")))
    tile_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    return (
        ordered.join(homes.join(sets.select("set_id", "copies"), "set_id"), "set_id")
        .select("*", posexplode("homes").alias("position", "home"))
        .select(
            *ordered.columns,
            "copies",
            "home.cell",
            concat(clique_cell, F.slice("homes.cell", 1, col("position"))).alias(
                "earlier_cells"
            ),
            "home.block",
            explode(sequence(lit(0), col("home.meets") - 1)).alias("other"),
        )
        .withColumns(tile_key)
        .repartition("cell", *tile_key)
        .sortWithinPartitions("cell", *tile_key, "block")
    )


def _overlap_bitmasks(lists: Sequence[list[int]]) -> list[int]:
    """For each list, return a bitmask of the lists that share an element with it."""
    element_masks = defaultdict(int)
    for index, elements in enumerate(lists):
        for element in elements:
            element_masks[element] |= 1 << index
    return [reduce(or_, map(element_masks.get, elements), 0) for elements in lists]


def _candidates(tile: pa.RecordBatch, orders: int) -> list[int]:
    """For each set, return a bitmask of the later sets to verify in this tile after filtering."""
    blocks = tile["block"].to_numpy()
    full_mask = (1 << len(tile)) - 1
    if tile["low"][0] == tile["high"][0]:
        masks = [full_mask >> start << start for start in range(1, len(tile) + 1)]
    else:
        n_low = int((blocks == tile["low"][0].as_py()).sum())
        masks = [full_mask >> n_low << n_low] * n_low + [0] * (len(tile) - n_low)
    # A pair that shares several cells is compared only in the first one.
    compared_masks = _overlap_bitmasks(tile["earlier_cells"].to_pylist())
    masks = [mask & ~compared for mask, compared in zip(masks, compared_masks)]
    prefixes = tile["prefixes"].flatten().to_numpy(zero_copy_only=False)
    for order in range(orders):
        if any(masks):
            prefix_masks = _overlap_bitmasks(
                [prefix.tolist() for prefix in prefixes[order::orders]]
            )
            masks = [
                mask & prefix_mask for mask, prefix_mask in zip(masks, prefix_masks)
            ]
    return masks


def _find_tile_links(
    tile: pa.RecordBatch, rules: JaccardConfig
) -> Iterator[tuple[int, list[int]]]:
    """Verify a tile's candidate pairs and yield (set index, indices of later matching sets)."""
    masks = _candidates(tile, rules.orders)
    if not any(masks):
        return
    sizes = tile["n_shingles"].to_pylist()
    encoded = tile["shingles"].flatten().dictionary_encode()
    ends = lengths_to_offsets(tile["shingles"].value_lengths().to_numpy())[1:-1]
    shingle_ids = np.split(encoded.indices.to_numpy().astype(np.intp), ends)
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    for left, mask in enumerate(masks):
        in_left_set[shingle_ids[left]] = True
        matches = []
        while mask:
            right = mask.bit_length() - 1
            mask ^= 1 << right
            overlap = np.count_nonzero(in_left_set[shingle_ids[right]])
            if 100 * overlap >= rules.percent * (sizes[left] + sizes[right] - overlap):
                matches.append(right)
        in_left_set[shingle_ids[left]] = False
        if matches:
            yield left, matches


def _join_tiles(
    batches: Iterator[pa.RecordBatch], rules: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each linked set's component root and linked document count within each tile."""
    for batch, groups in align_batches_by_key(batches, ["cell", "low", "high"]):
        ids = batch["set_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        all_roots = ids.copy()
        all_links = np.zeros(len(ids), np.int64)
        for group in groups:
            roots = all_roots[group]
            links = all_links[group]
            weights = copies[group]
            for left, matches in _find_tile_links(batch[group], rules):
                links[left] += weights[matches].sum()
                links[matches] += weights[left]
                roots_to_merge = roots[[left, *matches]]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        result = pa.record_batch({"set_id": ids, "root": all_roots, "links": all_links})
        yield result.filter(all_links > 0)


def _cluster_documents(
    docs: DataFrame,
    rules: JaccardConfig,
    build_result: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Cluster documents, materialize ``build_result(rows, sets)`` and release intermediate data.

    ``rows`` has the row key, ``digest`` and ``n_shingles``. ``sets`` has ``digest``, ``n_links``
    and ``leader``, the minimum row key in the set's connected component.
    """
    with using_settings(docs.sparkSession, _SETTINGS), scratch_scope():
        rows, sets, candidates = _prefilter_documents(docs, rules)
        with scratch_scope():
            ordered = materialize(
                _with_prefixes(docs, candidates, rules), outlast_scope=True
            )
        members = materialize(_assign_cells(ordered))
        with scratch_scope():
            cliques = materialize(
                _find_cliques(ordered, members, rules), outlast_scope=True
            )
        assignments = _assign_blocks(members.join(cliques, "set_id", "left"), rules)
        tile_links = _tiles(ordered, assignments, sets).mapInArrow(
            partial(_join_tiles, rules=rules),
            "set_id bigint, root bigint, links bigint",
        )
        links = materialize(tile_links.union(_clique_links(cliques, sets)))
        return materialize(
            build_result(rows, _with_representatives(sets, links)), outlast_scope=True
        )


def _with_representatives(sets: DataFrame, links: DataFrame) -> DataFrame:
    node = col("set_id").cast("string").alias("node")
    components = connected_components(links.select(node, col("root").cast("string")))
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = sets.join(link_counts, "set_id", "left").select("*", node)
    linked = materialize(with_component(linked, components, "node"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    return null_safe_join(linked, representatives, ["component"]).select(
        "digest", "leader", n_links.alias("n_links")
    )


def jaccard_join(docs: DataFrame, rules: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width forms a single shingle. ``n_links`` is the number of other rows similar to this
    one, and ``component_id`` is the minimum ID in its connected component, including its own. The
    similarity threshold is inclusive.

    Null or blank texts have no shingles and no links. Duplicate rows are linked to each other.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored.

    Exact duplicates add no cost, and lightly edited copies of a text take time linear in their
    number. Only texts further from their cluster are compared with all of its members, in tasks
    of bounded size.
    """

    def build_result(rows: DataFrame, sets: DataFrame) -> DataFrame:
        return null_safe_join(rows, sets, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    return _cluster_documents(docs, rules, build_result)


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    return concat_ws(":", doc_id, text_hash)


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum ID in each ``jaccard_join`` component, preserving all columns.

    Identical rows are deduplicated too. Rows without words have no links, so all of them are kept.
    """
    key, is_representative, rank = (
        unique_column_name(docs, name) for name in ("row_key", "leads", "rank")
    )

    def flag_representatives(rows: DataFrame, sets: DataFrame) -> DataFrame:
        row_key = _row_key(col("doc_id"), col("text_hash"))
        representative_key = _row_key(col("leader.doc_id"), col("leader.text_hash"))
        linked = null_safe_join(rows, sets.filter("n_links > 0"), ["digest"])
        return linked.select(
            row_key.alias(key), (row_key == representative_key).alias(is_representative)
        ).distinct()

    linked = _cluster_documents(docs, rules, flag_representatives)
    linked = broadcast_if_small(linked, linked.count())
    keyed_docs = docs.withColumn(key, _row_key(col("doc_id"), xxhash64("text")))
    representatives = (
        keyed_docs.join(linked.filter(col(is_representative)), key, "left_semi")
        .withColumn(rank, row_number().over(Window.partitionBy(key).orderBy(key)))
        .filter(col(rank) == 1)
    )
    return (
        keyed_docs.join(linked, key, "left_anti")
        .drop(key)
        .union(representatives.drop(key, rank))
    )
