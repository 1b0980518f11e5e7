"""Graph algorithms as iterative joins. Each iteration is materialized to truncate its lineage."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)

from rehearsal.operators.relational import (
    BROADCAST_ROWS,
    broadcast_if_small,
    null_safe_join,
)
from rehearsal.sources.folders import materialize

_NODES_PER_CHUNK = 500_000
_JUMPS_PER_PASS = 8
_MAX_DOUBLE_JUMPS = 20_000_000


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, linking nodes to their local component's minimum."""
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def flush_chunk() -> pa.RecordBatch:
        children = [node for node, parent in parents.items() if node != parent]
        columns = [
            pa.array(nodes, pa.string())
            for nodes in (children, map(find_root, children))
        ]
        parents.clear()
        return pa.record_batch(columns, names=["node", "parent"])

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
            if len(parents) >= chunk:
                yield flush_chunk()
    yield flush_chunk()


def _run_large_small_star_step(links: DataFrame) -> DataFrame:
    def get_min_parents(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min("parent").alias("least"))

    grandparents = get_min_parents(links).withColumnRenamed("node", "parent")
    large_star = (
        null_safe_join(links, grandparents, ["parent"], "left")
        .select("node", coalesce("least", "parent").alias("parent"))
        .distinct()
    )
    min_parents = get_min_parents(large_star)
    other_parents = (
        null_safe_join(large_star, min_parents, ["node"])
        .filter("parent != least")
        .drop("node")
    )
    return min_parents.union(other_parents).toDF("node", "parent")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = links.select(explode(array("node", "parent")).alias("end"), "parent")
    has_conflict = (F.min("parent") != F.max("parent")).alias("torn")
    return endpoints.groupBy("end").agg(has_conflict).filter("torn").isEmpty()


def connected_components(edges: DataFrame, chunk: int = _NODES_PER_CHUNK) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` must have two string columns. The minimum nodes themselves are omitted from the
    result. Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") converge in few iterations even on long chains, and each task speeds up convergence
    by contracting the edges in its partition.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    contract = partial(_contract_edges, chunk=chunk)
    while True:
        links = materialize(
            links.distinct().mapInArrow(contract, "node string, parent string")
        )
        if 2 * links.count() < chunk:
            # The remaining edges fit in one chunk, so a single task can finish the contraction.
            star_forest = materialize(
                links.coalesce(1).mapInArrow(contract, links.schema)
            )
            return star_forest.withColumnRenamed("parent", "component")
        if _is_star_forest(links):
            return links.distinct().withColumnRenamed("parent", "component")
        links = _run_large_small_star_step(links)


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``, defaulting to the node itself."""
    labelled = null_safe_join(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def _expand_frontier(
    frontier: DataFrame, jumps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the frontier and all nodes reachable in one pass. Each jump expands only new nodes."""
    jump_count = jumps.count()
    if jump_count <= BROADCAST_ROWS:
        # Each origin reaches at most jump_count nodes, so its rows fit in one partition.
        frontier = frontier.repartition(*by, "origin")
    jumps = broadcast_if_small(jumps.withColumn("new", lit(True)), jump_count)
    visited = frontier.withColumn("new", lit(True))
    next_hops = (col("hops") + col("length")).alias("hops")
    endpoints = array(
        struct("node", "hops", lit(False).alias("new")),
        struct(col("next").alias("node"), next_hops, lit(True).alias("new")),
    )
    for _ in range(_JUMPS_PER_PASS):
        visited = (
            visited.join(jumps, [*by, "node", "new"], "left")
            .select(*by, "origin", inline(endpoints))
            .filter(isnotnull("node"))
            .groupBy(*by, "origin", "node")
            .agg(F.min("hops").alias("hops"), F.min("new").alias("new"))
        )
    return visited.drop("new")


def _double_paths(jumps: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return the shortest paths of up to two jumps, or None if hubs cause too much join fan-out."""
    join_keys = [*by, "via"]
    first = jumps.toDF(*by, "node", "via", "head")
    second = jumps.toDF(*join_keys, "next", "tail")
    in_degrees = first.groupBy(*join_keys).count()
    out_degrees = second.groupBy(*join_keys).count()
    path_count = (
        in_degrees.toDF(*join_keys, "ways_in")
        .join(out_degrees, join_keys)
        .agg(F.sum(expr("ways_in * count")))
    )
    if (path_count.first()[0] or 0) > _MAX_DOUBLE_JUMPS:
        return None
    doubled = first.join(second, join_keys).select(
        *by, "node", "next", col("head") + col("tail")
    )
    shortest = (
        jumps.union(doubled)
        .groupBy(*by, "node", "next")
        .agg(F.min("length").alias("length"))
    )
    return materialize(shortest)


def shortest_hops(
    edges: DataFrame, origins: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``origin`` to every reachable ``node``.

    ``edges`` are directed from ``node`` to ``next`` within each ``by`` group. Breadth-first search
    runs from all origins at once, making several jumps per pass. Jumps start as single edges. If
    two passes are not enough, the maximum jump length doubles after each pass while the self-join
    remains cheap, so long chains take few passes.
    """
    path_keys = [*by, "origin", "node"]
    hops = col("hops")
    jumps = materialize(
        edges.select(*by, "node", "next", lit(1).alias("length")).distinct()
    )
    visited = frontier = materialize(
        origins.select(*by, "origin", col("origin").alias("node"), lit(0).alias("hops"))
    )
    depth, jump_length = 0, 1
    while True:
        expanded = _expand_frontier(frontier, jumps, by)
        visited = materialize(
            visited.union(expanded).groupBy(*path_keys).agg(F.min(hops).alias("hops"))
        )
        depth += _JUMPS_PER_PASS * jump_length
        frontier = visited.filter(hops == depth)
        if frontier.isEmpty():
            return visited.filter(hops > 0)
        if (
            depth > _JUMPS_PER_PASS
            and (doubled := _double_paths(jumps, by)) is not None
        ):
            jumps, jump_length = doubled, 2 * jump_length


def find_tree_roots(links: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to a forest of ``node`` and ``parent`` pairs.

    Pointer jumping runs only on internal nodes, doubling the jump length in each pass. Leaves are
    then resolved from their parents.
    """

    def jump(df: DataFrame, pointers: DataFrame) -> DataFrame:
        ancestors = pointers.select("node", "root", "depth").toDF(
            "root", "higher", "climb"
        )
        return df.join(ancestors, "root", "left").select(
            "node",
            "parent",
            coalesce("higher", "root").alias("root"),
            (col("depth") + coalesce("climb", lit(0))).alias("depth"),
        )

    links = materialize(links.withColumns({"root": col("parent"), "depth": lit(1)}))
    parents = links.select(col("parent").alias("node")).distinct()
    internal = links.join(parents, "node", "left_semi")
    jump_length = 1
    while True:
        internal = materialize(jump(internal, internal))
        jump_length = jump_length * 2
        if internal.filter(col("depth") == jump_length).isEmpty():
            return jump(links, internal)
