"""Minimum-cost flow for networks with a few edges per file or shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(edges: Sequence[Edge], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each edge in a minimum-cost maximum flow. Costs must be non-negative.

    Uses successive shortest paths, augmenting along all equally short paths after each search. The
    number of searches therefore depends on the number of distinct path lengths, not on the network
    size. Ties are broken in favor of earlier edges.
    """
    # In the residual graph, arc 2i is the forward arc of edge i and arc 2i + 1 is its reverse.
    heads = [node for edge in edges for node in (edge.head, edge.tail)]
    residual = [capacity for edge in edges for capacity in (edge.capacity, 0)]
    costs = [cost for edge in edges for cost in (edge.cost, -edge.cost)]
    out_arcs = defaultdict(list)
    for arc in range(len(heads)):
        out_arcs[heads[arc ^ 1]].append(arc)

    def extend_distance(distance: tuple[int, int], arc: int) -> tuple[int, int]:
        return distance[0] + costs[arc], distance[1] + 1

    def compute_distances() -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) to each reachable node, comparing cost first."""
        dist, queue = {source: (0, 0)}, deque([source])
        while queue:
            node = queue.popleft()
            for arc in filter(residual.__getitem__, out_arcs[node]):
                if (
                    heads[arc] not in dist
                    or extend_distance(dist[node], arc) < dist[heads[arc]]
                ):
                    dist[heads[arc]] = extend_distance(dist[node], arc)
                    queue.append(heads[arc])
        return dist

    while sink in (dist := compute_distances()):
        pending_arcs = {node: deque(out_arcs[node]) for node in dist}
        path = []
        while pending_arcs[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path = []
            elif not pending_arcs[node]:
                pending_arcs[heads[path.pop() ^ 1]].popleft()
            elif residual[arc := pending_arcs[node][0]] and dist.get(
                heads[arc]
            ) == extend_distance(dist[node], arc):
                path.append(arc)
            else:
                pending_arcs[node].popleft()
    return residual[1::2]
