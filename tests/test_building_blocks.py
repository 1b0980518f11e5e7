"""Multi-partition tests of row numbering, running aggregates, graphs and similarity against brute force."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    row_number,
    spark_partition_id,
)

from rehearsal.operators import graphs
from rehearsal.operators.ordering import with_row_number, with_running_aggregates
from rehearsal.operators.similarity import SimilarityIndex
from tests import brute_force
from tests.support import disable_coalesce_and_broadcast, make_df, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with disable_coalesce_and_broadcast(spark):
        yield


@pytest.fixture
def rng():
    return random.Random(11)


def test_row_numbers_match_window_function(spark, rng):
    keys = [None, "a", "a", "b"]
    values = [None, *range(50)]
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(900)]
    df = make_df(spark, "key string, value int", rows)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        row_number().over(window.orderBy(asc_nulls_last("value"))),
        F.count("*").over(window),
    )
    assert collect_sorted_tuples(
        with_row_number(df, ["value"], ["key"])
    ) == collect_sorted_tuples(expected_df)


def test_global_row_numbers_with_empty_partitions(spark):
    df = make_df(spark, "value int", [(7,), (None,), (3,)])
    assert collect_sorted_tuples(with_row_number(df, ["value"])) == [
        (3, 1, 3),
        (7, 2, 3),
        (None, 3, 3),
    ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        (col("id") * 0).alias("value")
    )
    numbered_rows = collect_sorted_tuples(
        with_row_number(duplicates_df, ["value"]), "position", spark_partition_id()
    )
    assert [position for position, _ in numbered_rows] == list(range(1, 40_001))
    assert (
        max(Counter(partition_id for _, partition_id in numbered_rows).values())
        <= 20_000
    )


def test_running_aggregates_match_window_functions(spark, rng):
    rows = [
        (rng.choice([None, "a"]), n, rng.choice([None, None, -3, n]))
        for n in range(-99, 200)
    ]
    df = make_df(spark, "key string, n int, value int", rows)
    value = col("value")
    window = Window.partitionBy("key").orderBy("n")
    actual_df = with_running_aggregates(
        df, ["key"], ["n"], floor(df.n / 4), {"sum": value}, {"max": value}
    )
    expected_df = df.select("*", F.sum(value).over(window), F.max(value).over(window))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("chunk", [2, 1000])
def test_connected_components_of_chains_stars_and_self_loops(spark, rng, chunk):
    nodes = [f"n{number}" for number in rng.sample(range(1000), 200)]
    chain = list(zip(nodes[:60], nodes[1:60]))
    star = [("🚚", node) for node in nodes[60:100]] + [("\uffff", "🚚")]
    random_edges = [tuple(rng.choices(nodes[100:], k=2)) for _ in range(60)]
    edges = chain + star + random_edges + star + [("alone", "alone")]
    actual_df = graphs.connected_components(
        make_df(spark, "a string, b string", edges), chunk
    )
    component_ids = brute_force.connected_components(edges)
    assert collect_sorted_tuples(actual_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(("chain", "double_jumps"), [(40, 0), (120, 10**6)])
def test_shortest_hops_through_cycles_and_shortcuts(
    spark, rng, monkeypatch, chain, double_jumps
):
    monkeypatch.setattr(graphs, "_MAX_DOUBLE_JUMPS", double_jumps)
    edges = [(n, n + 1) for n in range(chain)]
    edges += [(12, 0), (3, 3), (6, 2), (0, 4), (0, 4), (200, 201)]
    edges += [(n, n + rng.randint(-9, 4)) for n in range(20, chain, 3)]
    expected = []
    for origin in (0, 5):
        hops, queue = {origin: 0}, [origin]
        for node in queue:
            for neighbor in {dst for src, dst in edges if src == node} - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        expected += [(origin, node, count) for node, count in hops.items() if count]
    actual_df = graphs.shortest_hops(
        make_df(spark, "node int, next int", edges),
        make_df(spark, "origin int", [(0,), (5,)]),
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)


def test_finds_tree_roots_in_deep_forest(spark, rng):
    parents = {n: n - 1 for n in range(1, 34)} | {
        n: rng.randrange(100, n) for n in range(103, 200)
    }
    expected = []
    for node, parent in parents.items():
        root, depth = parent, 1
        while root in parents:
            root, depth = parents[root], depth + 1
        expected.append((node, parent, root, depth))
    actual_df = graphs.find_tree_roots(
        make_df(spark, "node int, parent int", parents.items())
    )
    assert collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize(
    ("threshold", "pivots"), [(Fraction(3, 5), 1), (Fraction(4, 5), 16)]
)
def test_exact_similarity_search_matches_brute_force(spark, rng, threshold, pivots):
    sets = {
        f"s{n}": frozenset(rng.sample(range(22), rng.randint(1, 9))) for n in range(300)
    }
    sets |= {f"t{n}": sets[f"s{n}"] | {rng.randrange(40)} for n in range(60)}
    df = make_df(
        spark, "id string, items array<int>", [(k, list(v)) for k, v in sets.items()]
    )
    index = SimilarityIndex(df, threshold, pivots)
    expected_pairs = brute_force.similar_pairs(sets, threshold)

    matches = collect_sorted_tuples(index.partners(), "id", "other", "similarity")
    assert [set_id for set_id, _, _ in matches] == sorted(
        {set_id for set_id, _ in expected_pairs}
    )
    assert all(
        expected_pairs[set_id, other_id] == similarity
        for set_id, other_id, similarity in matches
    )
    component_ids = brute_force.connected_components(list(expected_pairs))
    assert collect_sorted_tuples(index.families()) == sorted(
        p for p in component_ids.items() if p[0] != p[1]
    )


def test_approximate_search_has_high_recall_at_threshold(spark, rng):
    sets = {}
    for pair_id in range(1000):
        items = rng.sample(range(200), rng.choice([5, 10, 40]))
        sets |= {f"{pair_id}a": items, f"{pair_id}b": items[: len(items) * 4 // 5]}
    df = make_df(spark, "id string, items array<int>", sets.items())
    matches = collect_sorted_tuples(
        SimilarityIndex(df, Fraction(4, 5), approximate=True).partners()
    )
    assert len(matches) >= 0.99 * len(sets)
    assert all(
        set_id[:-1] == other_id[:-1] and similarity == 0.8
        for set_id, similarity, other_id in matches
    )


def test_items_are_not_shuffled_per_candidate_pair(spark, rng):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def make_random_items(count):
        return [rng.randbytes(32) for _ in range(count)]

    shared_items = make_random_items(90)
    sets = {
        f"s{n}": rng.sample(shared_items, 90) + make_random_items(5 if n % 2 else 30)
        for n in range(400)
    }
    df = make_df(spark, "id string, items array<binary>", sets.items())
    bytes_before = get_shuffle_write_bytes()
    index = SimilarityIndex(df, Fraction(4, 5), approximate=True)
    matches = collect_sorted_tuples(index.partners(), "id", "similarity")
    assert matches == sorted((f"s{n}", 0.9) for n in range(1, 400, 2))
    # The search shuffles the table of sets ten times, at 40 bytes per shuffled item.
    assert get_shuffle_write_bytes() - bytes_before < 15 * 40 * sum(
        map(len, sets.values())
    )
