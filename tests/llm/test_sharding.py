"""Tests for min-cost flow against a brute-force reference, and for lossless resharding."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rehearsal.llm.flow import Edge, min_cost_flow
from rehearsal.llm.sharding import Layout, Transfer, plan_transfers, reshard
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

NODE_STRATEGY = st.integers(0, 3)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.builds(
            Edge, NODE_STRATEGY, NODE_STRATEGY, st.integers(0, 2), st.integers(0, 4)
        ),
        max_size=7,
    )
)
def test_min_cost_flow_matches_brute_force(edges):
    def objective(flows):
        net_inflow = Counter()
        for edge, flow in zip(edges, flows):
            net_inflow[edge.tail] -= flow
            net_inflow[edge.head] += flow
        cost = sum(edge.cost * flow for edge, flow in zip(edges, flows))
        return net_inflow[1] == net_inflow[2] == 0, net_inflow[3], -cost

    candidate_flows = product(*[range(edge.capacity + 1) for edge in edges])
    assert objective(min_cost_flow(edges, 0, 3)) == max(map(objective, candidate_flows))


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 99))), st.integers(1, 8))
def test_moves_only_data_exceeding_shard_capacity(files, num_shards):
    placements = [Transfer(f"file {n}", *file) for n, file in enumerate(files)]
    capacity = -(-sum(file.size for file in placements) // num_shards)
    transfers = plan_transfers(placements, [capacity] * num_shards)
    sizes_before = Counter()
    sizes_after = Counter()
    assigned_by_path = Counter()
    for file in placements:
        sizes_before[file.shard] += file.size
    for path, shard, size in transfers:
        sizes_after[shard] += size
        assigned_by_path[path] += size
    assert assigned_by_path == {file.path: file.size for file in placements}
    assert all(
        size <= capacity and shard < num_shards for shard, size in sizes_after.items()
    )
    unmoved_size = sum(
        transfer.size
        for transfer in transfers
        if transfer[:2] in {file[:2] for file in placements}
    )
    assert unmoved_size == sum(
        min(sizes_before[shard], capacity) for shard in range(num_shards)
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers([Transfer("file", 0, 11)], [5, 5])


def shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_reshard_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    folder = f"{tmp_path}/a b%20é"
    docs.repartition(3).write.parquet(f"{folder}/old")
    reshard(Layout.of_table(spark, f"{folder}/old"), [1] * 4, f"{folder}/new")
    new_layout = Layout.load(spark, f"{folder}/new")
    assert collect_sorted_tuples(new_layout.scan()) == collect_sorted_tuples(docs)
    rows = collect_dicts(new_layout.read())
    assert len(rows) == len(EDGE_CASE_ROWS) and set(shard_sizes(rows)) <= {*range(4)}


def test_reshard_balances_despite_duplicates_and_moves_rows_only_to_added_shard(
    spark, tmp_path
):
    rows = [
        (n, random_text(n if n % 3 else 0, 10 + n % 3 * (n % 40))) for n in range(3000)
    ]
    documents(spark, rows).repartition(2).write.parquet(f"{tmp_path}/old")
    six_shard_layout = reshard(
        Layout.of_table(spark, f"{tmp_path}/old"), [1] * 6, f"{tmp_path}/six"
    )
    seven_shard_layout = reshard(six_shard_layout, [1] * 6 + [2], f"{tmp_path}/seven")
    before = collect_dicts(six_shard_layout.read())
    after = collect_dicts(seven_shard_layout.read())
    total_bytes = shard_sizes(before).total()
    sizes = shard_sizes(after)
    assert list(shard_sizes(before).values()) == pytest.approx(
        [total_bytes / 6] * 6, rel=0.02
    )
    assert [sizes[n] for n in range(7)] == pytest.approx(
        [total_bytes / 8] * 6 + [total_bytes / 4], rel=0.02
    )
    original_shards = {row["doc_id"]: row["shard"] for row in before}
    assert all(row["shard"] in (original_shards[row["doc_id"]], 6) for row in after)
    assert sorted((row["doc_id"], row["text"]) for row in after) == rows


def test_unsplit_files_are_not_rewritten(spark, tmp_path):
    for name, count in ("a", 300), ("b", 500), ("c", 100):
        docs = documents(spark, [(n, f"{name}{n:05d}") for n in range(count)])
        docs.coalesce(1).write.parquet(f"{tmp_path}/old/{name}")
    old_layout = Layout.of_table(spark, f"{tmp_path}/old/*")
    new_layout = reshard(old_layout, [1, 1, 1], f"{tmp_path}/new")
    assert [file in new_layout.files for file in old_layout.files] == [
        True,
        False,
        True,
    ]
    assert set(shard_sizes(collect_dicts(new_layout.read())).values()) == {300 * 14}
    assert reshard(new_layout, [1, 1, 1], f"{tmp_path}/again").files == new_layout.files
