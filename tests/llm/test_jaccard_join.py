"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from rehearsal.llm import jaccard_join as join_steps
from rehearsal.llm.batches import align_batches_by_key
from rehearsal.llm.jaccard_join import JaccardConfig, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    shingles,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def brute_force_jaccard_join(rows, rules):
    lowercase_texts = [(text or "").encode().lower().decode() for _, text in rows]
    shingle_sets = [
        shingles(split_words(text), rules.width) for text in lowercase_texts
    ]
    degrees, labels = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            overlap = len(a & b)
            if overlap and 100 * overlap >= rules.percent * (len(a) + len(b) - overlap):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return Counter(
        (row[0], len(shingle_set), min_doc_ids.get(label), degree)
        for row, shingle_set, label, degree in zip(rows, shingle_sets, labels, degrees)
    )


def make_mixed_rows():
    rng = random.Random(1)
    boilerplate = random_text("notice", 60)
    texts = [
        replace_random_words(random_text("hot", 120), n, n % 5) for n in range(150)
    ]
    texts += [
        replace_random_words(random_text(n // 4, 30 + n // 4 * 9), n, n % 4)
        for n in range(120)
    ]
    texts += [f"{boilerplate} {random_text(f'own {n}', n % 30)}" for n in range(90)]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(1, 14))) for _ in range(200)]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100)) + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "rules",
    [
        JaccardConfig(4, 85),
        JaccardConfig(5, 80, block_sets=16),
        JaccardConfig(2, 50, orders=2, block_shingles=4000),
    ],
)
def test_degrees_and_components_match_brute_force(spark, rules):
    rows = make_mixed_rows()
    joined_df = jaccard_join(with_conflicting_columns(documents(spark, rows)), rules)
    assert Counter(collect_sorted_tuples(joined_df)) == brute_force_jaccard_join(
        rows, rules
    )


def test_near_duplicates_of_one_text_skip_pairwise_comparison(spark, monkeypatch):
    original_tiles = join_steps._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(join_steps, "_tiles", tiles_spy)
    base_text = random_text("crowd", 150)
    rules = JaccardConfig(block_sets=8)
    rows = [(n, replace_random_words(base_text, n % 390, 1)) for n in range(400)]
    assert Counter(
        collect_sorted_tuples(jaccard_join(documents(spark, rows), rules))
    ) == brute_force_jaccard_join(rows, rules)
    # Building a tile for every pair of blocks would replicate each text 49 times.
    assert tile_row_counts[0] < 2 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    word_ranges = {1: (0, 100), 2: (0, 85), 3: (200, 300), 4: (200, 284)}
    rows = [
        (doc_id, " ".join(map(str, range(*span))))
        for doc_id, span in word_ranges.items()
    ]
    joined_df = jaccard_join(documents(spark, rows), JaccardConfig(1, 85))
    assert collect_sorted_tuples(joined_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base_text = random_text("base", 200)
    rows = [
        *EDGE_CASE_ROWS,
        (22, base_text),
        (21, replace_random_words(base_text, 1, 1)),
        (None, base_text),
        (23, replace_random_words(base_text, 2, 9)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    expected_dropped = Counter(
        [(6, "one two"), (7, random_text(7, 80)), (22, base_text), (None, base_text)]
    )
    assert (
        Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text"))
        == Counter(rows) - expected_dropped
    )
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_tuples(deduplicated_df)
    ) <= set(collect_sorted_tuples(docs))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_key_groups_are_not_split_at_any_batch_size():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4]
    for batch_size in range(1, 10):
        batches = pa.table({"key": keys}).to_batches(batch_size)
        aligned = align_batches_by_key(batches, ["key"])
        key_groups = [
            batch["key"][key_slice].to_pylist()
            for batch, key_slices in aligned
            for key_slice in key_slices
        ]
        assert key_groups == [[1] * 5, [2], [3, 3], [4]]
