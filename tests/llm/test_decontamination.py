"""Tests for containment-based decontamination against a brute-force reference."""

import re
from collections import Counter

import pytest
from rehearsal.llm.decontamination import LeakRules, drop_leaks, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (n, random_text(f"item {n}", size))
    for n, size in enumerate([5, 6, 9, 14, 21, 37, 70, 300] * 3)
]
EDGE_CASE_ITEMS = [
    (90, None),
    (91, ""),
    (92, "one two"),
    (93, "tick tock " * 200),
    (None, random_text(9, 20)),
]


def make_contaminated_rows():
    rows = [
        (50, f"{random_text(1, 900)} {'tick tock ' * 4}"),
        (51, f"one two {random_text(2, 30)}"),
    ]
    for n, item in BENCHMARK_ITEMS:
        variants = (
            item,
            item.upper().replace(" ", ",\n“"),
            replace_random_words(item, n, 1),
            replace_random_words(item, n, 4),
        )
        for k, variant in enumerate(variants):
            rows.append(
                (
                    100 + 4 * n + k,
                    f"{random_text(n, 211 * k * (n % 7))} {variant} {random_text(-n, 500)}",
                )
            )
    return rows + EDGE_CASE_ROWS


def brute_force_overlaps(rows, items):
    def to_shingle_sets(records):
        return [
            (n, shingles(re.findall(r"\w+", (text or "").lower()), 5))
            for n, text in records
        ]

    benchmark_sets = to_shingle_sets(items)
    return Counter(
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in to_shingle_sets(rows)
        for item_id, item_shingles in benchmark_sets
        if item_shingles
        and 100 * len(doc_shingles & item_shingles) >= 80 * len(item_shingles)
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_bytes=6000)])
def test_leaks_match_brute_force(spark, rules):
    rows = make_contaminated_rows()
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items + BENCHMARK_ITEMS)
    expected = brute_force_overlaps(rows, items)
    assert len(expected) > 2 * len(BENCHMARK_ITEMS)
    assert (
        Counter(
            collect_sorted_tuples(
                find_leaks(docs, benchmark_df, rules).drop("containment")
            )
        )
        == expected
    )
    decontaminated_df = drop_leaks(docs, benchmark_df, rules)
    clean_rows = [row for row in rows if not brute_force_overlaps([row], items)]
    assert Counter(
        collect_sorted_tuples(decontaminated_df, "doc_id", "text")
    ) == Counter(clean_rows)
    assert decontaminated_df.dtypes == docs.dtypes


def test_empty_tables_and_empty_texts_have_no_leaks(spark):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0
    assert find_leaks(documents(spark, [(1, None), (2, "")]), benchmark_df).count() == 0
    assert (
        find_leaks(
            documents(spark, EDGE_CASE_ROWS), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 0
    )
