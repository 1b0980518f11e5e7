"""Tests for tokenization, cached token counts and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from rehearsal.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from rehearsal.llm.token_counts import CountCache, count_tokens
from rehearsal.llm.tokenization import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

REFERENCE_TOKENIZER = Tokenizer.from_file(default_tokenizer_path())
FRAGMENTS = [*" \n\t\u00a0\u0085\u2003\u3000\x1caé×я日😀1.'"]
FRAGMENTS += ["  ", "'s", "'ll", "<|endoftext|>"]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    sliced_array = pa.array(["skipped ", *texts])[1:]
    assert encoder.encode(sliced_array).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    if name.endswith(".model"):
        encodings = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    cache = CountCache(spark, str(tmp_path), Encoder.load(spark, path))
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), cache
    )
    expected = [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(EDGE_CASE_ROWS, texts, encodings)
    ]
    assert Counter(collect_sorted_tuples(counts_df)) == Counter(expected)


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(
    spark, tmp_path, encoder
):
    cache = CountCache(spark, str(tmp_path), encoder)
    assert count_tokens(documents(spark, []), cache).count() == 0
    count_tokens(documents(spark, [(1, "a b"), (2, "a b"), (3, None), (4, "")]), cache)
    assert cache.entries().count() == 2
    new_docs = documents(spark, [(5, "a b"), (6, "A b c"), (7, "A b c")])
    for _ in range(2):
        assert collect_sorted_tuples(count_tokens(new_docs, cache), "n_tokens") == [
            (2,),
            (3,),
            (3,),
        ]
        assert cache.entries().count() == 3
    other_encoder = Encoder.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert CountCache(spark, str(tmp_path), other_encoder).entries().count() == 0


def test_duplicate_cache_entries_are_counted_once(spark, tmp_path, encoder):
    cache = CountCache(spark, str(tmp_path), encoder)
    docs = documents(spark, [(1, "a b")])
    count_tokens(docs, cache)
    cache.add(cache.entries().selectExpr("digest", "'a b' AS text"))
    assert collect_sorted_tuples(count_tokens(docs, cache)) == [(1, 3, 2)]


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_loads.append(0)
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = [bin_index, bin_loads[bin_index]]
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 20).tolist())) == expected


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def test_packs_every_token_exactly_once_including_edge_case_rows(spark, encoder):
    rows = EDGE_CASE_ROWS + [(100 + n, random_text(n, 5 * n)) for n in range(60)]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = collect_dicts(
        pack_documents(docs, encoder, capacity=256, group_bytes=8000)
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 0], "<u4")
        for start in range(0, len(token_ids), 256):
            expected[
                doc_id, start, len(token_ids), token_ids[start : start + 256].tobytes()
            ] += 1
    assert (
        Counter((c["doc_id"], c["start"], c["doc_tokens"], c["ids"]) for c in chunks)
        == expected
    )
    assert max(sequence_lengths(chunks)) == 256
    assert pack_documents(documents(spark, []), encoder).count() == 0


def test_packing_is_deterministic_per_seed_and_spreads_duplicates_across_partitions(
    spark, encoder
):
    docs = documents(
        spark,
        [(n, random_text(n, 20)) for n in range(200)]
        + [(-1, random_text(0, 20))] * 200,
    )
    runs = [
        collect_sorted_tuples(pack_documents(docs, encoder, group_bytes=2000, seed=s))
        for s in (1, 1, 2)
    ]
    assert runs[0] == runs[1] != runs[2]
    duplicates_per_partition = Counter(
        sequence_id >> 32 for doc_id, *_, sequence_id, _ in runs[0] if doc_id == -1
    )
    assert len(duplicates_per_partition) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encoder):
    docs = documents(spark, [(1, "a b c d"), (2, "a b c")])
    sequences_df = assemble_sequences(
        pack_documents(docs, encoder, capacity=6), capacity=6, pad_id=9
    )
    token_ids = {
        tuple(np.frombuffer(row["ids"], "<u4").tolist())
        for row in collect_dicts(sequences_df)
    }
    assert token_ids == {
        (*reference_token_ids("a b c d"), 0, 9),
        (*reference_token_ids("a b c"), 0),
    }
