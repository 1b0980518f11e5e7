"""End-to-end tests for the corpus pipeline. The injected documents and credential are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rehearsal.llm.tokenization import default_tokenizer_path
from rehearsal.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_sorted_tuples

BENCHMARK_ITEM = random_text("item", 25)
CLEAN_DOCS = [(n, random_text(n, 150)) for n in range(100, 300)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 60)} qux {random_text(-n, 60)} qux") for n in range(300, 340)
]
DUPLICATE_DOCS = [
    (400, random_text(100, 150)),
    (401, replace_random_words(random_text(101, 150), 0, 1)),
]
CONTAMINATED_DOC = (
    500,
    f"{random_text(500, 3000)} {BENCHMARK_ITEM} {random_text(501, 50)}",
)
DOC_WITH_SECRET = (600, f"{random_text(600, 50)} password = 'made-up-value'")


def write_tables(spark, folder, docs):
    labels = [(n, 1, int(n >= 300)) for n in range(100, 330)]
    tables = {
        "documents": docs,
        "labels": make_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                DOC_WITH_SECRET,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    folder = write_tables(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    removed_by_stage = [
        TOXIC_DOCS,
        [*DUPLICATE_DOCS, (6, "one two"), (7, random_text(7, 80))],
        [CONTAMINATED_DOC],
        [DOC_WITH_SECRET],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_by_stage):
        before = Counter(collect_sorted_tuples(docs, "doc_id", "text"))
        docs = materialize(stage(spark, docs, folder))
        assert before - Counter(
            collect_sorted_tuples(docs, "doc_id", "text")
        ) == Counter(expected)
        assert docs.dtypes == input_dtypes
    chunks = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    packed_doc_ids = Counter(
        (chunk["doc_id"],) for chunk in chunks if chunk["start"] == 0
    )
    assert packed_doc_ids == Counter(collect_sorted_tuples(docs, "doc_id"))
    (token_ids,) = [
        np.frombuffer(chunk["ids"], "<u4") for chunk in chunks if chunk["doc_id"] == 600
    ]
    text = Tokenizer.from_file(default_tokenizer_path()).decode(token_ids[:-1].tolist())
    assert text == DOC_WITH_SECRET[1].replace("made-up-value", "<redacted>")


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_most_of_the_corpus_is_packed(spark, small_dir):
    packed_doc_count = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert (
        0.7
        < packed_doc_count
        / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.97
    )
