"""Tests for compression-ratio bounds and the co-trained classifier. Low-quality samples are synthetic."""

import base64
import random
from collections import Counter
from rehearsal.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    build_quality_views,
    score_quality,
)
from rehearsal.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"
COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def random_noise(size):
    return base64.b85encode(random.Random(size).randbytes(size)).decode()[:size]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(3), [
        "a",
        "A",
        "é|",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(100, 400)
    ] + EDGE_CASE_ROWS
    metrics_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        Counter(collect_sorted_tuples(metrics_df, "doc_id", *COUNT_COLUMNS)) == expected
    )
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_rejection_reason_depends_on_length_and_chunks(spark):
    cases = [
        (random_text(size, size), None) for size in (3, 20, 60, 300, 5000, 100_000)
    ]
    cases += [("buy now " * size, "repetitive") for size in (20, 200, 20_000)]
    cases += [(random_noise(size), "incompressible") for size in (400, 2000, 100_000)]
    cases += [(random_noise(40), None), (None, None), ("", None)]
    cases += [(random_noise(4000) + "la " * 2000, "repetitive")]
    docs = documents(spark, enumerate(text for text, _ in cases))
    results = collect_dicts(apply_quality_rules(docs).orderBy("doc_id"))
    assert [row["rejected_as"] for row in results] == [reason for _, reason in cases]
    assert 0.3 < results[-1]["compression_ratio"] < 0.5


def make_varied_length_texts(count):
    return [random_text(n, int(100 * 2 ** (4 * n / count))) for n in range(count)]


def padded(text):
    return text.replace(" ", "$$$ ")


def get_rejection_reasons(spark, texts):
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    return [
        reason
        for _, reason in sorted(
            collect_sorted_tuples(result_df, "doc_id", "rejected_as")
        )
    ]


def test_compression_bounds_fit_corpus_and_extrapolate_to_outlier_lengths(spark):
    clean_texts = [
        *make_varied_length_texts(400),
        random_text(1, 10),
        random_text(2, 40),
        random_text(3, 5000),
        random_text(4, 100_000),
    ]
    repetitive_texts = [
        padded(random_text(-size, size)) for size in (200, 500, 1000, 4000)
    ]
    noisy_texts = [
        " ".join(f"{random_text(n, 20)} {random_noise(20 + n)}" for n in range(20))
    ]
    expected = (
        [None] * len(clean_texts)
        + ["repetitive"] * len(repetitive_texts)
        + ["incompressible"]
    )
    assert (
        get_rejection_reasons(spark, clean_texts + repetitive_texts + noisy_texts)
        == expected
    )
    assert set(
        get_rejection_reasons(
            spark, [*map(padded, make_varied_length_texts(400)), *repetitive_texts]
        )
    ) == {None}


def test_duplicates_do_not_skew_compression_bounds(spark):
    clean_texts = make_varied_length_texts(400)
    text = random_text("flood", 500)
    duplicates = [padded(text)] * 500 + [
        padded(replace_random_words(text, n, 1)) for n in range(500)
    ]
    assert (
        get_rejection_reasons(spark, clean_texts + duplicates)
        == [None] * 400 + ["repetitive"] * 1000
    )


def test_co_training_generalizes_metadata_view_to_unlabeled_sources(spark):
    def make_row(n):
        text = random_text(n, 150)[:400]
        source = ("press", "farm")[n % 2] if n < 40 else ("library", "mill")[n % 2]
        return n, text.upper().replace("A", "$") if n % 2 else text, source

    docs = make_df(
        spark, "doc_id bigint, text string, source string", map(make_row, range(400))
    )
    views = build_quality_views(docs, ["source"], [])
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(40)])

    def count_correct_metadata_predictions(exchanges):
        model = co_train(views, labels_df, CoTrainingConfig(exchanges=exchanges))
        scores = collect_sorted_tuples(
            score_quality(views, model), "doc_id", "metadata_score"
        )
        return sum(abs(score - (1 - n % 2)) < 0.2 for n, score in scores if n >= 40)

    assert (
        count_correct_metadata_predictions(0) <= 180
        and count_correct_metadata_predictions(2) == 360
    )


def test_classifier_scores_edge_case_rows_with_noisy_or_missing_labels(spark):
    views = build_quality_views(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    noisy_labels = [(7, 1), (7, 0), (None, 1), (1, 0), (2, None), (4, 1), (999, 0)]
    for labels in noisy_labels, [(4, 1)], []:
        model = co_train(
            views, make_df(spark, LABEL_SCHEMA, labels), CoTrainingConfig(exchanges=1)
        )
        scores = [
            score
            for (score,) in collect_sorted_tuples(score_quality(views, model), "score")
        ]
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for score in scores
        )
    assert set(scores) == {0.5}
    empty_views = build_quality_views(documents(spark, []))
    assert (
        score_quality(
            empty_views,
            co_train(empty_views, make_df(spark, LABEL_SCHEMA, noisy_labels)),
        ).count()
        == 0
    )
