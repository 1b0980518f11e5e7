"""Tests for toxicity lexicon matching, scoring and training. Insults and obfuscations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from rehearsal.llm.lexicon import Lexicon, fold
from rehearsal.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"
LEXICON = Lexicon(
    {"slob": 1.0, "toad": 0.5, "dull toad": 2.0, "blight*": 0.8}, ["horned toad"]
)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You SLOB!!", ["slob"]),
        ("5l0b, $1ob; s\u200blob slo8", ["slob"] * 4),
        ("ѕlоb ｓｌｏｂ 𝐬𝐥𝐨𝐛 “tοαd” to@d$$$", ["slob"] * 3 + ["toad"] * 2),
        ("toadstool slobber unslob 5108", []),
        ("blighter, blight", ["blight*"] * 2),
        ("a dull\n toad", ["dull toad"]),
        ("the Horned-Toad is a toad", ["toad"]),
        ("", []),
    ],
)
def test_terms_match_whole_words_despite_obfuscation(text, terms):
    assert [match.term for match in LEXICON.matches(fold(text))] == terms


@given(
    st.lists(
        st.sampled_from(["slob", "toad", "dull", "horned", "blights", "toads", "x"])
    )
)
def test_lexicon_agrees_with_word_by_word_reference(words):
    expected = []
    for previous_word, word in zip(["", *words], words):
        if word == "toad" and previous_word != "horned":
            expected.append(2.0 if previous_word == "dull" else 0.5)
        elif word in ("slob", "blights"):
            expected.append(1.0 if word == "slob" else 0.8)
    assert [
        match.weight for match in LEXICON.matches(fold(" ".join(words)))
    ] == expected


@given(st.text())
def test_matches_term_after_arbitrary_text(text):
    assert LEXICON.matches(fold(f"{text} slob"))[-1].term == "slob"


def test_scores_are_normalized_by_word_count_and_edge_case_rows_score_zero(spark):
    toxic_rows = [
        (20, f"{random_text(1, 40)} slob slob"),
        (21, f"{random_text(1, 40_000)} slob slob"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows)),
        ToxicityModel(LEXICON),
    )
    rows = collect_sorted_tuples(
        scored_df, "doc_id", "toxicity.n_matches", "toxicity.score"
    )
    short_result, long_result = [row[1:] for row in rows if row[2] > 0]
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    assert (
        short_result[0] == long_result[0] == 2
        and short_result[1] > 0.9
        and long_result[1] < 0.1
    )


def test_training_learns_terms_and_exceptions_and_is_robust_to_duplicates(spark):
    def make_text(n, phrase):
        return f"{random_text(n, 50)} {phrase} {random_text(-n, 50)} {phrase} {random_text(f'end {n}', 9)}"

    toxic_texts = [make_text(n, "qux") for n in range(60)] + [
        f"{make_text(0, 'qux')} innocent bystander"
    ] * 30
    clean_texts = [
        make_text(n, "wix qux" if n % 40 == 0 else "") for n in range(100, 500)
    ]
    docs = documents(spark, enumerate(toxic_texts + clean_texts))
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
    )
    model = learn_toxicity(docs, labels_df)
    assert (
        list(model.lexicon.weights) == ["qux"] and "wix qux" in model.lexicon.exceptions
    )
    holdout_texts = [
        make_text(999, phrase) for phrase in ("QUX!", "wix qux", "innocent bystander")
    ]
    scored_df = score_toxicity(documents(spark, enumerate(holdout_texts)), model)
    assert collect_sorted_tuples(
        scored_df.filter("toxicity.score >= 0.3"), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    "rows, labels",
    [
        (EDGE_CASE_ROWS, [(7, 1), (7, 0), (None, 1), (1, 1), (2, None), (4, 0)]),
        (EDGE_CASE_ROWS, [(7, 1)]),
        (EDGE_CASE_ROWS, []),
        ([], [(7, 1)]),
    ],
)
def test_edge_case_labels_produce_zero_scores(spark, rows, labels):
    docs = with_conflicting_columns(documents(spark, rows))
    scored_df = score_toxicity(
        docs, learn_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_sorted_tuples(scored_df, "toxicity.score") == [(0.0,)] * len(rows)
