"""Tests for exclusion patterns and the inline and join-based matching strategies."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rehearsal.functions import patterns
from rehearsal.sources.exclusion_files import ExclusionPatternTable, write_pattern_file
from tests import brute_force
from tests.support import (
    evaluate_column_function,
    make_exclusion_list,
    make_df,
    collect_sorted_tuples,
)

# Maps each pattern to (matching texts, non-matching texts).
CASES = {
    "VACUUM %": (["vacuum t", "Vacuum a\nb"], [" vacuum t", "/* x */ vacuum t"]),
    "checkpoint": (["CHECKPOINT"], ["checkpoint\n", "checkpoints"]),
    "a.b": (["a.b"], ["axb"]),
    "c_d": (["cxd", "c\nd", "c🚚d"], ["cd"]),
    "^e$1": (["^e$1"], ["e1"]),
    r"nap\((\d)*\)": (["nap()", "NAP(12)"], ["nap(x)", "nap(٣)"]),
    r"f\s\W": (["f\x0bx"], ["f  "]),
    r"100\%": (["100%"], ["1000"]),
    "(grant|revoke) x|other": (["revoke x", "other"], ["grant other"]),
    "g[0-9]{2,3}": (["g12"], ["g1", "g1234"]),
    "h[^%_]": (["hx"], ["h%"]),
    "i[]a&&b[]": (["i]", "i&", "i["], ["ic"]),
    r"j[[:digit:]\s-]+": (["j1 -"], ["j:"]),
    "kl?m*": (["k", "klmm"], ["kll"]),
    "n{x}": (["n{x}"], ["n"]),
    "ÄÖ": (["äö"], ["ao"]),
    r"in \((\d+, )*\)": (
        ["in (1, 22, )", "in (" + "1, " * 100_000 + ")"],
        ["in (1, x)"],
    ),
    "z_{2000,}": (["z" * 3000], ["z" * 2000]),
    "(y{40}){40}": (["y" * 1600], ["y" * 1601]),
    "w{1001}|v{1,9999999999}": (["w" * 1001, "vv"], ["w" * 1000]),
    "": ([""], [" "]),
}
MALFORMED_PATTERNS = r"(a a) a)(b [a [] a\ *a a** a*+ (?i)a [z-a] a{3,1} \q".split()


@pytest.mark.parametrize("inline_limit", [500, 0], ids=["inline", "joined"])
def test_patterns_match_full_text_case_insensitively(spark, inline_limit):
    all_patterns = [*CASES, *MALFORMED_PATTERNS, None, "checkpoint"]
    exclusions = make_exclusion_list(spark, *all_patterns, inline_limit=inline_limit)
    expected_matches = {
        text: [pattern] for pattern, (matched, _) in CASES.items() for text in matched
    }
    non_matches = [text for _, unmatched in CASES.values() for text in unmatched]
    texts_df = make_df(
        spark,
        "sql string",
        [(text,) for text in [*expected_matches, *non_matches, *non_matches, None]],
    )
    assert (
        dict(collect_sorted_tuples(exclusions.matching(texts_df, "sql")))
        == expected_matches
    )
    assert collect_sorted_tuples(exclusions.remove(texts_df, "sql")) == [
        (text,) for text in [*sorted(non_matches * 2), None]
    ]


def test_inline_and_join_strategies_agree_on_random_patterns(spark):
    fragments = [*"ab%_|*+?().^$-", "[ab]", "[^a]", "{2}", r"\d", r"\.", "ab", "a"]
    random_patterns = brute_force.random_texts(fragments, 400, longest=6)
    texts = set(brute_force.random_texts("aab1.\n", 400, longest=5))
    texts_df = make_df(spark, "sql string", [(text,) for text in texts])
    inline_matches = collect_sorted_tuples(
        make_exclusion_list(spark, *random_patterns).matching(texts_df, "sql")
    )
    assert inline_matches == collect_sorted_tuples(
        make_exclusion_list(spark, *random_patterns, inline_limit=0).matching(
            texts_df, "sql"
        )
    )
    assert len({pattern for _, matches in inline_matches for pattern in matches}) > 50


def test_empty_list_excludes_nothing(spark):
    texts_df = make_df(spark, "sql string", [("",), ("a",)])
    assert make_exclusion_list(spark).remove(texts_df, "sql").count() == 2
    assert make_exclusion_list(spark).matching(texts_df, "sql").count() == 0


@pytest.mark.parametrize("pattern", MALFORMED_PATTERNS)
def test_translate_returns_none_for_malformed_patterns(pattern):
    assert patterns.translate(pattern) is None


@given(st.text("ab%_|*?()", max_size=8), st.text("ab", max_size=6))
def test_every_match_starts_with_the_literal_prefix(pattern, text):
    translation = patterns.translate(pattern)
    if translation and re.fullmatch(translation.regex, text):
        assert text.startswith(translation.lead)


def test_escaped_text_matches_only_itself(spark):
    texts = sorted(
        set(brute_force.random_texts("a\\%_|*+?{}()[].^$2,", 200, longest=6))
    )
    escaped_patterns = evaluate_column_function(spark, patterns.escape_pattern, texts)
    texts_df = make_df(spark, "sql string", [(text,) for text in texts])
    matched_df = make_exclusion_list(spark, *escaped_patterns).matching(texts_df, "sql")
    assert collect_sorted_tuples(matched_df) == [
        (text, [pattern]) for text, pattern in zip(texts, escaped_patterns)
    ]


def test_reload_round_trips_patterns_and_leaves_table_unchanged_on_failure(
    spark, tmp_path
):
    pattern_rows = [("",), (" a ",), ("#b",), ('c,"d"\r\n\n\\',)]
    write_pattern_file(
        make_df(spark, "exclusion_patterns", [*pattern_rows, (None,)]),
        f"{tmp_path}/good",
    )
    (tmp_path / "bad.csv").write_text("one\ntwo,fields\n")
    table = ExclusionPatternTable(spark, f"{tmp_path}/table")
    table.reload(f"{tmp_path}/good")
    for file_name, expected_error in (
        ("bad.csv", "FAILED_READ_FILE"),
        ("absent.csv", "PATH_NOT_FOUND"),
    ):
        with pytest.raises(Exception, match=expected_error):
            table.reload(f"{tmp_path}/{file_name}")
    assert collect_sorted_tuples(table.read()) == pattern_rows
