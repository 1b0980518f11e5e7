"""Tests for SQL tokenization, templates, parameter binding, comments and the EXPLAIN prefix."""

import time

import pytest

from rehearsal.functions import rewriting as text
from rehearsal.functions import sql_tokens
from rehearsal.functions.outputs import error_signature, plan_steps
from rehearsal.operators import filters, rewriting
from tests import brute_force
from tests.support import collect_dicts, evaluate_column_function, make_df

SQL_FRAGMENTS = [
    *"'\"$?,;.-/*( \n\r\x0b\\",
    *[
        "''",
        "/*",
        "*/",
        "--",
        "$1",
        "$10",
        "$01",
        "7",
        "2.5",
        "aB",
        "_x",
        "Ж",
        "🚚",
        "Explain",
    ],
]
SQL_TEXTS = brute_force.random_texts(SQL_FRAGMENTS, 4000)
TEN_PARAMETERS = "parameters: " + ", ".join(
    f"${n} = '{v}'" for n, v in enumerate("abcdefghij", 1)
)
MIXED_PARAMETERS = "parameters: $1 = 'O''Neil', $2 = NULL, $3 = '3'"


def workload(spark, rows):
    return make_df(spark, "sql string, event_detail string", rows)


def test_tokens_and_templates_match_brute_force(spark):
    texts = SQL_TEXTS + brute_force.random_texts(
        [" ", " aB", " ,", " 1", " <", ">", ' "C"'], 500
    )
    token_lists = [brute_force.tokens(sql) for sql in texts]
    assert evaluate_column_function(spark, sql_tokens.tokens, texts) == token_lists
    assert evaluate_column_function(spark, sql_tokens.template, texts) == [
        " ".join(tokens) for tokens in token_lists
    ]


def test_leading_words_match_tokens(spark):
    def get_leading_word(tokens):
        return tokens[0] if tokens and tokens[0][0] in "ae_" else None

    token_lists = [brute_force.tokens(sql) for sql in SQL_TEXTS]
    assert evaluate_column_function(spark, sql_tokens.statement_kind, SQL_TEXTS) == [
        get_leading_word([token for token in tokens if token != "("])
        for tokens in token_lists
    ]
    assert evaluate_column_function(
        spark, lambda sql: sql_tokens.leading_word(sql, "ab|_x"), SQL_TEXTS
    ) == [
        get_leading_word(tokens[1:]) if tokens[:1] in (["ab"], ["_x"]) else None
        for tokens in token_lists
    ]


def test_comments_and_string_literals_match_brute_force(spark):
    segment_lists = [list(brute_force.pieces(sql)) for sql in SQL_TEXTS]
    assert evaluate_column_function(spark, text.without_comments, SQL_TEXTS) == [
        "".join(" " if kind == "comment" else segment for kind, segment in segments)
        for segments in segment_lists
    ]
    assert evaluate_column_function(spark, text.comment_count, SQL_TEXTS) == [
        sum(kind == "comment" for kind, _ in segments) for segments in segment_lists
    ]
    assert evaluate_column_function(spark, text.string_literals, SQL_TEXTS) == [
        [segment for kind, segment in segments if kind == "string"]
        for segments in segment_lists
    ]


def test_parameter_binding_matches_brute_force(spark):
    fragments = ["$1 = ", "$10 = ", "$1 = 'a'", "'", "''", "NULL", ", ", "\n", "$1"]
    details = brute_force.random_texts(fragments, len(SQL_TEXTS), seed=4)
    rows = collect_dicts(
        rewriting.bind_parameters(workload(spark, zip(SQL_TEXTS, details)))
    )
    for row in rows:
        values = brute_force.parameters(row["event_detail"])
        segments = list(brute_force.pieces(row["sql"]))
        placeholders = [
            int(segment[1:]) for kind, segment in segments if kind == "placeholder"
        ]
        assert row["statement"] == "".join(
            values.get(int(segment[1:]), segment) if kind == "placeholder" else segment
            for kind, segment in segments
        )
        assert row["bound"] == sum(
            placeholder in values for placeholder in placeholders
        )
        assert row["unbound"] == len(placeholders) - row["bound"]
    assert sum(row["bound"] for row in rows) > 300


@pytest.mark.parametrize(
    ("sql", "detail", "strict", "simple"),
    [
        (
            "f($2, $1, $3)",
            MIXED_PARAMETERS,
            "f(NULL, 'O''Neil', '3')",
            "f('3', 'O', $3)",
        ),
        ("$1, $10", TEN_PARAMETERS, "'a', 'j'", "'a', 'a'0"),
        ("f($1)", None, "f($1)", "f($1)"),
        (
            "SELECT a/*c*/FROM t",
            None,
            "EXPLAIN SELECT a FROM t",
            "EXPLAIN SELECT FROM t",
        ),
        ("/*a*/SELECT/*b*/1", None, "EXPLAIN  SELECT 1", "SELECT/*b*/1"),
        (
            "SELECT 1 /* open",
            None,
            "EXPLAIN SELECT 1 /* open",
            "EXPLAIN SELECT 1 /* open",
        ),
        ("a */ b /* c", None, "a */ b /* c", "a */ b b /* c"),
        ("DELETE FROM t", None, "EXPLAIN DELETE FROM t", "DELETE FROM t"),
        ("(select 1)", None, "EXPLAIN (select 1)", "(select 1)"),
        ("EXPLAIN select 1", None, "EXPLAIN select 1", "EXPLAIN select 1"),
        (" \n", None, " \n", " \n"),
    ],
)
def test_strict_and_simple_rewrite_rules(spark, sql, detail, strict, simple):
    df = workload(spark, [(sql, detail)])
    assert rewriting.rewrite(df, strict=True).first().statement == strict
    assert rewriting.rewrite(df).first().statement == simple


def test_statement_is_not_wrapped_when_explain_is_disabled(spark):
    row = rewriting.rewrite(
        workload(spark, [("SELECT 1", None)]), explain=False
    ).first()
    assert (row.statement, row.statement_type, row.wrapped) == (
        "SELECT 1",
        "select",
        False,
    )


def test_long_statements_are_not_truncated(spark):
    value = "it''s 🚚 " * 40_000
    numbers = ", ".join(map(str, range(40_000)))
    df = workload(
        spark, [(f"select {numbers}, $1 /*{value}*/x", f"parameters: $1 = '{value}'")]
    )
    rewritten = rewriting.rewrite(df, strict=True)
    assert rewritten.first().statement == f"EXPLAIN select {numbers}, '{value}'  x"
    assert (
        rewritten.select(sql_tokens.template(rewritten.statement)).first()[0]
        == "select ? x"
    )
    assert rewriting.explode_parameters(df).first().value == value.replace("''", "'")


def test_named_tables(spark):
    cases = {
        "INSERT INTO a SELECT * FROM b JOIN s.C ON true JOIN b ON true": (
            ["b", "s.c"],
            ["a"],
        ),
        "delete from a where x in (select x from a)": (["a"], ["a"]),
        "with w as (select 1), v as (select * from b) select * from w join v on true": (
            ["b"],
            [],
        ),
        "select 'from a', \"x from b\" -- from c": ([], []),
        "drop table if exists a": ([], []),
        "revoke all on table a from guests": ([], []),
    }
    actual = evaluate_column_function(spark, sql_tokens.named_tables, cases)
    assert [(tables["reads"], tables["writes"]) for tables in actual] == list(
        cases.values()
    )


def test_strict_and_simple_transaction_filters(spark):
    cases = {
        "SELECT l_commitdate FROM t": (True, False),
        "ROLLBACK": (False, True),
        "/* a */ -- b\n Begin;": (True, True),
        "start\ntransaction": (False, True),
        "-- the end": (False, False),
        "ending": (False, False),
    }
    simple = evaluate_column_function(spark, filters.mentions_transaction, cases)
    strict = evaluate_column_function(spark, filters.is_transaction_control, cases)
    assert list(zip(simple, strict)) == list(cases.values())


def test_error_signatures_match_first_line_split_on_quotes(spark):
    messages = brute_force.random_texts(
        ['"', "a", " ", "\n", "\r", "$1"], 500, longest=9
    )
    first_lines = [message.split("\n")[0] for message in messages]
    expected = [
        "".join(line.split('"')[0:3:2]) if line else None for line in first_lines
    ]
    assert evaluate_column_function(spark, error_signature, messages) == expected


def test_plan_steps_strips_indentation_of_any_depth(spark):
    cost = "  (cost=0.00..1.50 rows=1 width=2)"
    indent = " " * 200_000
    lines = [
        f"Sort{cost}",
        f"{indent}->  Scan on t{cost}",
        f"{indent}Filter: x",
        cost,
        f"Hash{cost}\r",
    ]
    assert evaluate_column_function(spark, plan_steps, ["\n".join(lines)]) == [
        ["Sort", "Scan on t", ""]
    ]


def test_many_unclosed_comments_take_linear_time(spark):
    # Synthetic worst-case input: scanning to the end from every "/*" would take minutes.
    sql = "a /* b */ " + "/* " * 100_000
    start = time.monotonic()
    assert evaluate_column_function(spark, sql_tokens.template, [sql]) == [
        "a" + " / *" * 100_000
    ]
    assert evaluate_column_function(spark, text.without_comments, [sql]) == [
        "a   " + "/* " * 100_000
    ]
    assert time.monotonic() - start < 60


def test_bind_handles_unordered_duplicate_and_missing_parameters(spark):
    detail = "parameters: $4 = 'd', $2 = 'z', $0 = 'o', $2 = 'b'"
    df = workload(spark, [("$0 $1 $2 $3 $4", detail)])
    [row] = collect_dicts(
        df.select(text.bind(df["sql"], df["event_detail"]).alias("filled"))
    )
    assert row["filled"] == {"statement": "'o' $1 'z' $3 'd'", "bound": 3, "unbound": 2}


def test_bind_avoids_linear_search_per_parameter(spark):
    # Synthetic worst-case statement: a linear search for each value would take minutes.
    numbers = range(1, 200_001)
    start = time.monotonic()
    detail = "parameters: " + ", ".join(f"${n} = '{n}'" for n in numbers)
    df = workload(spark, [(",".join(f"${n}" for n in numbers), detail)])
    [row] = collect_dicts(
        df.select(text.bind(df["sql"], df["event_detail"]).alias("filled"))
    )
    assert row["filled"]["statement"].split(",") == [f"'{n}'" for n in numbers]
    assert time.monotonic() - start < 60
