"""Tests for workload function usage and the prioritized fix plan for a target."""

from rehearsal.functions.sql_tokens import called_functions
from rehearsal.operators.commands import command_history
from rehearsal.operators.readiness import build_fix_plan, summarize_function_usage
from tests.support import (
    evaluate_column_function,
    make_df,
    record,
    make_session_log,
    collect_sorted_tuples,
)


def outcome(sequence, statement, success, output="", database="retail"):
    columns = ("sequence", "statement", "success", "output", "database_name")
    return dict(zip(columns, (sequence, statement, success, output, database)))


def undefined_function_error(name):
    return f"ERROR:  function {name}(text) is not defined\nHINT: none"


def test_called_functions_extracts_only_function_calls(spark):
    cases = {
        "SELECT Max (a), max(b), s.f/* c */(g(1))": ["max", "s.f", "g"],
        "INSERT INTO t (a) VALUES (now())": ["now"],
        "WITH w (a) AS (SELECT 1) SELECT cast(a AS numeric(3)) WHERE a IN (1)": [
            "cast"
        ],
        "SELECT 'f(1)', \"g\"(1), alias h(1) -- k(1)": ["h"],
        "first(1)": ["first"],
        "": [],
        None: None,
    }
    assert evaluate_column_function(spark, called_functions, cases) == list(
        cases.values()
    )


def test_function_status_uses_latest_result_from_same_database(spark):
    log = make_session_log(spark, ["SELECT f(1), f(2), g(1)", "SELECT f(3), h(1)"])
    results = [
        outcome(1, "SELECT f(1), g(1)", "True"),
        outcome(2, None, "False", undefined_function_error("f")),
        outcome(3, "SELECT f(1)", "true"),
        outcome(
            4,
            "SELECT g(1)",
            "False",
            "ERROR:  canceled\n" + undefined_function_error("g"),
        ),
        outcome(5, "SELECT h(1)", "True", database="finance"),
    ]
    usage = summarize_function_usage(
        command_history(log), make_df(spark, "replay_results", results)
    )
    assert collect_sorted_tuples(usage.drop("database_name")) == [
        ("f", 2, 1, "missing", 2),
        ("g", 1, 1, "works", 1),
        ("h", 1, 1, "untested", None),
    ]


def test_command_is_unblocked_by_its_last_required_fix(spark):
    statements = [
        "SELECT 1 FROM gone",
        "SELECT 1 FROM gone",
        "SELECT lost(1) FROM gone JOIN gone ON true",
        "SELECT lost(tax), o.tax FROM orders o",
        "SELECT nick FROM orders, people",
        "CREATE TEMP TABLE own (a int)",
        "SELECT 1 FROM own JOIN meta.views ON true JOIN series(3) ON true",
        "SELECT id FROM orders",
    ]
    log = [record(sql, command_no) for command_no, sql in enumerate(statements)] + [
        record("SELECT 1 FROM typo", session=2, event_severity="ERROR"),
        record("SELECT 1 FROM nowhere", session=3, database_name=None),
        record("SELECT lost(1) FROM own", session=4, database_name="finance"),
    ]
    plan = build_fix_plan(
        command_history(make_df(spark, "server_log", log)),
        make_df(
            spark,
            "target_catalog",
            [("retail", "Orders", "id"), ("retail", "people", "id")],
        ),
        make_df(
            spark,
            "replay_results",
            [outcome(1, None, "False", undefined_function_error("lost"))],
        ),
    )
    assert collect_sorted_tuples(
        plan, "database_name", "position", "kind", "name", *plan.columns[-3:]
    ) == [
        ("finance", 1, "table", "own", 1, 1, 1.0),
        ("retail", 1, "table", "gone", 3, 2, 5 / 8),
        ("retail", 2, "function", "lost", 2, 1, 6 / 8),
        ("retail", 3, "column", "orders, people.nick", 1, 1, 7 / 8),
        ("retail", 4, "column", "orders.tax", 1, 1, 1.0),
    ]
