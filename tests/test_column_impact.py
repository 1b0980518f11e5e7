"""Tests for detecting missing target columns from SQL text alone, cross-checked against SQLite."""

import sqlite3
from collections import defaultdict
from contextlib import closing

from rehearsal.operators.columns import column_impact
from rehearsal.operators.commands import command_history
from rehearsal.plans import dependencies
from tests import brute_force
from tests.support import make_df, make_session_log, stored, collect_sorted_tuples

CATALOG = {"orders": ["id", "Total", "day"], "people": ["id", "name"]}
# Maps each statement to its expected missing columns, as (candidate tables, column name) pairs.
CASES = {
    "SELECT id, TOTAL, count(*) AS n FROM Orders GROUP BY id, total ORDER BY n DESC": [],
    "SELECT gone FROM orders": [("orders", "gone")],
    "SELECT o.name, p.name FROM orders o JOIN people AS p ON p.id = o.id": [
        ("orders", "name")
    ],
    "SELECT name, total, gone FROM orders, people p": [("orders, people", "gone")],
    "SELECT orders.gone, o.* FROM orders, orders o": [("orders", "gone")],
    "INSERT INTO orders (id, name) SELECT id, name FROM people": [("orders", "name")],
    "UPDATE people SET age = $1 WHERE id = $2": [("people", "age")],
    "DELETE FROM people WHERE lower(nick) = 'gone' -- lost": [("people", "nick")],
    "WITH w AS (SELECT sum(tax) s FROM orders) SELECT s, w.s FROM w": [
        ("orders", "tax")
    ],
    "CREATE TEMP TABLE t AS SELECT DISTINCT site FROM orders": [("orders", "site")],
    "(SELECT id FROM people WHERE id IN (SELECT o.buyer FROM orders o))": [
        ("orders", "buyer")
    ],
    "SELECT max(tax) AS tax FROM orders": [("orders", "tax")],
    "SELECT extract(year FROM day), id::text, cast(id AS int), date '2025-01-01' FROM orders": [],
    "SELECT CASE WHEN id IS DISTINCT FROM total THEN 1 END flag FROM orders ORDER BY flag": [],
    "SELECT x FROM (SELECT id AS x FROM orders) sub": [],
    "SELECT unknown FROM orders JOIN scratch s ON s.other = id": [],
    "SELECT a FROM absent": [],
    "SELECT name FROM orders WHERE id IN (SELECT id FROM people)": [("orders", "name")],
    "SELECT name FROM orders UNION SELECT name FROM people": [("orders", "name")],
    "INSERT INTO orders SELECT id, total FROM people": [("people", "total")],
    "INSERT INTO orders (id) (SELECT day FROM people) RETURNING total": [
        ("people", "day")
    ],
    'SELECT "gone" FROM orders': [("orders", "gone")],
    'SELECT o."user", "o"."id" FROM "orders" o': [("orders", "user")],
    "SELECT share FROM orders": [("orders", "share")],
    "SELECT id FROM orders ORDER BY day NULLS LAST FETCH FIRST 5 ROWS ONLY FOR SHARE": [],
    "SELECT sum(id) OVER (PARTITION BY day ROWS UNBOUNDED PRECEDING) FROM orders": [],
    "SELECT id FROM orders WHERE EXISTS (SELECT 1 FROM people WHERE name = total)": [],
    "SELECT total FROM orders UNION SELECT id FROM people ORDER BY total": [],
    "SELECT name FROM orders JOIN (SELECT * FROM people) p ON p.id = total": [],
    "GRANT SELECT ON orders TO readers": [],
    "SELECT id FROM orders WHERE day = 'never closed": [],
}


def test_columns_are_resolved_through_aliases_and_scopes(spark):
    catalog_rows = [
        ("retail", table, name) for table, names in CATALOG.items() for name in names
    ]
    catalog_df = make_df(
        spark, "target_catalog", [*catalog_rows, ("finance", "orders", "gone")]
    )
    missing_by_sql = defaultdict(list)
    impact_df = column_impact(
        command_history(make_session_log(spark, CASES)), catalog_df
    )
    for sql, tables, column, table in collect_sorted_tuples(
        impact_df, "sql", "tables", "column_name", "table_name"
    ):
        assert table == (None if "," in tables else tables)
        missing_by_sql[sql].append((tables, column))
    assert {sql: missing_by_sql[sql] for sql in CASES} == CASES


def _sqlite_missing_columns(data_dir):
    """Yield ``((database, sql), missing_column)`` for logged statements, as reported by SQLite.

    The column is None if SQLite accepts the statement. Statements that fail for any reason
    other than a missing column are skipped.
    """
    catalog = defaultdict(lambda: defaultdict(list))
    for row in stored(data_dir, "target_catalog"):
        catalog[row["database_name"]][row["table_name"]].append(row["column_name"])
    log_rows = [
        row for row in stored(data_dir, "server_log") if row["gp_command_count"]
    ]
    for database, columns_by_table in catalog.items():
        with closing(sqlite3.connect(":memory:")) as connection:
            for table, columns in columns_by_table.items():
                connection.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            statements = {
                row["debug_query_string"]
                for row in log_rows
                if row["database_name"] == database
            }
            for sql in statements - {None}:
                lexemes = brute_force.pieces(sql)
                bound_sql = "".join(
                    "1" if kind == "placeholder" else text for kind, text in lexemes
                )
                try:
                    connection.execute(f"EXPLAIN {bound_sql}")
                    yield (database, sql), None
                except sqlite3.Error as error:
                    if "no such column" in str(error) or "no column named" in str(
                        error
                    ):
                        yield (database, sql), str(error).split()[-1].split(".")[
                            -1
                        ].lower()


def test_reported_missing_columns_match_sqlite(spark, medium_dir):
    reported = defaultdict(set)
    impact_df = dependencies.column_impact(spark, medium_dir)
    for database, sql, column in collect_sorted_tuples(
        impact_df, "database_name", "sql", "column_name"
    ):
        reported[database, sql].add(column)
    expected = dict(_sqlite_missing_columns(medium_dir))
    assert sum(column is not None for column in expected.values()) > 50
    assert [
        key
        for key, column in expected.items()
        if column and column not in reported[key]
    ] == []
    assert [
        key for key, column in expected.items() if not column and reported[key]
    ] == []
