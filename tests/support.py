"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rehearsal.operators.exclusion import ExclusionList
from rehearsal.schemas import TABLE_SCHEMAS
from rehearsal.session import using_settings


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def record(sql, command_number=1, session=1, **overrides):
    """Build the server log record that marks the start of a command."""
    return {
        "event_time": f"2025-03-03 10:{command_number // 60 % 60:02d}:{command_number % 60:02d}.000000 UTC",
        "user_name": "ann",
        "database_name": "retail",
        "session_start_time": "2025-03-03 10:00:00 UTC",
        "gp_session_id": f"con{session}",
        "process_id": f"p{session}",
        "gp_command_count": f"cmd{command_number}",
        "event_severity": "LOG",
        "event_message": f"statement: {sql}",
        "debug_query_string": sql,
        "log_file": "server-2025-03-03.csv",
    } | overrides


def make_session_log(spark, *sessions):
    """Create a server log DataFrame with one session per list of statements."""
    records = [
        record(sql, command_number, session)
        for session, statements in enumerate(sessions, start=1)
        for command_number, sql in enumerate(statements, start=1)
    ]
    return make_df(spark, "server_log", records)


def make_exclusion_list(spark, *patterns, **options):
    return ExclusionList(
        make_df(spark, "exclusion_patterns", [(p,) for p in patterns]), **options
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function to the texts and return the results in input order."""
    df = make_df(spark, "n int, text string", list(enumerate(texts)))
    results = collect_dicts(df.select("n", column_fn(df["text"]).alias("value")))
    return [row["value"] for row in sorted(results, key=lambda row: row["n"])]


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def _to_multiset(table):
    columns = [table[name].to_pylist() for name in sorted(table.column_names)]
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*columns))


def assert_matches_sql(df, data_dir, sql, only_its_columns=False):
    expected = run_sql(data_dir, sql)
    actual = (df.select(expected.column_names) if only_its_columns else df).toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    unexpected = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert not (unexpected or missing), (
        f"{sorted(actual.column_names)}\n"
        f"surplus: {str(sorted(unexpected, key=repr))[:600]}\n"
        f"lacking: {str(sorted(missing, key=repr))[:600]}"
    )
    return expected.num_rows


def disable_coalesce_and_broadcast(spark):
    """Temporarily disable AQE partition coalescing and automatic broadcast joins."""
    return using_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
