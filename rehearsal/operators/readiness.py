"""Find objects missing from the target and the workload each fix unblocks, without replaying."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    sha2,
    unhex,
)

from rehearsal.functions.expressions import optimization_barrier, integer_divide
from rehearsal.functions.outputs import missing_function
from rehearsal.functions.sql_tokens import called_functions, created_table, named_tables
from rehearsal.operators.columns import find_missing_columns
from rehearsal.operators.lineage import target_tables
from rehearsal.operators.ordering import with_row_number, with_running_aggregates
from rehearsal.operators.outcomes import is_failure, is_success
from rehearsal.operators.relational import null_safe_join, spread
from rehearsal.sources.folders import materialize

_FUNCTION_KEYS = ["database_name", "function_name"]
_BLOCKER_KEYS = ["database_name", "kind", "name"]
_POSITIONS_PER_BLOCK = 65_536


def infer_function_status(results: DataFrame) -> DataFrame:
    """Classify each database's functions as ``works`` or ``missing`` from the latest evidence.

    A success is evidence for every function it calls; a failure only for the one its error names.
    """
    succeeded = results.filter(is_success() & col("statement").contains("("))
    latest = succeeded.groupBy("database_name", "statement").agg(
        F.max("sequence").alias("sequence")
    )
    called_name = explode(called_functions(col("statement"))).alias("function_name")
    missing_name = missing_function(col("output")).alias("function_name")

    def select_evidence(df: DataFrame, function_name: Column, status: str) -> DataFrame:
        return df.select(
            "database_name", function_name, "sequence", lit(status).alias("verdict")
        )

    return (
        select_evidence(spread(latest), called_name, "works")
        .union(select_evidence(results.filter(is_failure()), missing_name, "missing"))
        .filter(isnotnull("function_name"))
        .groupBy(*_FUNCTION_KEYS)
        .agg(
            max_by("verdict", "sequence").alias("verdict"),
            F.max("sequence").alias("evidence_sequence"),
        )
    )


def summarize_function_usage(commands: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize function usage in successful commands; ``verdict`` defaults to ``untested``."""
    candidates = commands.filter(~col("failed") & col("sql").contains("("))
    usage = (
        spread(candidates.groupBy("database_name", "user_name", "sql").count())
        .withColumn("function_name", explode(called_functions(col("sql"))))
        .groupBy(*_FUNCTION_KEYS)
        .agg(
            F.sum("count").alias("commands"), count_distinct("user_name").alias("users")
        )
    )
    with_status = null_safe_join(
        usage, infer_function_status(results), _FUNCTION_KEYS, "left"
    )
    return with_status.fillna("untested", "verdict")


def _get_distinct_statements(commands: DataFrame) -> DataFrame:
    """Deduplicate successful SQL per database, adding a ``text_id``, count and referenced objects."""
    sql = col("sql")
    statement_counts = (
        commands.filter(~col("failed") & isnotnull("database_name"))
        .groupBy("database_name", sql)
        .agg(count("*").alias("commands"))
    )
    return (
        spread(statement_counts)
        .withColumn("tables", optimization_barrier(named_tables(sql)))
        .withColumns(
            {
                "text_id": unhex(sha2(sql, 256)),
                "tables": array_union("tables.reads", "tables.writes"),
                "calls": called_functions(sql),
                "creates": created_table(sql),
            }
        )
    )


def _find_blockers(
    statements: DataFrame, catalog: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per statement and required table, column or function the target lacks."""

    def select_dependencies(df: DataFrame, kind: str, name: Column) -> DataFrame:
        object_columns = [lit(kind).alias("kind"), name.alias("name")]
        return df.select("database_name", "text_id", "commands", *object_columns)

    join_keys = ["database_name", "name"]
    created = statements.select("database_name", "creates").dropna().distinct()
    available = target_tables(catalog).union(created).toDF(*join_keys)
    tables = select_dependencies(
        statements, "table", explode(array_except("tables", "calls"))
    )
    tables = tables.filter(~col("name").contains(".")).join(
        available, join_keys, "left_anti"
    )

    undefined = (
        infer_function_status(results)
        .filter("verdict = 'missing'")
        .select(*_FUNCTION_KEYS)
    )
    functions = select_dependencies(statements, "function", explode("calls"))
    functions = functions.join(undefined.toDF(*join_keys), join_keys, "left_semi")

    missing_columns = find_missing_columns(
        statements.drop("tables", "calls", "creates"), catalog
    )
    columns = select_dependencies(
        missing_columns, "column", concat_ws(".", "tables", "column_name")
    ).distinct()
    return tables.unionByName(functions).unionByName(columns)


def build_fix_plan(
    commands: DataFrame, catalog: DataFrame, results: DataFrame
) -> DataFrame:
    """Rank each database's missing tables, columns and functions by ``blocked`` command count.

    Assuming fixes are applied in ``position`` order, ``freed`` counts the commands whose last
    blocker each fix removes, and ``ready_share`` is the fraction of all commands that can then run.
    Only commands that succeeded on the source are counted. System views and tables created by the
    workload itself are never blockers.
    """
    statements = materialize(_get_distinct_statements(commands))
    blockers = materialize(_find_blockers(statements, catalog, results))
    blocked = blockers.groupBy(*_BLOCKER_KEYS).agg(F.sum("commands").alias("blocked"))
    ranked = with_row_number(
        blocked, [desc("blocked"), "kind", "name"], ["database_name"]
    )

    step_keys = ["database_name", "position"]
    unblocked = materialize(
        null_safe_join(blockers, ranked, _BLOCKER_KEYS)
        .groupBy("database_name", "text_id", "commands")
        .agg(F.max("position").alias("position"))
        .groupBy(*step_keys)
        .agg(F.sum("commands").alias("freed"))
    )
    steps = with_running_aggregates(
        ranked.join(unblocked, step_keys, "left").fillna(0, "freed"),
        by=["database_name"],
        order=["position"],
        block=integer_divide(col("position"), _POSITIONS_PER_BLOCK),
        sums={"freed_so_far": col("freed")},
    )
    total = statements.groupBy("database_name").agg(F.sum("commands").alias("total"))
    total_blocked = unblocked.groupBy("database_name").agg(
        F.sum("freed").alias("waiting")
    )
    ready_count = col("total") - col("waiting") + col("freed_so_far")
    return null_safe_join(
        steps, total.join(total_blocked, "database_name"), ["database_name"]
    ).select(
        *_BLOCKER_KEYS,
        col("position").cast("int"),
        "blocked",
        "freed",
        (ready_count / col("total")).alias("ready_share"),
    )
