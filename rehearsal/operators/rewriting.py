"""Rewrite a workload's ``sql`` and ``event_detail`` into the ``statement`` to replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from rehearsal.functions import rewriting as text
from rehearsal.functions.expressions import let, replace_all
from rehearsal.functions.sql_tokens import skeleton


def rewrite(
    workload: DataFrame, explain: bool | Column = True, strict: bool = False
) -> DataFrame:
    """Bind parameters, remove comments and, with ``explain``, prevent queries from executing.

    Adds ``statement``, its ``statement_type`` and whether it was ``wrapped`` in ``EXPLAIN``. The
    simple rules operate on the raw text, strip one comment and wrap three statement types; the
    ``strict`` rules respect quoting and wrap every type of query and DML statement.
    """
    sql, detail = col("sql"), col("event_detail")
    if strict:
        body = text.without_comments(text.bind(sql, detail)["statement"])
        classify = text.statement_type
        explained_types = text.EXPLAINED_TYPES
    else:
        body = text.strip_comment_simple(text.bind_parameters_simple(sql, detail))
        classify = text.simple_statement_type
        explained_types = text.SIMPLE_EXPLAINED_TYPES
    should_wrap = lit(explain) & col("statement_type").isin(*explained_types)
    prefix = when(col("wrapped"), text.EXPLAIN_PREFIX).otherwise("")
    return (
        workload.withColumn("statement", body)
        .withColumn("statement_type", classify(col("statement")))
        .withColumn("wrapped", coalesce(should_wrap, lit(False)))
        .withColumn("statement", concat(prefix, "statement"))
    )


def explode_parameters(workload: DataFrame) -> DataFrame:
    """Return one row per logged parameter, adding its ``number`` and ``value``."""
    exploded = explode(text.parameters(col("event_detail"))).alias("number", "value")
    return workload.select("*", exploded).withColumn(
        "value", text.unquote_literal(col("value"))
    )


def bind_parameters(workload: DataFrame) -> DataFrame:
    """Add the bound ``statement`` and the counts of ``bound`` and ``unbound`` placeholders."""
    return workload.select(
        "*", inline(array(text.bind(col("sql"), col("event_detail"))))
    )


def strip_comments(workload: DataFrame) -> DataFrame:
    """Add the ``statement`` without comments, and the number of ``comments`` removed."""
    sql = col("sql")
    return workload.withColumns(
        {"statement": text.without_comments(sql), "comments": text.comment_count(sql)}
    )


def find_explain_bypasses(workload: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rewritten rows that would still execute in explain mode, with the ``reason``.

    A statement is either ``not_wrapped`` at all, or has a ``trailing_statement`` after a semicolon
    that the ``EXPLAIN`` prefix does not cover.
    """

    def get_bypass_reason(tokens: Column) -> Column:
        is_wrapped = col("wrapped")
        return when(~is_wrapped & tokens.rlike("[^ ;]"), "not_wrapped").when(
            is_wrapped & tokens.rlike(" ; [^;]"), "trailing_statement"
        )

    reasons = array_compact(array(let(skeleton(col("statement")), get_bypass_reason)))
    return rewrite(workload, strict=strict).withColumn("reason", explode(reasons))


def find_backslash_strings(workload: DataFrame) -> DataFrame:
    """Find rows whose meaning depends on whether backslashes in string literals are escapes.

    Adds the number of affected ``strings`` in the bound statement, the number of ``backslashes``
    in them, and ``breaks_quoting``, which is true if a backslash would escape a quote.
    """
    bound_sql = text.bind(col("sql"), col("event_detail"))["statement"]
    affected = F.filter(
        text.string_literals(bound_sql), lambda literal: literal.contains("\\")
    )

    def compute_backslash_stats(literals: Column) -> Column:
        joined = array_join(literals, "")
        unpaired = replace_all(joined, "\\\\", "")
        return struct(
            array_size(literals).alias("strings"),
            (length(joined) - length(replace_all(joined, "\\", ""))).alias(
                "backslashes"
            ),
            unpaired.contains("\\'").alias("breaks_quoting"),
        )

    return (
        workload.filter(col("sql").contains("\\") | col("event_detail").contains("\\"))
        .select("*", inline(array(let(affected, compute_backslash_stats))))
        .filter(col("strings") > 0)
    )
