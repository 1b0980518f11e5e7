"""Filters that select the log records containing replayable statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lower

from rehearsal.functions.sql_tokens import TOKEN_SEPARATOR

# Matches "execute %: insert%values%(%)%". Atomic groups avoid backtracking on long messages.
_PREPARED_INSERT = r"(?is)\Aexecute (?>.*?: insert)(?>.*?values)(?>.*?\()(?>.*?\))"
_TRANSACTION_CONTROL = rf"(?i)\A{TOKEN_SEPARATOR}(?:begin|start\s++transaction|commit|end|rollback|abort|savepoint|release)(?!\w)"


def has_text() -> Column:
    """Return whether the record has both a message and a statement."""
    return isnotnull("event_message") & isnotnull("debug_query_string")


def is_duration() -> Column:
    """Return whether the record only reports a statement's duration."""
    return col("event_message").startswith("duration:")


def is_prepared_insert() -> Column:
    """Return whether the record executes a prepared ``INSERT ... VALUES``, as bulk loaders do."""
    message = col("event_message")
    return (message.startswith("e") | message.startswith("E")) & message.rlike(
        _PREPARED_INSERT
    )


def mentions_transaction(sql: Column) -> Column:
    """Match ``begin`` or ``commit`` anywhere, even in ``begin_date`` (the simple rule)."""
    return lower(sql).contains("begin") | lower(sql).contains("commit")


def is_transaction_control(sql: Column) -> Column:
    """Match statements that start with a transaction control keyword (the strict rule)."""
    return sql.rlike(_TRANSACTION_CONTROL)


def of_database(log: DataFrame, database: str | None) -> DataFrame:
    """Filter by exact database name, or keep all non-null names if ``database`` is None."""
    database_name = col("database_name")
    return log.filter(
        database_name.isNotNull() if database is None else database_name == database
    )


def without_durations(log: DataFrame) -> DataFrame:
    """Drop duration reports and records with a null message."""
    return log.filter(~is_duration())


def without_prepared_inserts(log: DataFrame) -> DataFrame:
    """Drop executions of prepared inserts and records with a null message."""
    return log.filter(~is_prepared_insert())


def without_transaction_control(log: DataFrame, strict: bool = False) -> DataFrame:
    """Drop transaction control statements (simple or strict rule) and records with null SQL."""
    predicate = is_transaction_control if strict else mentions_transaction
    return log.filter(~predicate(col("debug_query_string")))


def filter_replayable(
    log: DataFrame, database: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the replayable records by applying all of the filters above, cheapest first."""
    return (
        log.transform(of_database, database)
        .transform(without_durations)
        .transform(without_prepared_inserts)
        .transform(without_transaction_control, strict)
    )
