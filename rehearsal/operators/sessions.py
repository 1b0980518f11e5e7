"""Analyze session activity: pauses, concurrency, temporary tables and transactions.

A single pooled session can account for much of the log. To avoid skew, windows are partitioned by
bounded ranges of time or command numbers and never span all of a session's commands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from rehearsal.functions.expressions import let, integer_divide
from rehearsal.functions.log_fields import parse_event_time
from rehearsal.functions.sql_tokens import leading_word, tokens
from rehearsal.functions.times import MINUTE_US, hour_start, to_micros, micros_between
from rehearsal.operators.ordering import with_running_aggregates
from rehearsal.operators.relational import null_safe_join
from rehearsal.schemas import COMMAND_KEYS, SESSION
from rehearsal.sources.folders import materialize

_COMMANDS_PER_BLOCK = 16_384
_TEMP_TABLE_KEYS = (*SESSION, "table_name")


def _command_block() -> Column:
    return integer_divide(col("command_no"), _COMMANDS_PER_BLOCK)


def _merge_session_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive session segments by ``keys``, accounting for the pauses between them."""
    segment_window = Window.partitionBy(*keys).orderBy("first_at")
    pause_us = micros_between(lag("last_at").over(segment_window), col("first_at"))
    return (
        segments.withColumn("longest_pause_us", greatest("longest_pause_us", pause_us))
        .groupBy(*keys)
        .agg(
            F.min("user_name").alias("user_name"),
            F.min("database_name").alias("database_name"),
            F.sum("commands").alias("commands"),
            F.sum("failed").alias("failed"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("busy_us").alias("busy_us"),
            F.max("longest_pause_us").alias("longest_pause_us"),
        )
    )


def summarize_sessions(commands: DataFrame) -> DataFrame:
    """Return each session's user, command and failure counts, span, busy time and longest pause."""
    started_at = col("started_at")
    # Commands without a timestamp do not affect pauses, so salt them across synthetic minutes.
    minute_bucket = coalesce(
        integer_divide(to_micros(started_at), MINUTE_US),
        -1 - pmod(F.hash("gp_command_count"), lit(4096)),
    )
    segments = commands.select(
        *SESSION,
        minute_bucket.alias("minute"),
        "user_name",
        "database_name",
        lit(1).alias("commands"),
        col("failed").cast("int"),
        started_at.alias("first_at"),
        started_at.alias("last_at"),
        coalesce("duration_us", lit(0)).alias("busy_us"),
        lit(None).cast("bigint").alias("longest_pause_us"),
    )
    return _merge_session_segments(
        _merge_session_segments(segments, [*SESSION, "minute"]), [*SESSION]
    )


def compute_concurrency(log: DataFrame) -> DataFrame:
    """Compute the number of sessions ``opened`` and the peak concurrency per database and hour."""
    sessions = (
        log.dropna(subset=["database_name", "gp_session_id"])
        .withColumn("at", parse_event_time())
        .groupBy("database_name", *SESSION)
        .agg(F.min("at").alias("opens"), F.max("at").alias("closes"))
        .filter(isnotnull("opens"))
    )
    events = sessions.select(
        "database_name", posexplode(array("opens", "closes")).alias("is_close", "at")
    )
    event_counts = events.groupBy("database_name", "at").agg(
        F.sum(1 - col("is_close")).alias("opened"), F.sum("is_close").alias("closed")
    )
    running_counts = with_running_aggregates(
        event_counts,
        by=["database_name"],
        order=["at"],
        block=integer_divide(to_micros(col("at")), MINUTE_US),
        sums={"open_after": col("opened") - col("closed")},
    )
    # The end time is inclusive: a session still counts as open at its closing timestamp.
    concurrent_sessions = col("open_after") + col("closed")
    return (
        running_counts.filter(col("opened") > 0)
        .groupBy("database_name", hour_start(col("at")).alias("hour"))
        .agg(
            F.sum("opened").alias("opened"),
            F.max(concurrent_sessions).alias("peak_open"),
            F.min(struct(-concurrent_sessions, "at"))["at"].alias("peak_at"),
        )
    )


def _find_temp_table_references(commands: DataFrame, creations: DataFrame) -> DataFrame:
    """Find each command's references to its session's temporary tables, with a ``drops`` flag.

    Only statements from sessions that create a temporary table are tokenized.
    """
    sql = col("sql")
    distinct_tokens = array_distinct(tokens(sql))
    temp_table_sessions = creations.select(*SESSION).distinct()
    candidate_references = (
        null_safe_join(commands, temp_table_sessions, SESSION, "left_semi")
        .withColumn("drops", leading_word(sql, "drop").eqNullSafe("table"))
        .select(
            *SESSION,
            "command_no",
            "drops",
            explode(distinct_tokens).alias("table_name"),
        )
    )
    temp_tables = creations.select(*_TEMP_TABLE_KEYS).distinct()
    return null_safe_join(
        candidate_references, temp_tables, _TEMP_TABLE_KEYS, "left_semi"
    )


def summarize_temp_table_usage(commands: DataFrame) -> DataFrame:
    """For each temporary table creation, summarize later references in the same session.

    Each reference is attributed to the most recent preceding creation of that table name.
    """
    command_no = col("command_no")
    created_table = leading_word(col("sql"), "create", "temp|temporary", "table").alias(
        "table_name"
    )
    numbered = commands.filter(command_no.isNotNull()).select(
        *COMMAND_KEYS, command_no, "sql", created_table
    )
    numbered = materialize(numbered)
    creations = numbered.filter(isnotnull("table_name")).drop("sql")
    events = _find_temp_table_references(numbered, creations).unionByName(
        creations.select(*_TEMP_TABLE_KEYS, command_no), allowMissingColumns=True
    )
    # Creation events have a null ``drops`` and sort before references with the same command number.
    is_creation = isnull("drops")
    attributed_events = with_running_aggregates(
        events,
        by=_TEMP_TABLE_KEYS,
        order=["command_no", is_creation.desc()],
        block=_command_block(),
        maxima={"created_no": when(is_creation, command_no)},
    )
    usage = (
        attributed_events.filter(col("created_no") < command_no)
        .groupBy(*_TEMP_TABLE_KEYS, "created_no")
        .agg(
            count("*").alias("uses"),
            F.max(command_no).alias("last_use"),
            F.max("drops").alias("dropped"),
        )
        .withColumnRenamed("created_no", "command_no")
    )
    return (
        null_safe_join(creations, usage, [*_TEMP_TABLE_KEYS, "command_no"], "left")
        .fillna({"uses": 0, "dropped": False})
        .drop("command_no")
    )


def _transaction_role(sql: Column) -> Column:
    def classify(keyword: Column) -> Column:
        return (
            when(keyword == "begin", "opens")
            .when(
                (keyword == "start") & (leading_word(sql, "start") == "transaction"),
                "opens",
            )
            .when(keyword.isin("commit", "end"), "commits")
            .when(keyword == "abort", "rolls_back")
            .when(
                (keyword == "rollback") & ~array_contains(tokens(sql), "to"),
                "rolls_back",
            )
            .otherwise("works")
        )

    return let(leading_word(sql), classify)


def find_transaction_blocks(commands: DataFrame) -> DataFrame:
    """Return each transaction's opening and closing command, ``commands`` count and ``outcome``.

    Commits and rollbacks split a session into segments, and the first BEGIN or START TRANSACTION
    in a segment starts its transaction. Command and failure counts are the differences between
    the running totals at the start and end of the transaction.
    """
    role = col("role")
    ends_transaction = role.isin("commits", "rolls_back")
    classified_commands = commands.filter(isnotnull("command_no")).select(
        *COMMAND_KEYS,
        "command_no",
        "failed",
        _transaction_role(col("sql")).alias("role"),
    )
    running_counts = with_running_aggregates(
        classified_commands,
        by=SESSION,
        order=["command_no", "gp_command_count"],
        block=_command_block(),
        sums={
            "closers": ends_transaction.cast("int"),
            "others": (~ends_transaction).cast("int"),
            "failures": (~ends_transaction & col("failed")).cast("int"),
        },
    )
    transaction_start = when(
        role == "opens", struct("others", "failures", "gp_command_count")
    )
    segments = running_counts.groupBy(
        *SESSION, col("closers") - ends_transaction.cast("int")
    ).agg(
        F.min(transaction_start).alias("opener"),
        F.max(when(ends_transaction, col("command_no"))).alias("closer_no"),
        F.max(role == "rolls_back").alias("rolls_back"),
        F.max("others").alias("others"),
        F.max("failures").alias("failures"),
    )
    outcome = (
        when(isnull("closer_no"), "open")
        .when(
            col("rolls_back") | (col("failures") > col("opener.failures")),
            "rolled_back",
        )
        .otherwise("committed")
    )
    return segments.filter(isnotnull("opener")).select(
        *SESSION,
        "opener.gp_command_count",
        "closer_no",
        (col("others") - col("opener.others")).alias("commands"),
        outcome.alias("outcome"),
    )
