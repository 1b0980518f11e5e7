"""Extract a workload from log records: the statements to replay, each with a lane and position.

A lane is one connection to the target. Session mode keeps every command in session order, as
temporary tables require. Distinct mode deduplicates each user's statements and ignores order.

``by`` lists the columns that identify a workload, such as the configuration name, so that several
workloads can be extracted in one pass over the log. ``lanes`` may then be a column. ``max_lanes``
is the total number of lanes across all workloads, if known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    length,
    lit,
    md5,
    pmod,
)

from rehearsal.functions.expressions import nulls_last_key, integer_divide
from rehearsal.functions.log_fields import parse_id_number, parameter_detail
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.ordering import with_row_number
from rehearsal.operators.relational import (
    aggregate_by_hash,
    broadcast_if_small,
    null_safe_join,
    with_group_aggregates,
)
from rehearsal.schemas import COMMAND_KEYS
from rehearsal.sources.folders import materialize

STATEMENT_KEY = ("user_name", "database_name", "sql")
# Identifies a session after its ID has been parsed as a number.
WORKLOAD_SESSION = ("session_start_time", "session_no", "process_id")

_FIRST_RECORD_COLUMNS = (
    "event_time",
    "debug_query_string",
    "user_name",
    "database_name",
)


def _max_parameter_detail() -> Column:
    return F.max(parameter_detail())


def parse_ids(records: DataFrame) -> DataFrame:
    """Add ``session_no``, ``command_no`` and the logged text's ``query_length``."""
    return records.withColumns(
        {
            "session_no": parse_id_number("gp_session_id"),
            "command_no": parse_id_number("gp_command_count"),
            "query_length": length("debug_query_string"),
        }
    )


def propagate_parameters(records: DataFrame) -> DataFrame:
    """Copy a command's parameters to all its records, since the server logs them on only some."""
    return with_group_aggregates(
        records, COMMAND_KEYS, {"event_detail": _max_parameter_detail()}
    )


def get_earliest_records(
    records: DataFrame,
    strict: bool = False,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each command's earliest records, with its parameters and their ``carry`` columns.

    Ties are kept unless ``strict`` is set, which returns exactly one record. Records without IDs
    are all grouped into one command, so both modes are built to handle that skew.
    """
    group_keys = [*by, *COMMAND_KEYS]
    value_columns = [
        name for name in (*_FIRST_RECORD_COLUMNS, *carry) if name not in by
    ]
    if strict:
        first_record = F.min(nulls_last_key(*value_columns)).alias("first")
        parameters = _max_parameter_detail().alias("event_detail")
        commands = aggregate_by_hash(records, group_keys, first_record, parameters)
        return commands.select(
            *group_keys, *[f"first.{name}" for name in value_columns], "event_detail"
        )
    aggregates = {
        "event_detail": _max_parameter_detail(),
        "earliest": F.min("event_time"),
    }
    projected = records.select(*group_keys, *value_columns, "event_detail")
    enriched = with_group_aggregates(projected, group_keys, aggregates)
    return enriched.filter(equal_null("event_time", "earliest")).drop("earliest")


def session_statements(
    records: DataFrame,
    exclusions: ExclusionList,
    strict: bool = False,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the statements of a session workload, before lane assignment and ordering."""
    commands = exclusions.remove(
        get_earliest_records(records, strict, by, carry), "debug_query_string"
    )
    return (
        parse_ids(commands)
        .withColumnRenamed("debug_query_string", "sql")
        .drop("gp_session_id", "gp_command_count", "event_time")
    )


def distinct_statements(
    records: DataFrame, exclusions: ExclusionList | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one parameter binding per user, database and text, before lane assignment."""
    keys = [*by, *(name for name in STATEMENT_KEY if name not in by)]
    texts = records.withColumnRenamed("debug_query_string", "sql")
    statements = aggregate_by_hash(
        texts, keys, _max_parameter_detail().alias("event_detail")
    )
    if exclusions:
        statements = exclusions.remove_groups(statements, "sql")
    return statements.withColumns(
        {
            "session_no": lit(None).cast("int"),
            "command_no": lit(0),
            "query_length": length("sql"),
        }
    )


def assign_lanes_by_session(statements: DataFrame, lanes: int | Column) -> DataFrame:
    """Add ``lane`` so that no session is split. Sessions without a number go to lane 0."""
    return statements.withColumn(
        "lane", coalesce(pmod("session_no", lit(lanes)), lit(0))
    )


def assign_lanes_by_hash(statements: DataFrame, lanes: int) -> DataFrame:
    """Add ``lane`` to distinct statements without a shuffle. Lanes are only roughly balanced."""
    return statements.withColumn("lane", pmod(F.hash(*STATEMENT_KEY), lit(lanes)))


def assign_lanes_round_robin(
    statements: DataFrame,
    lanes: int | Column,
    by: Sequence[str] = (),
    max_lanes: int | None = None,
) -> DataFrame:
    """Assign distinct statements round-robin, adding ``lane``, ``position`` and ``lane_size``.

    Lane sizes differ by at most one. Statements are ordered by a hash of their text, so the
    assignment is deterministic and spreads similar statements across lanes.
    """
    numbered = with_row_number(
        statements, [md5("sql"), "user_name", "database_name"], by, max_lanes
    )
    lanes = lit(lanes)
    row_number = col("position")
    position = integer_divide(row_number - 1, lanes) + 1
    return numbered.withColumns(
        {
            "lane": pmod(row_number, lanes).cast("int"),
            "position": position,
            "lane_size": position
            + integer_divide(col("group_size") - row_number, lanes),
        }
    ).drop("group_size")


def order_lanes(
    statements: DataFrame,
    strict: bool = False,
    by: Sequence[str] = (),
    max_lanes: int | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its lane, and the ``lane_size``.

    Simple ordering compares session numbers as strings and interleaves sessions that reuse a
    number. Strict ordering sorts by session start time and keeps each session's rows together.
    """
    if strict:
        sort_keys = [*WORKLOAD_SESSION, "command_no"]
    else:
        session_as_string = col("session_no").cast("string").asc_nulls_last()
        sort_keys = [
            session_as_string,
            "command_no",
            "session_start_time",
            "process_id",
        ]
    sort_keys += ["sql", "user_name", "event_detail"]
    # Row numbering samples its input, so materialize to avoid rerunning the window and patterns.
    numbered = with_row_number(
        materialize(statements), sort_keys, [*by, "lane"], max_lanes
    )
    return numbered.withColumnRenamed("group_size", "lane_size")


def with_lane_size(workload: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``lane_size`` to rows that already have a lane and do not need a position."""
    lane_keys = [*by, "lane"]
    sizes = materialize(workload.groupBy(*lane_keys).agg(count("*").alias("lane_size")))
    return null_safe_join(workload, broadcast_if_small(sizes, sizes.count()), lane_keys)


def build_session_workload(
    records: DataFrame, exclusions: ExclusionList, lanes: int, strict: bool = False
) -> DataFrame:
    """Assign a lane and position to every command in one database's replayable ``records``."""
    statements = assign_lanes_by_session(
        session_statements(records, exclusions, strict), lanes
    )
    return order_lanes(statements, strict, max_lanes=lanes).select(
        "lane",
        "position",
        *STATEMENT_KEY,
        "event_detail",
        "session_start_time",
        "process_id",
        "session_no",
        "command_no",
        "query_length",
        "lane_size",
    )


def build_distinct_workload(
    records: DataFrame, exclusions: ExclusionList, lanes: int
) -> DataFrame:
    """Balance the distinct statements in one database's replayable ``records`` across lanes."""
    return assign_lanes_round_robin(distinct_statements(records, exclusions), lanes)
