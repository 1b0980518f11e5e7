"""Parse error messages and query plans returned by the target database."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
)

from rehearsal.functions.expressions import all_matches

# The output of a statement that has no result set.
NO_RESULT_SET = "No error"

_NAME = r'"([^"\n]++)"'
_MISSING_RELATION = rf"\AERROR:  relation {_NAME} does not exist(?:\n|\z)"
_MISSING_COLUMN = (
    rf"\AERROR:  column {_NAME}(?: of relation {_NAME})? does not exist(?:\n|\z)"
)
_MISSING_FUNCTION = r"\AERROR:  function ([^(\n]++)\([^\n]*\) is not defined(?:\n|\z)"

_DECIMAL = r"[0-9]++(?:\.[0-9]++)?+"
_INDENT = r"(?: (?! \(cost=))*+"
# MULTILINE and UNIX_LINES flags: match per line, with LF as the only line terminator.
_PLAN_STEP_LINE = (
    rf"(?md)^{_INDENT}(?:->{_INDENT})?+(.*)"
    rf"  \(cost={_DECIMAL}\.\.({_DECIMAL}) rows=[0-9]++ width=[0-9]++\)$"
)
PLANNERS = ("advanced", "classic")


def error_signature(message: Column) -> Column:
    """Normalize a message so errors that differ only by object name share a signature.

    Takes the first line, removes the first quoted identifier and truncates at the next quote.
    Returns null if the first line is empty.
    """
    first_line = substring_index(message, "\n", 1)
    signature = regexp_replace(
        first_line, r'(?s)\A([^"]*+)"[^"]*+"?+([^"]*+).*', "$1$2"
    )
    return when(first_line != "", signature)


def _extract_group(text: Column, regex: str, group: int) -> Column:
    return nullif(regexp_extract(text, regex, group), lit(""))


def missing_relation(output: Column) -> Column:
    """Extract T from ``relation "T" does not exist``."""
    return _extract_group(output, _MISSING_RELATION, 1)


def missing_column(output: Column) -> Column:
    """Extract C from ``column "C" does not exist``, with or without a relation name."""
    return _extract_group(output, _MISSING_COLUMN, 1)


def relation_of_missing_column(output: Column) -> Column:
    """Extract T from ``column "C" of relation "T" does not exist``."""
    return _extract_group(output, _MISSING_COLUMN, 2)


def missing_function(output: Column) -> Column:
    """Extract F from ``function F(...) is not defined``."""
    return _extract_group(output, _MISSING_FUNCTION, 1)


def planner(output: Column) -> Column:
    """Return the planner named on a plan's last line, or null if the output is not a plan."""
    planner_by_footer = map_from_arrays(
        lit([f"Planner: {name}" for name in PLANNERS]), lit(list(PLANNERS))
    )
    return try_element_at(planner_by_footer, substring_index(output, "\n", -1))


def plan_steps(output: Column) -> Column:
    """Extract the plan's steps, such as ``Seq Scan on orders``, from top to bottom."""
    return all_matches(output, _PLAN_STEP_LINE, 1)


def plan_costs(output: Column) -> Column:
    """Extract the estimated total cost of each step in ``plan_steps``."""
    return all_matches(output, _PLAN_STEP_LINE, 2).cast("array<double>")


def plan_total_cost(output: Column) -> Column:
    """Return the root step's cost, which covers the whole plan, or null if there are no steps."""
    return _extract_group(output, _PLAN_STEP_LINE, 2).cast("double")
