"""Rewrite logged SQL for replay: parameter binding, comment removal and ``EXPLAIN`` handling.

Each step has two variants. The default is aware of string literals, quoted identifiers and
comments. The ``simple`` variant operates on raw text, so it reproduces the statements stored by
runs that used the simple rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from rehearsal.functions.expressions import all_matches, let, replace_all
from rehearsal.functions.sql_tokens import (
    COMMENT,
    QUOTED_NAME,
    STRING,
    escape_unclosed_comments,
    extract_lowercase,
    restore_openers,
)

EXPLAIN_PREFIX = "EXPLAIN "
# Statement types that are run with EXPLAIN instead of being executed.
SIMPLE_EXPLAINED_TYPES = ("select", "update", "insert")
EXPLAINED_TYPES = (*SIMPLE_EXPLAINED_TYPES, "delete", "with", "values")

_PLAIN = r"""[^'"/$-]++"""
_PARAMETER = rf"\$([0-9]{{1,9}}) = (NULL|{STRING})"
_PLACEHOLDER = r"\$[0-9]++"
_PLACEHOLDER_OR_TEXT = f"(?s){_PLACEHOLDER}|(?:{_PLAIN}|{STRING}|{QUOTED_NAME}|{COMMENT}|(?!{_PLACEHOLDER}).)++"
_NEXT_COMMENT = (
    rf"(?s)\G((?:{_PLAIN}|{STRING}|{QUOTED_NAME}|(?!{COMMENT}).)*+){COMMENT}"
)
_NEXT_STRING = rf"(?s)\G(?:{_PLAIN}|{QUOTED_NAME}|{COMMENT}|(?!{STRING}).)*+({STRING})"


def parameters(detail: Column) -> Column:
    """Map each parameter number to its logged literal: ``NULL`` or a quoted string.

    Keys are sorted in ascending order. For duplicate numbers, the first occurrence is kept.
    """

    def build_entries(literals: Column) -> Column:
        return transform(
            all_matches(detail, _PARAMETER, 1).cast("array<int>"),
            lambda number, i: struct(
                number.alias("number"),
                i.alias("position"),
                get(literals, i).alias("literal"),
            ),
        )

    def to_deduplicated_map(entries: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda entry, i: ~entry["number"].eqNullSafe(get(entries, i - 1)["number"]),
        )
        return map_from_entries(
            transform(deduped, lambda entry: entry.dropFields("position"))
        )

    return let(
        sort_array(let(all_matches(detail, _PARAMETER, 2), build_entries)),
        to_deduplicated_map,
    )


def _lookup_parameter(param_map: Column, number: Column) -> Column:
    """Look up a parameter in the map returned by ``parameters``.

    Spark map lookups are linear scans. Servers number parameters consecutively, so try direct
    access by index first.
    """
    is_at_index = get(map_keys(param_map), number - 1) == number
    value_at_index = get(map_values(param_map), number - 1)
    return when(is_at_index, value_at_index).otherwise(
        try_element_at(param_map, number)
    )


def unquote_literal(literal: Column) -> Column:
    """Unquote and unescape a SQL string literal. Return null for ``NULL``."""
    unquoted = substr(literal, lit(2), length(literal) - 2)
    return when(literal != "NULL", replace_all(unquoted, "''", "'"))


def bind(sql: Column, detail: Column) -> Column:
    """Bind parameters in one pass, returning a struct of ``statement``, ``bound`` and ``unbound``.

    Substituted values are not rescanned. Placeholders with no value are left unchanged.
    """

    def resolve_segments(param_map: Column) -> Column:
        def resolve(segment: Column) -> Column:
            is_placeholder = segment.startswith("$") & segment.rlike(
                rf"\A{_PLACEHOLDER}"
            )
            number = when(is_placeholder, substr(segment, lit(2)).try_cast("int"))
            return struct(
                restore_openers(segment).alias("text"),
                is_placeholder.alias("is_placeholder"),
                _lookup_parameter(param_map, number).alias("value"),
            )

        return transform(
            all_matches(escape_unclosed_comments(sql), _PLACEHOLDER_OR_TEXT), resolve
        )

    def build_result(segments: Column) -> Column:
        texts = transform(
            segments, lambda segment: coalesce(segment["value"], segment["text"])
        )
        bound_count = array_size(array_compact(segments["value"]))
        placeholder_count = array_size(array_remove(segments["is_placeholder"], False))
        return struct(
            array_join(texts, "").alias("statement"),
            bound_count.alias("bound"),
            (placeholder_count - bound_count).alias("unbound"),
        )

    return let(let(parameters(detail), resolve_segments), build_result)


def extract_parameters_simple(detail: Column) -> Column:
    """Extract the quoted value after each ``= `` in order, without handling escaped quotes."""
    return all_matches(coalesce(detail, lit("")), r"= ('[^'\n]*+')", 1)


def bind_parameters_simple(sql: Column, detail: Column) -> Column:
    """Sequentially replace every ``$1``, ``$2``, etc. with the quoted values from ``detail``."""
    replacements = transform(
        extract_parameters_simple(detail),
        lambda value, i: struct(
            concat(lit("$"), (i + 1).cast("string")).alias("mark"), value.alias("value")
        ),
    )
    return aggregate(
        replacements,
        sql,
        lambda acc, param: replace(acc, param["mark"], param["value"]),
    )


def without_comments(sql: Column) -> Column:
    """Replace each SQL comment with a single space."""
    return restore_openers(
        regexp_replace(escape_unclosed_comments(sql), _NEXT_COMMENT, "$1 ")
    )


def comment_count(sql: Column) -> Column:
    """Count the comments that ``without_comments`` removes."""
    return regexp_count(escape_unclosed_comments(sql), lit(_NEXT_COMMENT))


def strip_comment_simple(sql: Column) -> Column:
    """Strip from the character before the first ``/*`` through the first ``*/``, if both occur."""

    def strip_comment(text: Column) -> Column:
        before = left(text, instr(text, "/*") - 2)
        after = substr(text, instr(text, "*/") + 2)
        has_delimiters = text.contains("/*") & text.contains("*/")
        return when(has_delimiters, concat(before, after)).otherwise(text)

    return let(sql, strip_comment)


def statement_type(sql: Column) -> Column:
    """Return the first keyword in lowercase, skipping whitespace and opening parentheses."""
    return extract_lowercase(sql, r"\A[\s(]*+([A-Za-z]++)")


def simple_statement_type(sql: Column) -> Column:
    """Return the first whitespace-delimited token in lowercase."""
    return extract_lowercase(sql, r"\A\s*+(\S++)")


def strip_explain_prefix(statement: Column) -> Column:
    """Remove one leading ``EXPLAIN`` prefix so explained and executed runs can be compared."""
    stripped = substr(statement, lit(len(EXPLAIN_PREFIX) + 1))
    return when(statement.startswith(EXPLAIN_PREFIX), stripped).otherwise(statement)


def string_literals(sql: Column) -> Column:
    """Extract the statement's string literals, including their quotes."""
    return transform(
        all_matches(escape_unclosed_comments(sql), _NEXT_STRING, 1), restore_openers
    )
