"""General helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Without this, an expensive expression inside a higher-order array function is recomputed for
    every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to prevent inlining and predicate pushdown.

    The optimizer would otherwise inline an expensive ``value`` into any filter on it and push
    that filter below aggregations. It does neither for generator output.
    """
    return explode(array(value))


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that compares the named columns in order, with nulls last."""
    fields = []
    for name in names:
        fields += [isnull(name).alias(f"{name}_is_null"), name]
    return struct(*fields)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", dividend.cast("bigint"), lit(divisor))


def quantile_position(count: Column, percent: int) -> Column:
    """Return the 1-based nearest rank of a percentile among ``count`` ascending values."""
    return integer_divide(count * percent + 99, 100)


def all_matches(text: Column, regex: str, group: int = 0) -> Column:
    """Extract ``group`` from every non-overlapping match of ``regex``, left to right."""
    return regexp_extract_all(text, lit(regex), group)


def replace_all(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring (not a regex)."""
    return replace(text, lit(old), lit(new))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer, or return null if invalid."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
