"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which
shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, hour, lit, make_dt_interval, translate

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * SECOND_US).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, so the result is never negative."""
    return micros_between(lit("0001-01-01").cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def run_label(run_timestamp: Column) -> Column:
    """Format a run's start time as a directory name (``20250203-080000``); ``unknown`` if null."""
    return coalesce(translate(run_timestamp.cast("string"), " -:", "-"), lit("unknown"))
