"""Parse log record fields into typed values. Malformed input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_substr,
    substr,
    substring_index,
    when,
)

from rehearsal.functions.expressions import parse_integer, replace_all

ERROR_SEVERITIES = ("ERROR", "FATAL", "PANIC")

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EVENT_TIME = rf"\A(?!0000){_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\.[0-9]{{6}} UTC\z"
_DURATION = r"\Aduration: ([0-9]{1,9}\.[0-9]{3}) ms"


def parse_id_number(col_name: str) -> Column:
    """Parse the numeric part of a prefixed id such as ``con7`` or ``cmd12``."""
    return parse_integer(substr(col_name, lit(4)))


def parse_event_time() -> Column:
    """Parse ``event_time`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS UTC``, or return null if invalid."""
    text = col("event_time")
    without_zone = substring_index(text, " ", 2)
    return when(text.rlike(_EVENT_TIME), without_zone.try_cast("timestamp_ntz"))


def duration_us() -> Column:
    """Parse a ``duration: 1.234 ms`` message into microseconds."""
    message = col("event_message")
    digits = replace_all(regexp_extract(message, _DURATION, 1), ".", "")
    return when(
        message.startswith("duration:") & message.rlike(_DURATION),
        digits.cast("bigint"),
    )


def is_error() -> Column:
    """Check whether the record has an error severity. Never returns null."""
    return coalesce(col("event_severity").isin(*ERROR_SEVERITIES), lit(False))


def parameter_detail() -> Column:
    """Return ``event_detail`` if it lists prepared statement parameters, otherwise null."""
    detail = col("event_detail")
    return when(detail.startswith("parameters: $1 = "), detail)


def log_file_day() -> Column:
    """Extract the first ``yyyy-MM-dd`` substring of ``log_file``, without validating the date."""
    return regexp_substr("log_file", lit(_DATE))
