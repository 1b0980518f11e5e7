"""Parse the string settings of run configurations into typed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    sort_array,
    try_element_at,
    when,
)

# Accepted boolean values (case-insensitive).
TRUE_VALUES = ("1", "yes", "true", "on")
FALSE_VALUES = ("0", "no", "false", "off")
# Milliseconds per timeout unit.
TIMEOUT_UNITS = {"": 1, "ms": 1, "s": 1_000, "min": 60_000, "h": 3_600_000}

_NUMBER_AND_UNIT = r"\A([0-9]{1,9})([a-z]*)\z"


def _trim_whitespace(name: str) -> Column:
    return btrim(name, lit(" \t\n\v\f\r"))


def _parse_name(text: Column) -> Column:
    return when(text != "", text)


def _parse_boolean(text: Column) -> Column:
    lowered = lower(text)
    return when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )


def _parse_lane_count(text: Column) -> Column:
    return when(text.rlike(r"\A(?!0*+\z)[0-9]{1,9}\z"), text.try_cast("int"))


def _parse_timeout_ms(text: Column) -> Column:
    units = map_from_arrays(lit(list(TIMEOUT_UNITS)), lit(list(TIMEOUT_UNITS.values())))
    number = regexp_extract(text, _NUMBER_AND_UNIT, 1).try_cast("bigint")
    return number * try_element_at(units, regexp_extract(text, _NUMBER_AND_UNIT, 2))


# Maps each required source column to its typed output column and parser.
_SETTINGS = {
    "replay_database": ("database_name", _parse_name),
    "log_file_name": ("log_file", _parse_name),
    "optimizer": ("optimizer_on", _parse_boolean),
    "standard_conforming_strings": ("standard_strings_on", _parse_boolean),
    "replay_run_explain": ("explain_on", _parse_boolean),
    "replay_num_threads": ("lanes", _parse_lane_count),
    "statement_timeout": ("timeout_ms", _parse_timeout_ms),
}


def validate_configs(
    configs: DataFrame, keep: Sequence[str] = ("config_name",)
) -> DataFrame:
    """Return each configuration's typed settings, listing any invalid columns in ``faults``.

    Any mode other than ``session`` defaults to ``distinct``, so the mode is never invalid.
    """
    mode = when(
        _trim_whitespace("replay_type_execution") == "session", "session"
    ).otherwise("distinct")
    typed_columns = [
        parse(_trim_whitespace(source)).alias(name)
        for source, (name, parse) in _SETTINGS.items()
    ]
    invalid_columns = [
        when(isnull(name), source) for source, (name, _) in _SETTINGS.items()
    ]
    return configs.select(*keep, mode.alias("mode"), *typed_columns).withColumn(
        "faults", sort_array(array_compact(array(*invalid_columns)))
    )
