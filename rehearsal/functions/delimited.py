"""The CSV dialect used by logs, pattern lists and result spool files.

Quoted fields may contain separators and line breaks. Quotes are escaped by doubling, and
backslashes are literal. An unquoted empty field is null; a quoted one is an empty string.
Whitespace is not trimmed.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_csv,
    lit,
    octet_length,
    when,
)

from rehearsal.functions.expressions import all_matches, replace_all

# Options that configure Spark's CSV source for this dialect.
CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    # By default, NUL characters are treated as escapes and dropped.
    "charToEscapeQuoteEscaping": '"',
    # By default, quoted empty fields also become null. Use a sentinel that no server can log.
    "nullValue": "\x00null\x00",
}
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PARSER_MAX_FIELDS = 20_000


def quote_field(text: Column) -> Column:
    """Quote and escape a string as a CSV field, preserving nulls."""
    return concat(lit('"'), replace_all(text, '"', '""'), lit('"'))


def join_fields(fields: Iterable[Column], separator: str) -> Column:
    """Join fields into one record, without a trailing newline."""
    return array_join(array(*fields), separator, "")


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. An unclosed quote consumes the rest."""
    return all_matches(text, r'(?:[^"\n]++|"[^"]*+"?+)++')


def _field_regex(separator: str) -> str:
    return f'(?>(?:"[^"]*+")++|[^"{separator}]*+)'


def parse_fields(record: Column, names: Collection[str], separator: str) -> Column:
    """Parse a record into a struct of strings. ``miscounted`` is null if the field count matches."""
    field = _field_regex(separator)
    has_all_fields = record.rlike(
        rf"\A{field}(?:[{separator}]{field}){{{len(names) - 1}}}\z"
    )
    # Spark's CSV parser fails the job if a record has too many fields.
    may_exceed_limit = (octet_length(record) > _PARSER_MAX_FIELDS) & ~has_all_fields
    safe_record = when(may_exceed_limit, separator * len(names)).otherwise(record)
    # Prepend a dummy field; otherwise the parser accepts empty records and strips a leading BOM.
    padded = concat(lit(separator), safe_record)
    schema = ", ".join(f"{name} string" for name in ("padding", *names, "miscounted"))
    options = {
        **CSV_OPTIONS,
        "sep": separator,
        "columnNameOfCorruptRecord": "miscounted",
    }
    return from_csv(padded, schema, options)


def has_balanced_quotes(record: Column) -> Column:
    """Check whether the record contains an even number of quotes."""
    quote_count = octet_length(record) - octet_length(replace_all(record, '"', ""))
    return quote_count.bitwiseAND(1) == 0


def has_valid_field_quoting(record: Column, separator: str) -> Column:
    """Check whether every field is either fully quoted or contains no quotes."""
    field = _field_regex(separator)
    return record.rlike(rf"\A{field}(?:[{separator}]{field})*+\z")
