"""Classify failures consistently across the error message formats of different targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from rehearsal.functions.sql_tokens import leading_word
from rehearsal.operators.ordering import with_row_number
from rehearsal.operators.outcomes import is_failure, is_success
from rehearsal.operators.relational import null_safe_join

# Server, DuckDB and SQLite error patterns per failure class. Group 1 captures the object name.
FAILURE_PATTERNS = {
    "missing_column": (
        r'column "([^"]+)"(?: of relation "[^"]+")? (?:does not exist|not found)',
        r'does not have a column (?:named|with name) "([^"]+)"',
        r"(?:no such column:|no column named|Referenced update column) (\S+)",
    ),
    "missing_table": (
        r'(?:relation|table) "([^"]+)" does not exist',
        r'Table with name "?([^\s"]+)"? does not exist',
        r"no such table: (\S+)",
    ),
    "missing_function": (
        r"function ([\w.]+)\(.*\) (?:does not exist|is not defined)",
        r"(?:Function with name|no such function:) (\S+)",
    ),
    "unknown_setting": (
        r'unrecognized configuration parameter "([^"]+)"',
        r'near "(?i:set)"()',
    ),
    "no_transaction": (r"no transaction is active()",),
    "already_exists": (r'"?([\w.]+)"? already exists',),
    "syntax": (
        r"()(?:syntax error|Parser Error|unterminated|unrecognized token|incomplete in)",
    ),
    "timeout": (r"()(?:statement timeout|(?i:interrupt))",),
    "wrong_type": (
        r"()(?:invalid input syntax|operator does not exist|Conversion Error)",
    ),
}

# Errors that an embedded target raises for statements any server accepts: server-specific settings,
# and ending a transaction when none is open.
_EMBEDDED_ONLY_ERROR = r'\A(?:Catalog Error: unrecognized configuration|near "(?i:set)")|no transaction is active'


def classify_failures(results: DataFrame) -> DataFrame:
    """Return the failed rows with their ``failure_class`` and ``object_name``.

    ``stand_in_only`` flags failures that do not apply to the real target: an embedded target lacks
    a server feature, or cannot see a table created by another lane in the same run.
    """
    line = substring_index("output", "\n", 1)
    classifications = [
        when(line.rlike(pattern), array(lit(name), regexp_extract(line, pattern, 1)))
        for name, patterns in FAILURE_PATTERNS.items()
        for pattern in patterns
    ]
    failures = (
        results.filter(is_failure())
        .withColumn("reading", coalesce(*classifications, lit(["other", ""])))
        .withColumn("failure_class", col("reading")[0])
        .withColumn("object_name", nullif(lower(col("reading")[1]), lit("")))
    )
    statement = col("statement")
    created_table = coalesce(
        leading_word(statement, "create", "table", "if", "not", "exists"),
        leading_word(statement, "create", "table"),
    )
    join_keys = ["run_id", "database_name", "object_name"]
    creator_lanes = (
        results.filter(is_success())
        .withColumn("object_name", created_table)
        .groupBy(*join_keys)
        .agg(F.min("lane").alias("creator"))
    )
    is_cross_lane = (col("failure_class") == "missing_table") & (
        col("creator") != col("lane")
    )
    is_embedded_only = ~line.startswith("ERROR:") & (
        line.rlike(_EMBEDDED_ONLY_ERROR) | is_cross_lane
    )
    return (
        null_safe_join(failures, creator_lanes, join_keys, "left")
        .withColumn("stand_in_only", coalesce(is_embedded_only, lit(False)))
        .drop("reading", "creator")
    )


def summarize_failure_classes(results: DataFrame) -> DataFrame:
    """Return each class's counts of ``failures`` and distinct ``objects``, and its ``top_object``.

    ``position`` ranks real failures before embedded-only ones, then by descending frequency.
    """
    group_keys = ["failure_class", "stand_in_only"]
    name = col("object_name")
    object_counts = classify_failures(results).groupBy(*group_keys, name).count()
    top_object = F.min(when(name.isNotNull(), struct(-col("count"), name)))[
        "object_name"
    ]
    classes = object_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("failures"),
        count(name).alias("objects"),
        top_object.alias("top_object"),
    )
    sort_keys = ["stand_in_only", desc("failures"), "failure_class"]
    return with_row_number(classes, sort_keys).drop("group_size")
