"""Predict statement durations to estimate replay time and identify likely timeouts.

Durations span many orders of magnitude, and the median minimises absolute log error. The model is
a table of medians at three levels of granularity. Each prediction uses the most specific level
seen in training: the statement's template, then its outline, then the global median.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract,
    when,
)

from rehearsal.operators.relational import null_safe_join
from rehearsal.operators.templates import with_template_lookup
from rehearsal.sources.table_store import TableStore

_TEMPLATE_KEY = ["database_name", "template"]
_MODEL_SCHEMA = "database_name string, template string, outline string, median_us double, level string"
_CLAUSES = (" select ", " where ", " group by ", " order by ")
# The approximate median has a relative rank error of at most 1 / accuracy.
_MEDIAN_ACCURACY = 200


def _outline(template: Column) -> Column:
    """Summarise a template by its first keyword, number of tables read and clauses present."""
    return concat_ws(
        " ",
        regexp_extract(template, "[a-z]+", 0),
        regexp_count(template, lit(" (?:from|join) ")),
        *[template.contains(clause) for clause in _CLAUSES],
    )


def _with_features(commands: DataFrame) -> DataFrame:
    return with_template_lookup(commands).withColumn(
        "outline", _outline(col("template"))
    )


def train(commands: DataFrame, path: str) -> None:
    """Train on commands with a non-null ``duration_us`` and overwrite the model at ``path``."""
    level = (
        when(grouping("template") == 0, "template")
        .when(grouping("outline") == 0, "outline")
        .otherwise("all")
    )
    median = percentile_approx("duration_us", 0.5, _MEDIAN_ACCURACY).cast("double")
    medians = (
        _with_features(commands.filter(isnotnull("duration_us")))
        .groupingSets([_TEMPLATE_KEY, ["outline"], []], *_TEMPLATE_KEY, "outline")
        .agg(median.alias("median_us"), level.alias("level"))
    )
    with TableStore(commands.sparkSession, path).commit() as commit:
        commit.replace("medians", medians, partition_by=["level"])


def predict(commands: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_us`` using the model at ``path``, or 0 if its training set was empty."""
    store = TableStore(commands.sparkSession, path)
    if not store.live_folders("medians"):
        raise FileNotFoundError(f"there is no model in {path}")
    model = store.read("medians", _MODEL_SCHEMA)

    def get_medians(level: str, keys: list[str]) -> DataFrame:
        level_medians = model.filter(col("level") == level)
        return level_medians.select(*keys, col("median_us").alias(f"by_{level}"))

    global_row = get_medians("all", []).first()
    joined = null_safe_join(
        _with_features(commands),
        get_medians("template", _TEMPLATE_KEY),
        _TEMPLATE_KEY,
        "left",
    )
    joined = joined.join(get_medians("outline", ["outline"]), "outline", "left")
    prediction = coalesce(
        "by_template", "by_outline", lit(global_row.by_all if global_row else 0.0)
    )
    return joined.select(*commands.columns, prediction.alias("predicted_us"))
