"""Predict statement failures so that high-risk statements can be replayed first.

Most failures come from identifiers that are missing from the target database. The model is
therefore a logistic regression on statement tokens, both alone and crossed with the database name.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
)

from rehearsal.functions.expressions import let
from rehearsal.functions.sql_tokens import template
from rehearsal.operators.outcomes import is_failure, is_success
from rehearsal.operators.relational import spread
from rehearsal.sources.folders import Folder, materialize

_FEATURES = 1 << 15
_NOTHING_LEARNT = "_NOTHING_LEARNT"


def split_by_latest_day(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (train, test) sets with a ``failed`` label, holding out each database's last run day."""
    day = col("run_timestamp").cast("date").alias("day")
    labelled = (
        results.filter(is_success() | is_failure())
        .select(
            "sequence", "database_name", "statement", is_failure().alias("failed"), day
        )
        .dropna()
    )
    last_days = materialize(
        labelled.groupBy("database_name").agg(F.max("day").alias("last_day"))
    )
    joined = labelled.join(last_days, "database_name")
    return joined.filter("day < last_day"), joined.filter("day = last_day")


def _feature_terms() -> Column:
    # Strip aliases and digits in identifiers, which vary between statements that fail the same way.
    normalised = regexp_replace(template(col("statement")), r"(?<= )[a-z]\.|[0-9]+", "")

    def add_database_crosses(tokens: Column) -> Column:
        crossed = transform(
            tokens, lambda token: concat_ws(" ", "database_name", token)
        )
        return concat(tokens, crossed)

    return let(sort_array(array_distinct(split(normalised, " "))), add_database_crosses)


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURES, binary=True
    )
    return hashing_tf.transform(spread(df).withColumn("terms", _feature_terms()))


def train(df: DataFrame, path: str) -> None:
    """Fit a ``failed`` classifier on ``database_name`` and ``statement``; save it to a new folder."""
    label = col("failed").cast("double").alias("label")
    statement_counts = df.groupBy("database_name", "statement", label).count()
    training_data = materialize(
        _with_features(statement_counts).select("features", "label", "count")
    )
    if training_data.isEmpty():
        Folder(df.sparkSession, path).add_marker(_NOTHING_LEARNT)
        return
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=30
    )
    estimator.fit(training_data).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add the failure ``risk`` using the model at ``path``, or 0.5 if its training set was empty."""
    if _NOTHING_LEARNT in Folder(df.sparkSession, path).names():
        return df.withColumn("risk", lit(0.5))
    scored = LogisticRegressionModel.load(path).transform(_with_features(df))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("risk"))
