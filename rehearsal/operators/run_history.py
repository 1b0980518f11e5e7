"""Compare replay outcomes across consecutive runs of each database."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from rehearsal.functions.rewriting import strip_explain_prefix
from rehearsal.operators.outcomes import summarize_errors, is_failure, is_success

_DATABASE_RUN_KEYS = ["database_name", "run_timestamp"]


def _filter_valid_outcomes(results: DataFrame) -> DataFrame:
    return results.filter(is_success() | is_failure()).dropna(
        subset=["run_timestamp", "statement"]
    )


def _aggregate_statement_states(outcomes: DataFrame) -> DataFrame:
    """Aggregate to one row per run and statement, bounding each history by the number of runs."""
    statement = strip_explain_prefix(col("statement")).alias("statement")
    return outcomes.groupBy(*_DATABASE_RUN_KEYS, statement).agg(
        F.max(is_success()).alias("passed"), F.max(is_failure()).alias("failed")
    )


def _get_adjacent_runs(results: DataFrame) -> DataFrame:
    run_window = Window.partitionBy("database_name").orderBy("run_timestamp")
    return (
        results.select(*_DATABASE_RUN_KEYS)
        .dropna()
        .distinct()
        .withColumn("previous_run", lag("run_timestamp").over(run_window))
        .withColumn("next_run", lead("run_timestamp").over(run_window))
    )


def _align_with_previous_run(
    df: DataFrame, runs: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return the current (``now``) and previous (``before``) ``value_col`` per run and ``key_col``.

    Either value may be null. Each row is emitted for both its own run and the next, which
    replaces a full outer join.
    """
    current_run = col("run_timestamp")
    null_value = lit(None)

    def build_entry(*fields):
        names = ("run_timestamp", "previous_run", "now", "before")
        return struct(*[field.alias(name) for field, name in zip(fields, names)])

    entries = array(
        build_entry(current_run, col("previous_run"), col(value_col), null_value),
        build_entry(col("next_run"), current_run, null_value, col(value_col)),
    )
    return (
        df.join(runs, _DATABASE_RUN_KEYS)
        .select("database_name", key_col, inline(entries))
        .filter(isnotnull("run_timestamp"))
        .groupBy(*_DATABASE_RUN_KEYS, "previous_run", key_col)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )


def compare_runs(results: DataFrame) -> DataFrame:
    """Count the distinct statements that were broken, fixed, added, removed or unchanged per run."""
    outcomes = _filter_valid_outcomes(results)
    aligned = _align_with_previous_run(
        _aggregate_statement_states(outcomes),
        _get_adjacent_runs(outcomes),
        "statement",
        "failed",
    )
    failed_now = col("now")
    failed_before = col("before")
    transition = (
        when(failed_before.isNull(), "added")
        .when(failed_now.isNull(), "removed")
        .when(failed_now & failed_before, "still_failing")
        .when(failed_now, "broken")
        .when(failed_before, "fixed")
        .otherwise("still_passing")
    )
    return (
        aligned.filter(isnotnull("previous_run"))
        .groupBy(*_DATABASE_RUN_KEYS, "previous_run", transition.alias("transition"))
        .agg(count("*").alias("statements"), F.min("statement").alias("example"))
    )


def compute_error_trend(results: DataFrame) -> DataFrame:
    """Compare failure counts per signature with the previous run: new, gone, up, down or same."""
    aligned = _align_with_previous_run(
        summarize_errors(results, _DATABASE_RUN_KEYS),
        _get_adjacent_runs(results),
        "signature",
        "failures",
    ).fillna(0, ["now", "before"])
    current_failures = col("now")
    previous_failures = col("before")
    trend = (
        when(previous_failures == 0, "new")
        .when(current_failures == 0, "gone")
        .when(current_failures > previous_failures, "up")
        .when(current_failures < previous_failures, "down")
        .otherwise("same")
    )
    return aligned.select(
        *_DATABASE_RUN_KEYS,
        "signature",
        current_failures.alias("failures"),
        previous_failures.alias("previous_failures"),
        trend.alias("trend"),
    )


def find_unstable_statements(results: DataFrame) -> DataFrame:
    """Find statements that have both passed and failed.

    A single state change is a fix or a regression; more than one indicates a flaky statement.
    """
    passed = col("passed")
    failed = col("failed")
    state = col("state")
    history_window = Window.partitionBy("database_name", "statement").orderBy(
        "run_timestamp"
    )
    return (
        _aggregate_statement_states(_filter_valid_outcomes(results))
        .withColumn(
            "state", when(~failed, "pass").when(~passed, "fail").otherwise("mixed")
        )
        .withColumn("flipped", state != lag(state).over(history_window))
        .groupBy("database_name", "statement")
        .agg(
            count("*").alias("runs"),
            count_if(passed & failed).alias("mixed_runs"),
            count_if("flipped").alias("flips"),
            max_by(state, "run_timestamp").alias("last_state"),
            (F.max(passed) & F.max(failed)).alias("unstable"),
        )
        .filter("unstable")
        .drop("unstable")
    )
