"""Compare the target's two planners using the query plans stored by EXPLAIN runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    isnotnull,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from rehearsal.functions import outputs
from rehearsal.functions.expressions import optimization_barrier
from rehearsal.operators.configs import validate_configs
from rehearsal.operators.outcomes import is_success
from rehearsal.operators.relational import aggregate_by_hash, spread
from rehearsal.operators.templates import with_template


def _extract_plans(results: DataFrame) -> DataFrame:
    plans = results.filter(is_success()).withColumn(
        "planner", outputs.planner(col("output"))
    )
    return plans.filter(isnotnull("planner"))


def plan_changes(results: DataFrame) -> DataFrame:
    """Compare the latest plan costs and steps for statements that both planners explained."""
    output = col("output")
    plans = (
        spread(_extract_plans(results.dropna(subset="statement")))
        .withColumn("cost", optimization_barrier(outputs.plan_total_cost(output)))
        .filter(isnotnull("cost"))
        .withColumn(
            "plan",
            struct("sequence", "cost", outputs.plan_steps(output).alias("steps")),
        )
    )
    latest_plans = [
        F.max(when(col("planner") == name, col("plan"))).alias(name)
        for name in outputs.PLANNERS
    ]
    return (
        aggregate_by_hash(plans, ["database_name", "statement"], *latest_plans)
        .dropna(subset=outputs.PLANNERS)
        .select(
            "database_name",
            "statement",
            col("advanced.cost").alias("advanced_cost"),
            col("classic.cost").alias("classic_cost"),
            try_divide("advanced.cost", "classic.cost").alias("cost_ratio"),
            (col("advanced.steps") == col("classic.steps")).alias("same_steps"),
        )
    )


def step_usage(results: DataFrame) -> DataFrame:
    """Count each kind of scan, join and data movement step per run and planner."""
    output = col("output")
    kinds = transform(
        outputs.plan_steps(output), lambda step: substring_index(step, " on ", 1)
    )
    # Flag the first step of each kind in a plan to count plans without a distinct count.
    is_first = array_position("kinds", col("step_kind")) == col("index") + 1
    return (
        spread(_extract_plans(results))
        .withColumns({"kinds": kinds, "costs": outputs.plan_costs(output)})
        .select("*", posexplode_outer("kinds").alias("index", "step_kind"))
        .filter(isnotnull("index"))
        .groupBy("run_timestamp", "planner", "step_kind")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first).alias("plans"),
            F.max(get("costs", "index")).alias("max_cost"),
        )
    )


def optimizer_fallbacks(results: DataFrame, configs: DataFrame) -> DataFrame:
    """Return templates that fell back to the classic planner in runs with the optimizer enabled."""
    optimizer_runs = validate_configs(configs, keep=["run_timestamp"]).filter(
        "optimizer_on"
    )
    is_classic = col("planner") == "classic"
    plan_counts = (
        _extract_plans(results.dropna(subset="statement"))
        .join(optimizer_runs, "run_timestamp", "left_semi")
        .groupBy("database_name", "statement")
        .agg(count("*").alias("plans"), count_if(is_classic).alias("classic"))
    )
    return (
        with_template(plan_counts, "statement")
        .groupBy("database_name", "template")
        .agg(F.sum("plans").alias("plans"), F.sum("classic").alias("fallbacks"))
        .filter(col("fallbacks") > 0)
        .withColumn("fallback_share", col("fallbacks") / col("plans"))
    )
