"""Low-cost approximate aggregations using bounded-size sketches."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from rehearsal.functions.log_fields import duration_us, parse_event_time
from rehearsal.operators.filters import is_duration
from rehearsal.operators.relational import broadcast_if_small
from rehearsal.sources.folders import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_FREQUENCY_SHARDS = 64


def build_statement_sketches(records: DataFrame) -> DataFrame:
    """Count ``records`` and build a HyperLogLog ``sketch`` of (user, SQL) per database and file."""
    user_sql_hash = xxhash64(isnull("user_name"), "user_name", "debug_query_string")
    return records.groupBy("database_name", "log_file").agg(
        count("*").alias("records"),
        hll_sketch_agg(user_sql_hash, _SKETCH_BITS).alias("sketch"),
    )


def estimate_workload_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``statements`` per log file and per database (null ``log_file``)."""
    keys = ["database_name", "log_file"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("statements"),
    )


def estimate_duration_quantiles(log: DataFrame, timeout_ms: int) -> DataFrame:
    """Estimate duration quantiles per database and day, with an exact count over ``timeout_ms``."""
    measurement = struct(
        parse_event_time().cast("date").alias("day"), (duration_us() / 1000).alias("ms")
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        log.filter(is_duration())
        .select("database_name", inline(array(measurement)))
        .dropna(subset=["day", "ms"])
        .groupBy("database_name", "day")
        .agg(
            count("*").alias("durations"),
            count_if(col("ms") > timeout_ms).alias("over_timeout"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {f"p{p}_ms": col("quantiles")[index] for index, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def find_frequent_statements(log: DataFrame, min_share: Fraction) -> DataFrame:
    """Find statements in at least ``min_share`` of records without counting every statement.

    The first pass builds frequent-item sketches of statement hashes over a few input shards. A
    globally frequent statement must be frequent in at least one shard, so the sketches contain
    every candidate. The second pass computes exact counts for the candidates only.
    """
    statements = log.select(col("debug_query_string").alias("sql")).dropna()
    statements = statements.withColumn("item", xxhash64("sql"))
    top_k = 2 * ceil(1 / min_share)
    top_items = call_function("approx_top_k", col("item"), lit(top_k), lit(8 * top_k))
    shard_summaries = materialize(
        statements.withColumn(
            "shard", pmod(spark_partition_id(), lit(_FREQUENCY_SHARDS))
        )
        .groupBy("shard")
        .agg(count("*").alias("records"), top_items["item"].alias("items"))
    )
    total_records = shard_summaries.agg(F.sum("records")).first()[0] or 0
    candidates = shard_summaries.select(explode("items").alias("item"))
    return (
        statements.join(
            broadcast_if_small(candidates, top_k * _FREQUENCY_SHARDS),
            "item",
            "left_semi",
        )
        .groupBy("sql")
        .agg(count("*").alias("records"))
        .filter(col("records") >= ceil(min_share * total_records))
        .withColumn("total_records", lit(total_records).cast("bigint"))
    )
