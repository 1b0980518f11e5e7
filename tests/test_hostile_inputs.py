"""Tests on synthetic adversarial inputs that would make a naive query plan very expensive."""

from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, pmod, xxhash64

from rehearsal.operators.extraction import build_session_workload
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.similarity import SimilarityIndex
from rehearsal.operators.templates import with_template_lookup, with_template
from tests.support import (
    with_read_counter,
    make_exclusion_list,
    make_df,
    make_session_log,
    collect_sorted_tuples,
)


def test_session_workload_scans_log_once(spark):
    log_df, read_counter = with_read_counter(make_session_log(spark, ["a", "b"], ["c"]))
    workload_df = build_session_workload(
        filter_replayable(log_df, "retail"), make_exclusion_list(spark, "b"), lanes=2
    )
    assert workload_df.count() == 2 and read_counter.value == 3


def test_similarity_index_limits_candidate_pairs_when_all_items_are_frequent(spark):
    item_cols = [pmod(xxhash64("id", lit(n)), lit(150)) + 1000 * n for n in range(6)]
    sets_df = spark.range(20_000).select(
        col("id").cast("string"), array(*item_cols).alias("items")
    )
    bucket_counts_df = (
        SimilarityIndex(sets_df, Fraction(3, 5))._postings.groupBy("bucket").count()
    )
    assert bucket_counts_df.agg(F.sum(col("count") ** 2)).first()[0] < 50 * 20_000


def test_large_exclusion_list_without_literal_prefixes_avoids_cross_join(spark):
    exclusions = make_exclusion_list(
        spark, *[f"(lock|unlock) t{7 * n}" for n in range(520)]
    )
    statements_df = spark.range(100_000).select(
        concat(lit("LOCK t"), "id").alias("sql")
    )
    assert exclusions.remove(statements_df, "sql").count() == 100_000 - 520


def test_template_lookup_preserves_all_rows_and_scans_input_once(spark):
    statements = ["SELECT 1"] * 50 + ["select  2", "", None, None]
    input_df = make_df(
        spark, "n int, sql string", [(n // 2, sql) for n, sql in enumerate(statements)]
    )
    instrumented_df, read_counter = with_read_counter(input_df)
    assert collect_sorted_tuples(
        with_template_lookup(instrumented_df)
    ) == collect_sorted_tuples(with_template(input_df))
    assert read_counter.value == len(statements)
