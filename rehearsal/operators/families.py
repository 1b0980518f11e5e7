"""Detect near-duplicate errors and query templates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    md5,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from rehearsal.functions.expressions import all_matches, optimization_barrier
from rehearsal.functions.sql_tokens import tokens
from rehearsal.operators.graphs import with_component
from rehearsal.operators.outcomes import summarize_errors
from rehearsal.operators.relational import null_safe_join, spread
from rehearsal.operators.similarity import SimilarityIndex
from rehearsal.operators.templates import with_template
from rehearsal.session import SHUFFLE_CLEANUP_SETTINGS, using_settings
from rehearsal.sources.folders import materialize, scratch_scope


def cluster_errors(
    results: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Assign each error signature a ``family``: its connected component by word similarity.

    Signatures that differ only in numbers share a word set and are deduplicated before the search.
    """
    words = transform(
        all_matches(col("signature"), "[A-Za-z_]+"), lambda word: lower(word)
    )
    signatures = materialize(
        summarize_errors(results, run=())
        .filter(isnotnull("signature"))
        .withColumn("items", sort_array(array_distinct(words)))
    )
    word_sets = materialize(
        signatures.filter(array_size("items") > 0)
        .groupBy("items")
        .agg(F.min("signature").alias("id"), F.sum("failures").alias("failures"))
    )
    members = with_component(
        word_sets, SimilarityIndex(word_sets, threshold).families(), "id"
    )
    totals = members.groupBy("component").agg(
        F.sum("failures").alias("family_failures")
    )
    families = null_safe_join(
        members.select("items", "component"), totals, ["component"]
    )
    return signatures.join(families, "items", "left").select(
        "signature",
        "failures",
        coalesce("component", "signature").alias("family"),
        coalesce("family_failures", "failures").alias("family_failures"),
    )


def find_similar_templates(
    log: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find templates with a near-duplicate ``partner`` in the same database, using token trigrams.

    Candidate pairs are generated by MinHash LSH banding and then compared exactly. The false
    negative rate is 0.2% for pairs at the threshold, and much lower for more similar pairs.
    """
    # Hash the database name into each trigram so templates from different databases never match.
    trigrams = transform(
        sequence(lit(1), array_size("tokens") - 2),
        lambda start: xxhash64("database_name", F.slice("tokens", start, 3)),
    )
    texts = log.select("database_name", col("debug_query_string").alias("sql")).dropna()
    templates = (
        with_template(texts.distinct())
        .groupBy("database_name", "template")
        .agg(F.min("sql").alias("sql"))
        .transform(spread)
        .withColumn("tokens", optimization_barrier(tokens(col("sql"))))
        .filter(array_size("tokens") >= 3)
        .select("database_name", "template", array_distinct(trigrams).alias("items"))
        .withColumn("id", md5(concat(md5("database_name"), "template")))
    )
    with using_settings(log.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        templates = materialize(templates)
        with scratch_scope():
            index = SimilarityIndex(templates, threshold, approximate=True)
            best_matches = materialize(index.partners(), outlast_scope=True)
    partners = templates.select(
        col("id").alias("other"), col("template").alias("partner")
    )
    return (
        best_matches.join(templates, "id")
        .join(partners, "other")
        .select("database_name", "template", "partner", "similarity")
    )
