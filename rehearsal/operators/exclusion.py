"""Match statements against the patterns that exclude them from replay."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    pandas_udf,
    pmod,
    rlike,
    sort_array,
    substring,
    when,
)

from rehearsal.functions import patterns as similar_to
from rehearsal.functions.expressions import optimization_barrier
from rehearsal.operators.relational import null_safe_join
from rehearsal.sources.folders import materialize

# Pattern lists within these limits are inlined into the query plan; larger ones use a join.
MAX_INLINE_PATTERNS = 500
MAX_INLINE_PATTERN_LENGTH = 20_000

_PREFIX_LENGTHS = (0, 2, 4, 8, 16, 32, 64, 128)


def _translate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for pattern in batch["query_pattern"]:
            if translation := similar_to.translate(pattern):
                prefix_length = max(
                    n for n in _PREFIX_LENGTHS if n <= len(translation.lead)
                )
                regex = similar_to.anchor_regex(translation.regex)
                rows.append(
                    (
                        pattern,
                        regex,
                        translation.lead[:prefix_length],
                        translation.use_re2,
                    )
                )
        if rows:
            yield pd.DataFrame(
                rows, columns=["query_pattern", "regex", "lead", "use_re2"]
            )


def _translate_patterns(patterns: DataFrame) -> DataFrame:
    schema = "query_pattern string, regex string, lead string, use_re2 boolean"
    return patterns.mapInPandas(_translate_batches, schema)


def _with_matches(
    df: DataFrame,
    text_col: str,
    translations: Mapping[str, similar_to.TranslatedPattern],
) -> DataFrame:
    """Filter to rows matching any pattern, then test individual patterns on only those rows."""
    lowered = lower(text_col)
    match_exprs = [
        when(similar_to.matches_any(lowered, [translation]), pattern)
        for pattern, translation in translations.items()
    ]
    has_match = optimization_barrier(
        similar_to.matches_any(lowered, list(translations.values()))
    )
    matched = df.withColumn("matches", has_match).where("matches")
    return matched.withColumn(
        "matches", array_compact(array(*match_exprs).cast("array<string>"))
    )


class ExclusionList:
    """``SIMILAR TO`` patterns, each matched case-insensitively against the entire text.

    Null and malformed patterns match nothing. A list within the inline limits is combined into one
    regular expression and needs no shuffle. A larger list is joined to the distinct texts on each
    pattern's literal prefix, and only those candidate pairs are tested. Its patterns without a
    literal prefix are combined into regular expressions in batches.
    """

    def __init__(self, patterns: DataFrame, inline_limit: int = MAX_INLINE_PATTERNS):
        non_null_patterns = patterns.select("query_pattern").dropna()
        self.patterns = non_null_patterns.distinct()
        pattern = col("query_pattern")
        short_pattern = when(length(pattern) <= MAX_INLINE_PATTERN_LENGTH, pattern)
        head = [
            row[0]
            for row in non_null_patterns.select(short_pattern).take(inline_limit + 1)
        ]
        self._inline: dict[str, similar_to.TranslatedPattern] | None = None
        if len(head) <= inline_limit and None not in head:
            translations = {text: similar_to.translate(text) for text in sorted(head)}
            self._inline = {
                text: result for text, result in translations.items() if result
            }

    def flag(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add an ``excluded`` column indicating whether any pattern matches ``text_col``."""
        if self._inline is None:
            matched = self._join_matches(df, text_col)
            return matched.withColumn("excluded", isnotnull("matches")).drop("matches")
        excluded = similar_to.matches_any(lower(text_col), list(self._inline.values()))
        return df.withColumn("excluded", isnotnull(text_col) & excluded)

    def remove(self, df: DataFrame, text_col: str) -> DataFrame:
        """Filter out rows whose ``text_col`` matches any pattern."""
        return self.flag(df, text_col).where(~col("excluded")).drop("excluded")

    def remove_groups(self, groups: DataFrame, text_col: str) -> DataFrame:
        """Like ``remove``, for input grouped by text: match once per group instead of per row."""
        return (
            self._flag_groups(groups, text_col).where(~col("excluded")).drop("excluded")
        )

    def matching(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return rows that match any pattern, with those patterns in the ``matches`` array."""
        if self._inline is None:
            return self._join_matches(df, text_col).where(isnotnull("matches"))
        return _with_matches(df, text_col, self._inline)

    def _flag_groups(self, groups: DataFrame, text_col: str) -> DataFrame:
        return self.flag(groups, text_col).withColumn(
            "excluded", optimization_barrier(col("excluded"))
        )

    def _join_matches(self, df: DataFrame, text_col: str) -> DataFrame:
        lowered = lower("_text")
        prefixes = array_distinct(
            array(*[substring(lowered, 1, n) for n in _PREFIX_LENGTHS])
        )
        texts = materialize(df.select(col(text_col).alias("_text")).distinct())
        translated = materialize(_translate_patterns(self.patterns))
        regex, use_re2 = col("regex"), col("use_re2")
        re2_match = similar_to.matches_in_linear_time(when(use_re2, lowered), regex)
        match_dfs = [
            texts.select("_text", explode(prefixes).alias("lead"))
            .join(translated.where("lead != ''"), "lead")
            .where(when(use_re2, re2_match).otherwise(rlike(lowered, regex)))
            .select("_text", "query_pattern")
        ]
        unprefixed = translated.where("lead = ''").select("query_pattern")
        num_batches = -(-unprefixed.count() // MAX_INLINE_PATTERNS)
        for batch_id in range(num_batches):
            batch = unprefixed.where(
                pmod(F.hash("query_pattern"), lit(num_batches)) == batch_id
            ).collect()
            translations = {
                pattern: similar_to.translate(pattern) for (pattern,) in batch
            }
            matched = _with_matches(texts, "_text", translations)
            match_dfs.append(materialize(matched.select("_text", explode("matches"))))
        matches = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("_text")
            .agg(sort_array(collect_list("query_pattern")).alias("matches"))
        )
        return null_safe_join(
            df, matches.withColumnRenamed("_text", text_col), [text_col], "left"
        )


def _is_valid_pattern(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda pattern: similar_to.translate(pattern) is not None)


def validate_patterns(patterns: DataFrame) -> DataFrame:
    """Return each distinct pattern with its count (``copies``) and validity (``usable``)."""
    is_valid = pandas_udf(_is_valid_pattern, "boolean")("query_pattern")
    return (
        patterns.dropna(subset="query_pattern")
        .groupBy("query_pattern")
        .agg(count("*").alias("copies"))
        .withColumn("usable", is_valid)
    )
