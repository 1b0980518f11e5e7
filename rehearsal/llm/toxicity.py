"""Score toxicity by the weighted density of lexicon matches, and learn the lexicon from labels."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    substring,
    when,
)

from rehearsal.llm.batches import (
    map_text_batches,
    slice_by_bytes,
    sanitize_text,
    with_text_fields,
)
from rehearsal.llm.learning import Logistic, labelled_sample, sigmoid
from rehearsal.llm.lexicon import Lexicon, fold
from rehearsal.sources.folders import materialize, scratch_scope

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000

# Added to each text's word count so that a single match does not dominate a short text's score.
_SMOOTHING_WORDS = 200
_STEM_CHARS = range(4, 9)
_MAX_TERM_CHARS = 40
_MIN_WEIGHT = 0.5
_COUNTED_BYTES = 8 << 20
_CONTEXTS_SCHEMA = "array<struct<before: string, word: string, after: string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a ``calibration`` that maps match density (weight per word) to a probability.

    The default calibration gives a probability of 0.5 at a weight of 1 per 200 words.
    """

    lexicon: Lexicon
    calibration: Logistic = Logistic((1000.0,), -5.0)


def _score(texts: pa.Array, model: ToxicityModel) -> list[tuple]:
    def compute_match_stats(text: str) -> tuple[int, float]:
        normalised = fold(text)
        weights = [match.weight for match in model.lexicon.matches(normalised)]
        return len(weights), sum(weights) / (
            normalised.count(" ") - 1 + _SMOOTHING_WORDS
        )

    counts, densities = map(np.array, zip(*map(compute_match_stats, texts.to_pylist())))
    scores = np.where(
        counts > 0, sigmoid(model.calibration.logits(densities[:, None])), 0.0
    )
    return list(zip(counts.tolist(), densities.tolist(), scores.tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with ``n_matches``, ``density`` (match weight per word) and ``score``.

    The score ranges from 0 to 1 and depends only on the full text, so IDs, duplicates and other
    columns have no effect and no shuffle is needed. Null or empty texts, and texts with no matches,
    score 0. An existing column named ``output_col`` is replaced.
    """
    schema_ddl = (
        f"`{output_col}` struct<n_matches: bigint, density: double, score: double>"
    )
    return with_text_fields(
        docs, lambda texts: list(zip(_score(texts, model))), schema_ddl
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency by label, partially aggregated per batch slice."""
    for chunk in (
        batch[span]
        for batch in batches
        for span in slice_by_bytes(batch["text"], _COUNTED_BYTES)
    ):
        counters = Counter(), Counter()
        for text, label in zip(chunk["text"].to_pylist(), chunk["label"].to_pylist()):
            counters[label].update(set(fold(text).split()))
        for label, counter in enumerate(counters):
            counts = np.fromiter(counter.values(), np.int64, len(counter))
            words = pa.array(list(counter), pa.string())
            yield pa.record_batch(
                {"word": words, "uses": counts, "toxic": counts * label}
            )


def _select_toxic_terms(
    counts: DataFrame, base_rate: float, min_llr: float
) -> dict[str, float]:
    """Return weights for terms with a large, significant increase in toxic rate over ``base_rate``.

    Significance is the log-likelihood ratio (LLR) of the term's toxic rate against the base rate.
    Weights range from 0 at the base rate to 1 for a term that occurs only in toxic texts.
    """
    n_total, n_toxic = F.sum("uses"), F.sum("toxic")
    toxic_rate = (n_toxic + base_rate) / (n_total + 1)
    llr = n_toxic * log(toxic_rate / base_rate) + (n_total - n_toxic) * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    terms = counts.groupBy("term").agg(
        ((toxic_rate - base_rate) / (1 - base_rate)).alias("weight"),
        llr.alias("evidence"),
    )
    significant_terms = terms.filter(
        (terms.weight >= _MIN_WEIGHT) & (terms.evidence >= min_llr)
    )
    top_terms = significant_terms.orderBy(desc("evidence"), "term").take(MAX_TERMS)
    return {row.term: row.weight for row in top_terms}


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per matching ``term``: the word itself and its stems."""
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_CHARS
    ]
    full_word = when(F.length("word") <= _MAX_TERM_CHARS, col("word"))
    return words.withColumn("term", explode(array_compact(array(full_word, *stems))))


def _extract_match_contexts(texts: pa.Array, lexicon: Lexicon) -> list[list[tuple]]:
    """Return the distinct (previous word, matched word, next word) tuples of each text."""

    def iter_contexts(normalised: str) -> Iterator[tuple]:
        for _, _, start, end in lexicon.matches(normalised):
            before = normalised[max(0, start - _MAX_TERM_CHARS) : start].rpartition(
                " "
            )[2]
            after = normalised[end + 1 : end + 1 + _MAX_TERM_CHARS].partition(" ")[0]
            yield before, normalised[start + 1 : end], after

    return [list(set(iter_contexts(fold(text)))) for text in texts.to_pylist()]


def _find_harmless_phrases(contexts: DataFrame, base_rate: float) -> list[str]:
    """Return matched words and their bigrams that are frequent but rarely occur in toxic texts."""
    bigrams = [
        when(col(first) != "", when(col(second) != "", concat_ws(" ", first, second)))
        for first, second in (("before", "word"), ("word", "after"))
    ]
    phrases = (
        contexts.withColumn("phrase", explode(array_compact(array("word", *bigrams))))
        .filter(F.length("phrase") <= 2 * _MAX_TERM_CHARS)
        .groupBy("phrase")
        .agg(F.sum("uses").alias("uses"), avg("toxic").alias("share"))
        .filter(
            (col("uses") >= 4)
            & (col("share") <= base_rate + (1 - base_rate) * _MIN_WEIGHT / 4)
        )
    )
    return [
        row.phrase for row in phrases.orderBy(desc("uses"), "phrase").take(MAX_TERMS)
    ]


def _learn_lexicon(sample: DataFrame) -> Lexicon:
    word_counts = materialize(
        sample.mapInArrow(_count_words, "word string, uses bigint, toxic bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    )
    vocab_size, n_total, n_toxic = word_counts.agg(
        count("*"), F.sum("uses"), F.sum("toxic")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return Lexicon({})
    # About one word in the vocabulary is expected to reach this threshold by chance.
    base_rate = n_toxic / n_total
    min_llr = math.log(vocab_size) - 2
    candidates = Lexicon(
        _select_toxic_terms(_explode_terms(word_counts), base_rate, min_llr)
    )
    # Duplicates of a toxic text turn all its rare words into candidates, so recount the
    # candidates, deduplicating occurrences that have the same previous and next word.
    match_contexts = map_text_batches(
        partial(_extract_match_contexts, lexicon=candidates), _CONTEXTS_SCHEMA
    )
    contexts = materialize(
        sample.select("label", match_contexts.alias("found"))
        .select(col("label").alias("toxic"), inline("found"), lit(1).alias("uses"))
        .distinct()
    )
    weights = _select_toxic_terms(_explode_terms(contexts), base_rate, min_llr)
    confirmed = {
        term: weight for term, weight in weights.items() if term in candidates.weights
    }
    return Lexicon(confirmed, _find_harmless_phrases(contexts, base_rate))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Learn terms, weights, exceptions and calibration from ``labels`` (``doc_id``, ``label``).

    Trains on at most ``max_rows`` labelled documents (see ``labelled_sample``). Terms and
    exceptions are each capped at ``MAX_TERMS``. If either class has no examples, the lexicon is
    empty and every text scores 0.
    """
    with scratch_scope():
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        sample = materialize(labelled_sample(texts, labels, max_rows))
        lexicon = _learn_lexicon(sample)
        scored = score_toxicity(sample, ToxicityModel(lexicon))
        calibration_data = scored.select("toxicity.density", "label").toArrow()
    densities, y_true = (column.to_numpy() for column in calibration_data.columns)
    order = np.lexsort((y_true, densities))
    return ToxicityModel(lexicon, Logistic.fit(densities[order, None], y_true[order]))
