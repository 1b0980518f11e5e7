"""Train a quality classifier from few labels using co-training (Blum and Mitchell, 1998).

One logistic model uses a page's content features and another uses its metadata. In each round,
each model adds its high-confidence predictions on unlabelled documents to the other's training
set as pseudo-labels. The final models are calibrated and blended.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    element_at,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    nanvl,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from rehearsal.functions.expressions import let
from rehearsal.llm.batches import map_text_batches, repartition_if_small, sanitize_text
from rehearsal.llm.learning import Logistic, labelled_sample, probability
from rehearsal.llm.words import shingle_hashes, sorted_unique, word_hashes
from rehearsal.sources.folders import materialize, scratch_scope

VIEWS = ("content", "metadata")

_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_IN_CLASS = np.array(
    [[byte in char_class for byte in range(256)] for char_class in _CHARACTER_CLASSES],
    float,
)
_WORD_BYTES = (1, 3, 5, 8, 12, 20)
_LENGTH_CLASS = np.searchsorted(_WORD_BYTES, np.arange(_WORD_BYTES[-1] + 1), "right")
_CATEGORY_SLOTS = 32
_NUM_FOLDS = 4
_SAMPLING_BUCKETS = 1 << 62


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The models are fitted on at most ``max_rows`` labelled documents.

    ``exchanges`` is the number of rounds. Each round raises a view's pseudo-label quota by
    ``growth`` times the labelled count, preserving the class proportions. A pseudo-label needs a
    probability of at least ``confidence`` and has weight ``importance`` relative to a true label.
    """

    max_rows: int = 20_000
    exchanges: int = 3
    growth: float = 0.25
    confidence: float = 0.9
    importance: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, their ``blend``, and how many pseudo-labels each received."""

    views: dict[str, Logistic]
    blend: Logistic
    pseudo_labels: dict[str, int]


def _content_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute character and word-length distributions, lexical diversity and byte entropy."""
    words = word_hashes(texts)

    def extract_features(text: bytes, *hash_arrays: np.ndarray) -> np.ndarray:
        data = np.frombuffer(text + b" ", np.uint8)
        byte_freqs = np.bincount(data, minlength=256) / len(data)
        nonzero_freqs = byte_freqs[byte_freqs > 0]
        word_lengths = np.diff(np.flatnonzero(data <= 0x20), prepend=-1) - 1
        length_buckets = _LENGTH_CLASS.take(word_lengths, mode="clip")
        bucket_counts = np.bincount(length_buckets, minlength=len(_WORD_BYTES) + 1)
        diversity = [
            len(sorted_unique(hashes)) / max(len(hashes), 1) for hashes in hash_arrays
        ]
        parts = (
            np.sqrt(_IN_CLASS @ byte_freqs),
            bucket_counts / len(word_lengths),
            diversity,
            [-nonzero_freqs @ np.log(nonzero_freqs)],
        )
        return np.concatenate(parts, dtype=np.float32)

    encoded = texts.cast(pa.binary()).to_pylist()
    return list(map(extract_features, encoded, words, shingle_hashes(words, 3)))


def _metadata_features(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> Column:
    """Build hashed categorical, numeric and page layout features, without using any words."""

    def build_numeric_features(line_lengths: Column) -> Column:
        total = aggregate(line_lengths, lit(1.0), lambda acc, x: acc + x)
        values = [
            size(line_lengths),
            line_lengths[0],
            element_at(line_lengths, -1),
            array_min(line_lengths),
        ]
        values += [array_max(line_lengths), total / size(line_lengths)]
        values += [nanvl(col(name).cast("double"), lit(0.0)) for name in numeric_cols]
        log_values = [log1p(least(greatest(x, lit(0)), lit(1e18))) for x in values]
        # Reciprocals let a linear model treat both extremes of a feature as unusual.
        reciprocals = [1 / (1 + x) for x in log_values]
        ratios = array_max(line_lengths) / total, size(
            array_distinct(line_lengths)
        ) / size(line_lengths)
        return array(*log_values, *reciprocals, *ratios)

    def encode_multi_hot(slots: Column) -> Column:
        all_slots = sequence(lit(0), lit(_CATEGORY_SLOTS - 1))
        return transform(
            all_slots, lambda slot: array_contains(slots, slot).cast("double")
        )

    line_lengths = transform(
        split(sanitize_text(), "\n"), lambda line: octet_length(line)
    )
    slots = [
        pmod(F.hash(lit(name), name), lit(_CATEGORY_SLOTS)) for name in categorical_cols
    ]
    slots = array(*slots).cast("array<int>")
    return concat(
        let(line_lengths, build_numeric_features), let(slots, encode_multi_hot)
    ).cast("array<float>")


def build_quality_views(
    docs: DataFrame,
    categorical_cols: Sequence[str] = ("source", "lang"),
    numeric_cols: Sequence[str] = ("n_chars",),
) -> DataFrame:
    """Materialize each row's ``doc_id`` with its ``content`` and ``metadata`` features.

    ``categorical_cols`` and ``numeric_cols`` name the page metadata columns, such as host and size.
    This is the only pass over the texts, and it reads them in full. Null text is treated as empty,
    a null category as its own category, and a null numeric value as 0. Other columns are ignored.
    """
    return materialize(
        repartition_if_small(
            docs.select("doc_id", "text", *categorical_cols, *numeric_cols)
        ).select(
            "doc_id",
            map_text_batches(_content_features, "array<float>").alias("content"),
            _metadata_features(categorical_cols, numeric_cols).alias("metadata"),
        )
    )


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return pc.list_flatten(table[view]).to_numpy().astype(float).reshape(len(table), -1)


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> tuple[Logistic, np.ndarray]:
    """Fit a calibrated model and return it with the out-of-fold logits of the labelled rows."""
    rows = pa.concat_tables([labelled, pseudo_labelled], promote_options="permissive")
    features = _feature_matrix(rows, view)
    labels = rows["label"].to_numpy()
    is_labelled = np.arange(len(rows)) < len(labelled)
    sample_weights = np.where(is_labelled, 1.0, config.importance)
    oof_logits = np.zeros(len(rows))
    for fold in range(_NUM_FOLDS):
        holdout = is_labelled & (np.arange(len(rows)) % _NUM_FOLDS == fold)
        model = Logistic.fit(
            features[~holdout], labels[~holdout], sample_weights[~holdout]
        )
        oof_logits[holdout] = model.logits(features[holdout])
    calibration = Logistic.fit(
        oof_logits[is_labelled, None], labels[is_labelled], ridge=0.01
    )
    model = Logistic.fit(features, labels, sample_weights).rescaled(calibration)
    return model, calibration.logits(oof_logits[is_labelled, None])


def _sample_pseudo_labels(
    pool_df: DataFrame,
    models: dict[str, Logistic],
    quotas: Sequence[int],
    min_confidence: float,
) -> pa.Table:
    """Sample about ``quotas[label]`` confident predictions per ``teacher`` view and ``label``.

    Sampling is hash-based. Taking the top-k by confidence would add little signal for the other
    view, and would shuffle each partition's top rows to a single task.
    """
    min_logit = math.log(min_confidence / (1 - min_confidence))
    predictions = [
        struct(lit(view).alias("teacher"), model.logit(view).alias("logit"))
        for view, model in models.items()
    ]
    confident_df = (
        pool_df.select(*VIEWS, inline(array(*predictions)))
        .filter(F.abs("logit") >= min_logit)
        .select(*VIEWS, (col("logit") > 0).cast("int").alias("label"), "teacher")
    )
    bucket = pmod(xxhash64(*VIEWS), lit(_SAMPLING_BUCKETS))
    is_sampled = lit(False)
    for teacher, label, count in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (confident_df.teacher == teacher) & (confident_df.label == label)
        is_sampled |= in_stratum & (
            bucket < _SAMPLING_BUCKETS * min(quotas[label], count) // count
        )
    return confident_df.filter(is_sampled).toArrow()


def co_train(
    views_df: DataFrame,
    labels_df: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on ``build_quality_views`` output and labels (``doc_id``, and ``label`` 1 for good).

    Each round scores all unlabelled documents after deduplication. Calibration and the blend are
    fitted on true labels only, using cross-validation. With no labels, every score is 0.5.
    """
    labelled = labelled_sample(views_df, labels_df, config.max_rows).toArrow()
    labelled = labelled.sort_by("doc_id").select([*VIEWS, "label"])
    if not len(labelled):
        return QualityModel({}, Logistic((0.0, 0.0), 0.0), dict.fromkeys(VIEWS, 0))
    pseudo_labelled = dict.fromkeys(VIEWS, labelled.slice(0, 0))

    def fit_views() -> tuple[dict[str, Logistic], np.ndarray]:
        models, oof_logits = zip(
            *(
                _fit_view(view, labelled, pseudo_labelled[view], config)
                for view in VIEWS
            )
        )
        return dict(zip(VIEWS, models)), np.column_stack(oof_logits)

    true_labels = labelled["label"].to_numpy()
    models, oof_logits = fit_views()
    with scratch_scope():
        unlabelled_df = views_df.join(
            labels_df.filter(isnotnull("label")), "doc_id", "left_anti"
        )
        pool_df = materialize(unlabelled_df.select(*VIEWS).distinct())
        for round_num in range(1, config.exchanges + 1):
            quotas = np.ceil(
                np.bincount(true_labels, minlength=2) * config.growth * round_num
            ).astype(int)
            sampled = _sample_pseudo_labels(
                pool_df, models, quotas.tolist(), config.confidence
            )
            for view in VIEWS:
                pseudo_labelled[view] = sampled.filter(
                    pc.field("teacher") != view
                ).drop_columns("teacher")
            models, oof_logits = fit_views()
    blend = Logistic.fit(oof_logits, true_labels, ridge=0.1)
    return QualityModel(
        models, blend, {view: len(rows) for view, rows in pseudo_labelled.items()}
    )


def score_quality(views_df: DataFrame, model: QualityModel) -> DataFrame:
    """Predict the probability of good quality for every row, including duplicates and null ids.

    The columns are ``doc_id``, ``content_score``, ``metadata_score`` and the combined ``score``.
    """
    logits = {view: lit(0.0) for view in VIEWS}
    logits |= {view: view_model.logit(view) for view, view_model in model.views.items()}
    return views_df.withColumns(logits).select(
        "doc_id",
        *[probability(col(view)).alias(f"{view}_score") for view in VIEWS],
        probability(model.blend.logit(array(*VIEWS))).alias("score"),
    )
