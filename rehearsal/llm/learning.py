"""Shared utilities for model-based filters: bounded labelled sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    lit,
    struct,
    tanh,
    xxhash64,
    zip_with,
)

from rehearsal.operators.relational import broadcast_if_small


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by ``doc_id`` hash and attach their ``label`` (0 or 1).

    Label rows with a null label or ID are dropped. Multiple labels for an ID are resolved by
    majority vote, with ties going to 1. Documents are deduplicated by ID.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg((avg(col("label").cast("int")) >= 0.5).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.drop("label").join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    return (
        labelled_docs.groupBy("doc_id")
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def probability(logit: Column) -> Column:
    """Compute ``sigmoid`` as a column expression."""
    return 0.5 + 0.5 * tanh(logit / 2)


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model that predicts the log odds of label 1."""

    weights: tuple[float, ...]
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
        ridge: float = 1.0,
    ) -> "Logistic":
        """Fit the model using Newton's method on standardized features.

        Label smoothing (Platt, "Probabilistic Outputs for Support Vector Machines") keeps the
        solution finite for linearly separable or single-class data.
        """
        if not len(labels):
            return cls((0.0,) * features.shape[1], 0.0)
        n_pos = labels.sum()
        targets = np.where(
            labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        penalty = np.append(np.full(len(mean), ridge), 1e-6)

        def compute_loss(weights: np.ndarray) -> float:
            logits = design @ weights
            log_loss = sample_weight * (np.logaddexp(0, logits) - targets * logits)
            return log_loss.sum() + penalty @ weights**2 / 2

        weights = np.zeros(len(penalty))
        for _ in range(50):
            probs = sigmoid(design @ weights)
            gradient = (
                design.T @ (sample_weight * (probs - targets)) + penalty * weights
            )
            hessian = (
                design.T * (sample_weight * probs * (1 - probs))
            ) @ design + np.diag(penalty)
            step = np.linalg.solve(hessian, gradient)
            current_loss = compute_loss(weights)
            if step @ gradient < 1e-6:
                break
            while compute_loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        coefficients = weights[:-1] / std
        return cls(
            tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ np.array(self.weights) + self.bias

    def logit(self, features: Column | str) -> Column:
        """Compute the log odds for an array column of features."""
        terms = zip_with(
            features, lit(np.array(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.bias), lambda total, term: total + term)

    def rescaled(self, calibration: "Logistic") -> "Logistic":
        """Return a model that applies a single-feature ``calibration`` to this model's log odds."""
        (scale,) = calibration.weights
        weights = tuple(scale * weight for weight in self.weights)
        return Logistic(weights, scale * self.bias + calibration.bias)
