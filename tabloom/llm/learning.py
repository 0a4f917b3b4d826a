"""Shared utilities for corpus classifiers: bounded sampling and logistic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tabloom.functions.columns import as_column
from tabloom.models.descent import minimize
from tabloom.operators.sizing import cached, create_local_dataframe


class LogisticModel(NamedTuple):
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of `features`."""
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> LogisticModel:
    """Minimise log loss plus ``l2_penalty * |w|^2 / 2`` on a bounded, possibly empty sample."""
    feature_means = features.sum(axis=0) / max(len(features), 1)
    centred = features - feature_means
    # A small penalty keeps the intercept finite when the sample contains only one class.
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (centred @ params[:-1].astype(centred.dtype)).astype(float) + params[
            -1
        ]
        residuals = sigmoid(logits) - labels
        loss = (
            np.logaddexp(0, logits).sum() - logits @ labels + penalties @ params**2 / 2
        )
        gradient = np.append(residuals.astype(centred.dtype) @ centred, residuals.sum())
        return loss, gradient + penalties * params

    sum_squares = np.append(np.einsum("ij,ij->j", centred, centred), len(labels))
    params, _ = minimize(
        objective, np.zeros(len(penalties)), 100, 0.01, penalties + sum_squares / 50
    )
    return LogisticModel(params[:-1], params[-1] - feature_means @ params[:-1])


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash.

    Returns ``doc_id`` and ``label`` with a broadcast hint. Labels other than 0 and 1 are ignored,
    as are ids labelled with both.
    """
    valid_labels = (
        labels.select("doc_id", as_column(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = uniform_hash("doc_id")
    with cached(valid_labels):
        fraction = sampling_fraction(max_rows, valid_labels.count())
        sampled_rows = (
            valid_labels.filter(sample_key < fraction)
            .orderBy(sample_key)
            .limit(max_rows)
            .collect()
        )
    return broadcast(
        create_local_dataframe(
            docs.sparkSession, sampled_rows, "doc_id bigint, label int"
        )
    )


def uniform_hash(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value between 0 and 1."""
    return xxhash64(*keys) / 2.0**64 + 0.5


def sampling_fraction(sample_size: int, row_count: int) -> float:
    """Return a `uniform_hash` cutoff that keeps at least `sample_size` rows with high probability.

    Filtering on it before a top-k limit stops every task from sending its own `sample_size` rows.
    """
    return (2 * sample_size + 20) / max(row_count, 1)
