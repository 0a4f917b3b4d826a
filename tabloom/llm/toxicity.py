"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each token as inside or outside a toxic span, using the token's features, its two
neighbours and the previous tag. Training iterates over cached sequences of labelled tokens.
Forward-backward computes each token's marginal probability. Consecutive high-probability tokens
form the toxic spans, and the document score is a calibrated function of the marginals' peak and
density.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, size, xxhash64

from tabloom.llm import crf
from tabloom.llm.learning import (
    LogisticModel,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from tabloom.llm.tasks import Record, map_rows, row_udf, utf8
from tabloom.llm.token_features import ABSENT_FEATURE, Tokens, token_batches
from tabloom.llm.token_labels import SPANS_SCHEMA, infer_toxic_spans, sum_by_feature
from tabloom.llm.words import ngram_hashes, true_runs, word_hashes
from tabloom.models.descent import minimize
from tabloom.models.shards import Sums, persisted, sum_blocks
from tabloom.sources.storage import work_tables

# Smooths the density so that one borderline word does not dominate a short text.
_PADDING_TOKENS = 100
_SCORES_SCHEMA = (
    f"doc_id bigint, score double, expected_toxic_tokens double, spans {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """CRF training settings: fit up to `max_features` weights on up to `max_labelled` documents."""

    max_labelled: int = 10_000
    max_features: int = 2**16
    penalty: float = 0.3
    passes: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF and the calibration model that maps its marginals to document scores.

    ``weights[0]`` is fixed at 0 for unknown features. The remaining weights align with `index`.
    """

    index: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    calibration: LogisticModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``expected_toxic_tokens`` and toxic ``spans`` per row.

        Scoring uses only the text, without truncation. A span is a run of tokens with marginal
        probability of at least 0.5. Null and empty texts score 0. Duplicate rows and rows with a
        null id are all scored. Empty input returns no rows; other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        texts_df = docs.select("doc_id", utf8().alias("text"))
        return map_rows(
            texts_df,
            lambda rows: broadcast_model.value._score_rows(rows),
            _SCORES_SCHEMA,
        )

    def _score_rows(self, rows: Iterator[Record]) -> Iterator[tuple]:
        for batch, tokens in token_batches(rows):
            marginals = _marginals(
                self.weights, self.transitions, _index_features(self.index, tokens)
            )
            for row, spans, inside in zip(
                batch, tokens.by_text(tokens.spans), marginals
            ):
                score = (
                    sigmoid(self.calibration.log_odds(_calibration_features(inside)))
                    if len(inside)
                    else 0
                )
                runs = true_runs(inside >= 0.5)
                toxic_spans = [
                    (spans[start, 0], spans[end - 1, 1]) for start, end in runs
                ]
                yield row["doc_id"], float(score), inside.sum(), toxic_spans


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on token labels inferred from the 0/1 document-level ``toxic`` labels.

    Null and conflicting labels are ignored. Exact duplicates and most near-duplicates are removed,
    so that rare words in a heavily duplicated toxic text are not mistaken for toxicity signals.
    """
    sample_df = sample_labelled_docs(docs, labels, "toxic", settings.max_labelled)
    labelled_df = docs.select("doc_id", utf8().alias("text")).join(sample_df, "doc_id")
    dedup_key = row_udf(_min_shingle_hash, "bigint")("text").alias("family")
    with work_tables(docs.sparkSession, "toxicity") as materialize:
        examples = labelled_df.select(dedup_key, "label", "text").groupBy(
            "family", "label"
        )
        examples = materialize(examples.agg(F.min("text").alias("text")))
        return fit_span_tagger(infer_toxic_spans(examples), settings)


def fit_span_tagger(
    annotated_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on rows of ``text``, toxic ``spans`` and an optional document-level ``label``.

    A token is labelled toxic if it starts in a span. Without a label column, a text is toxic if it
    has a span. If there are no spans at all, every score is roughly the fraction of toxic labels.
    """
    label = col("label") if "label" in annotated_df.columns else size("spans") > 0
    train_df = annotated_df.select(
        utf8().alias("text"), "spans", label.cast("int").alias("label")
    )
    with work_tables(annotated_df.sparkSession, "span-tagger") as materialize:
        train_df = materialize(train_df.fillna(0))
        if (row_count := train_df.count()) > settings.max_labelled:
            train_df = train_df.where(
                pmod(xxhash64("text"), lit(row_count)) < settings.max_labelled
            )
        feature_counts = _select_features(train_df, settings.max_features)
        index = pd.Index(feature_counts.feature)
        sc = annotated_df.sparkSession.sparkContext
        broadcast_index = sc.broadcast(index)
        train_rdd = train_df.repartition(sc.defaultParallelism).rdd
        batches = train_rdd.mapPartitions(
            lambda partition: _training_batches(broadcast_index.value, partition)
        )
        with persisted(batches):
            weights, transitions = _train(batches, feature_counts, settings)
            samples = batches.flatMap(
                partial(_labelled_calibration_features, weights, transitions)
            ).collect()
    # Add one synthetic negative so that a model with no training examples does not flag every text.
    features, labels = zip(
        (_calibration_features(np.zeros(0)), 0), *samples, strict=True
    )
    calibration = fit_logistic(np.array(features), np.array(labels, float))
    return ToxicityModel(index, weights, transitions, calibration)


class _TrainingBatch(NamedTuple):
    tokens: Tokens
    tags: np.ndarray
    labels: list[int]


def _min_shingle_hash(text: bytes) -> int:
    return int(ngram_hashes(word_hashes(text), 5).view(np.int64).min(initial=2**63 - 1))


def _index_features(index: pd.Index, tokens: Tokens) -> Tokens:
    """Prepare tokens for the CRF by mapping features to weight indices and dropping spans."""
    weight_indices = (
        index.get_indexer(tokens.features.ravel()).reshape(tokens.features.shape) + 1
    )
    return tokens._replace(
        features=weight_indices.astype(np.int32), spans=np.zeros((0, 2), int)
    )


def _tag_tokens(batch: Sequence[Record | Row], tokens: Tokens) -> np.ndarray:
    tags = np.zeros(len(tokens.types), bool)
    for row, starts, row_tags in zip(
        batch, tokens.by_text(tokens.spans[:, 0]), tokens.by_text(tags)
    ):
        for span in row["spans"] or ():
            row_tags[slice(*starts.searchsorted([span["start"], span["end"]]))] = True
    return tags


def _select_features(rows: DataFrame, limit: int) -> pd.DataFrame:
    """Return the top `limit` features and their counts, ranked by toxic count, then total count."""
    candidates_df = sum_by_feature(rows, _count_features, "toxic", "total").where(
        "toxic > 0 OR total > 2"
    )
    ranked_df = candidates_df.orderBy(desc("toxic"), desc("total"), "feature").limit(
        limit
    )
    return ranked_df.toArrow().to_pandas()


def _count_features(rows: Iterator[Record]) -> Iterator[tuple]:
    for batch, tokens in token_batches(rows):
        codes, features = pd.factorize(tokens.features.ravel())
        indexed_tokens = tokens._replace(features=codes.reshape(tokens.features.shape))
        indicators = _tag_tokens(batch, tokens), np.ones(len(tokens.types))
        counts = (
            _feature_sums(indexed_tokens, indicator, len(features)).astype(int)
            for indicator in indicators
        )
        yield tuple(
            column[features != ABSENT_FEATURE] for column in (features, *counts)
        )


def _feature_sums(tokens: Tokens, values: np.ndarray, num_features: int) -> np.ndarray:
    """Sum the per-token `values` by feature index."""
    sums = np.zeros(num_features)
    for types, features in tokens.roles():
        type_sums = np.bincount(types, values, len(features))
        sums += np.bincount(
            features.ravel(), type_sums.repeat(features.shape[1]), num_features
        )
    return sums


def _emissions(tokens: Tokens, weights: np.ndarray) -> np.ndarray:
    return sum(
        weights.take(features).sum(axis=1).take(types)
        for types, features in tokens.roles()
    )


def _training_batches(index: pd.Index, rows: Iterable[Row]) -> Iterator[_TrainingBatch]:
    for batch, tokens in token_batches(rows):
        yield _TrainingBatch(
            _index_features(index, tokens),
            _tag_tokens(batch, tokens),
            [row.label for row in batch],
        )


def _train(
    batches: RDD[_TrainingBatch],
    feature_counts: pd.DataFrame,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by L2-regularised maximum likelihood."""
    toxic_counts = np.append(0, feature_counts.toxic)
    total_counts = np.append(0, feature_counts.total)
    if not toxic_counts.any():
        return np.zeros(len(toxic_counts)), np.array([[0.0, -30.0], [0.0, -30.0]])
    num_toxic, num_tokens = sum_blocks(
        batches, lambda batch: (batch.tags.sum(), len(batch.tags))
    )
    base_rate = num_toxic / (num_tokens + 1)
    prior = np.append(np.zeros(len(toxic_counts)), [0.0, np.log(base_rate)] * 2)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = sum_blocks(batches, partial(_loss_and_gradient, point))
        delta = point - prior
        return (
            loss + settings.penalty * delta @ delta / 2,
            gradient + settings.penalty * delta,
        )

    curvature = (
        settings.penalty
        + np.append(toxic_counts + total_counts * base_rate, [num_toxic] * 4) / 10
    )
    point, _ = minimize(objective, prior, settings.passes, 0.05, curvature)
    return point[:-4], point[-4:].reshape(2, 2)


def _loss_and_gradient(point: np.ndarray, example: _TrainingBatch) -> Sums:
    """Return the negative log-likelihood and gradient. `point` ends with the transition scores."""
    tokens, tags, _ = example
    weights = point[:-4]
    transitions = point[-4:].reshape(2, 2)
    emissions = _emissions(tokens, weights)
    inside, expected, log_partition = crf.forward_backward(
        emissions, transitions, tokens.starts
    )
    observed = crf.transition_counts(tags, tokens.starts)
    gradient = _feature_sums(tokens, inside - tags, len(weights))
    gradient[0] = 0
    loss = log_partition - emissions[tags].sum() - (observed * transitions).sum()
    return loss, np.append(gradient, expected - observed)


def _marginals(
    weights: np.ndarray, transitions: np.ndarray, tokens: Tokens
) -> list[np.ndarray]:
    """Return each token's marginal probability of being toxic, grouped by text."""
    inside = crf.forward_backward(
        _emissions(tokens, weights), transitions, tokens.starts
    ).inside
    return tokens.by_text(inside)


def _labelled_calibration_features(
    weights: np.ndarray, transitions: np.ndarray, example: _TrainingBatch
) -> Iterator[tuple[np.ndarray, int]]:
    features = map(
        _calibration_features, _marginals(weights, transitions, example.tokens)
    )
    return zip(features, example.labels, strict=True)


def _calibration_features(inside: np.ndarray) -> np.ndarray:
    """Return the peak log-odds and log density of the marginals. Neither scales with text length."""
    peak = min(inside.max(initial=1e-6), 1 - 1e-3)
    return np.log(
        [peak / (1 - peak), (inside.sum() + 1e-6) / (len(inside) + _PADDING_TOKENS)]
    )
