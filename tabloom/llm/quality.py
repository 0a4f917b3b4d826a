"""A quality classifier trained by co-training (Blum and Mitchell 1998).

One classifier uses a document's content and another its page metadata. In each round both score
all unlabelled documents, and a sample of each one's high-confidence predictions becomes
pseudo-labels for the other. Each view is then calibrated on held-out true labels, and the two
calibrated log-odds are combined into one score.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tabloom.functions.columns import literal_array
from tabloom.llm.learning import (
    LogisticModel,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
    uniform_hash,
)
from tabloom.llm.quality_views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    content_view,
    metadata_view,
)
from tabloom.llm.tasks import Record, map_rows, row_udf, utf8
from tabloom.operators.sizing import collect_bounded
from tabloom.sources.storage import work_tables

logger = logging.getLogger(__name__)

VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_FOLDS = 3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. Training uses at most `max_labelled` labelled documents.

    Per round, each view samples about `pseudo_labels` predictions with probability >= `confidence`.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    pseudo_labels: int = 500
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier of each view, and the weights that combine their log-odds."""

    views: Sequence[LogisticModel]
    combiner: LogisticModel
    pseudo_labels_used: int

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score``, the ``kept`` flag and the per-view scores for each row.

        `threshold` is inclusive. Texts are not truncated; null and blank texts score 0. A null or
        missing ``source`` or ``lang`` is treated as an ordinary category. Duplicate rows and rows
        with a null id are all scored. Empty input returns no rows; other columns are ignored.
        """
        scored = docs.select("doc_id", self._scores(docs).alias("it"))
        return scored.select(
            "doc_id",
            "it.score",
            (col("it.score") >= threshold).alias("kept"),
            *(col(f"it.{view}").alias(f"{view}_score") for view in VIEW_WIDTHS),
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self._scores(docs)["score"] >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        score_udf = row_udf(
            self._judge, "struct<score: double, content: double, metadata: double>"
        )
        return score_udf(*_input_columns(docs))

    def _judge(self, text: bytes, source: bytes, language: bytes) -> tuple[float, ...]:
        if not text.strip():
            return 0.0, 0.0, 0.0
        features = _features(text, source, language)
        log_odds = np.array(
            [model.log_odds(x) for model, x in zip(self.views, features)]
        )
        return tuple(
            sigmoid(np.append(self.combiner.log_odds(log_odds), log_odds)).tolist()
        )


class _TrainingSet(NamedTuple):
    """The feature matrix of one view, with true labels or pseudo-labels."""

    features: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on `docs`, some of which have a ``quality`` of 0 or 1 in `labels`.

    Texts are deduplicated and blank texts are dropped. Null and conflicting labels are ignored. If
    the labels contain a single class, every text gets that class; with no labels, the score is 0.5.
    """
    encoded = row_udf(_encode_views, "struct<content: binary, metadata: binary>")(
        *_input_columns(docs)
    )
    sample = sample_labelled_docs(docs, labels, "quality", settings.max_labelled)
    rows = docs.select("doc_id", xxhash64("text").alias("key"), encoded.alias("it"))
    with work_tables(docs.sparkSession, "co-training") as store:
        rows = store(rows.join(sample, "doc_id", "left").select("key", "label", "it.*"))
        rows = rows.filter(col("content").isNotNull())
        labelled = _deduplicate_texts(
            rows.filter(col("label").isNotNull()), "label"
        ).toArrow()
        labelled = labelled.sort_by(
            [("key", "ascending"), ("label", "ascending")]
        ).to_pylist()
        training_sets = {
            view: [_build_training_set(labelled, view)] for view in VIEW_WIDTHS
        }
        true_labels = training_sets["content"][0].labels

        unlabelled = rows.filter(col("label").isNull())
        for round_no in range(settings.rounds if len(set(true_labels)) == 2 else 0):
            teachers = [_fit_classifier(parts) for parts in training_sets.values()]
            pseudo_labels = _sample_pseudo_labels(
                unlabelled, teachers, true_labels.mean(), round_no, settings
            )
            for teacher_index, student_view in enumerate(reversed(VIEW_WIDTHS)):
                teacher_rows = [
                    row for row in pseudo_labels if row["teacher"] == teacher_index
                ]
                training_sets[student_view].append(
                    _build_training_set(teacher_rows, student_view)
                )
            logger.info(
                "Co-training round %d exchanged %d labels.",
                round_no + 1,
                len(pseudo_labels),
            )

    view_models, oof_log_odds = zip(
        *map(_fit_calibrated_classifier, training_sets.values()), strict=True
    )
    num_pseudo_labels = sum(
        len(part.labels) for parts in training_sets.values() for part in parts[1:]
    )
    return QualityModel(
        view_models,
        fit_logistic(np.column_stack(oof_log_odds), true_labels),
        num_pseudo_labels,
    )


def _input_columns(docs: DataFrame) -> list[Column]:
    names = ("text", "source", "lang")
    return [utf8(name if name in docs.columns else lit(None)) for name in names]


def _features(
    text: bytes, source: bytes, language: bytes
) -> tuple[np.ndarray, np.ndarray]:
    return content_view(text), metadata_view(text, source, language)


def _encode_views(
    text: bytes, source: bytes, language: bytes
) -> tuple[bytes, ...] | None:
    if not text.strip():
        return None
    return tuple(view.tobytes() for view in _features(text, source, language))


def _decode_view(rows: Sequence[Record], view: str) -> np.ndarray:
    packed = np.frombuffer(b"".join(row[view] for row in rows), np.float16)
    return packed.reshape(-1, VIEW_WIDTHS[view]).astype(np.float32)


def _build_training_set(rows: Sequence[Record], view: str) -> _TrainingSet:
    return _TrainingSet(
        _decode_view(rows, view), np.array([row["label"] for row in rows], float)
    )


def _fit_classifier(parts: Sequence[_TrainingSet]) -> LogisticModel:
    return fit_logistic(*map(np.concatenate, zip(*parts, strict=True)), _L2_PENALTY)


def _deduplicate_texts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("key", *keys).agg(
        *(F.min(view).alias(view) for view in VIEW_WIDTHS)
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    teachers: Sequence[LogisticModel],
    positive_rate: float,
    round_no: int,
    settings: CoTrainingSettings,
) -> list[Record]:
    """Resample each ``teacher``'s confident predictions, matching the labelled class ratio."""
    predict = partial(_predict_pseudo_labels, teachers, settings.confidence)
    schema = "key bigint, teacher int, label int, content binary, metadata binary"
    predictions = map_rows(unlabelled, predict, schema)
    stratum = 2 * col("teacher") + col("label")
    counts = dict(predictions.groupBy(stratum).count().collect())
    class_priors = (1 - positive_rate, positive_rate) * len(VIEW_WIDTHS)
    fractions = [
        settings.pseudo_labels * prior / counts.get(i, 1)
        for i, prior in enumerate(class_priors)
    ]

    sample_hash = uniform_hash("key", "teacher", lit(round_no))
    is_sampled = sample_hash < literal_array(fractions, "double")[stratum]
    sampled = _deduplicate_texts(predictions.filter(is_sampled), "teacher", "label")
    rows = collect_bounded(sampled, 4 * settings.pseudo_labels + 100, "pseudo-labels")
    return [row.asDict() for row in sorted(rows)]


def _predict_pseudo_labels(
    teachers: Sequence[LogisticModel], confidence: float, rows: Iterator[Record]
) -> Iterator[tuple]:
    for batch in batched(rows, 256):
        for teacher_index, (teacher, view) in enumerate(
            zip(teachers, VIEW_WIDTHS, strict=True)
        ):
            probabilities = sigmoid(
                teacher.log_odds(_decode_view(batch, view))
            ).tolist()
            for row, prob in zip(batch, probabilities, strict=True):
                if max(prob, 1 - prob) >= confidence:
                    yield row["key"], teacher_index, round(prob), row["content"], row[
                        "metadata"
                    ]


def _fit_calibrated_classifier(
    parts: Sequence[_TrainingSet],
) -> tuple[LogisticModel, np.ndarray]:
    """Return a view's Platt-scaled classifier and its calibrated out-of-fold log-odds."""
    (features, labels), *pseudo_labelled = parts
    folds = np.arange(len(labels)) % _FOLDS
    oof_log_odds = np.zeros((len(labels), 1))
    for fold in range(_FOLDS):
        model = _fit_classifier(
            [
                _TrainingSet(features[folds != fold], labels[folds != fold]),
                *pseudo_labelled,
            ]
        )
        oof_log_odds[folds == fold, 0] = model.log_odds(features[folds == fold])
    calibrator = fit_logistic(oof_log_odds, labels)
    model = _fit_classifier(parts)
    (slope,) = calibrator.weights
    calibrated = LogisticModel(
        slope * model.weights, slope * model.intercept + calibrator.intercept
    )
    return calibrated, calibrator.log_odds(oof_log_odds)
