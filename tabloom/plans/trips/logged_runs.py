"""Evaluate past training runs from the logits logged per holdout trip and epoch.

A log row is included if it has three finite logits and its trip is labelled. Duplicate log rows
are all counted, but duplicates in the training table do not fan out the join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    min_by,
    struct,
)

from tabloom.functions.decisions import argmax_class
from tabloom.functions.losses import cross_entropy
from tabloom.functions.metrics import accuracy, f1_weighted
from tabloom.functions.numeric import finite
from tabloom.jobs import job
from tabloom.operators.columns import drop_unlabelled
from tabloom.operators.evaluation import classification_report, confusion_matrix
from tabloom.operators.joins import join_lookup
from tabloom.operators.stopping import apply_stopping_rule
from tabloom.plans.trips import networks
from tabloom.plans.trips.tables import CLASSES, ID, LABEL, SCORE_LOG, TRAIN_TABLE
from tabloom.sources.tables import read_tables

_RUN = "run_name"
_EPOCH = "epoch_no"
_BY_EPOCH = [_RUN, _EPOCH]


@job
def trip_epoch_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1, and plain and label-smoothed cross-entropy per epoch."""
    loss = cross_entropy(LABEL, "logits", len(CLASSES))
    smoothed_loss = cross_entropy(
        LABEL, "logits", len(CLASSES), networks.ENGINEERED.loss.smoothing
    )
    return (
        _read_labelled_scores(spark, input_dir)
        .groupBy(*_BY_EPOCH)
        .agg(
            count("*").alias("row_count"),
            accuracy(LABEL, "predicted").alias("accuracy"),
            f1_weighted(LABEL, "predicted", CLASSES).alias("weighted_f1"),
            avg(loss).alias("cross_entropy"),
            avg(smoothed_loss).alias("smoothed_cross_entropy"),
        )
    )


@job
def trip_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-class and aggregate precision, recall and F1 for each run's last epoch."""
    scores = _read_labelled_scores(spark, input_dir)
    return (
        classification_report(scores, LABEL, "predicted", by=_BY_EPOCH)
        .withColumn("last_epoch", F.max(_EPOCH).over(Window.partitionBy(_RUN)))
        .filter(col(_EPOCH) == col("last_epoch"))
        .select(_RUN, "entry", _EPOCH, "precision", "recall", "f1", "support")
    )


@job
def trip_early_stopping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay learning rate halving and early stopping for each run, and flag its best epoch."""
    epoch_metrics = (
        _read_labelled_scores(spark, input_dir)
        .groupBy(*_BY_EPOCH)
        .agg(f1_weighted(LABEL, "predicted", CLASSES).alias("weighted_f1"))
    )
    return apply_stopping_rule(
        epoch_metrics,
        _RUN,
        _EPOCH,
        replace(networks.ON_WEIGHTED_F1, metric="weighted_f1"),
    )


@job
def trip_best_epoch_confusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run's earliest epoch with the best weighted F1."""
    scores = _read_labelled_scores(spark, input_dir)
    confusion_counts = confusion_matrix(scores, LABEL, "predicted", CLASSES, _BY_EPOCH)
    epoch_metrics = confusion_counts.groupBy(*_BY_EPOCH).agg(
        f1_weighted(LABEL, "predicted", CLASSES, rows="row_count").alias("f1"),
        collect_list(struct(LABEL, "predicted", _EPOCH, "row_count")).alias("cells"),
    )
    return (
        epoch_metrics.withColumn("best_f1", F.max("f1").over(Window.partitionBy(_RUN)))
        .filter(col("f1") >= col("best_f1") - networks.F1_TOLERANCE)
        .groupBy(_RUN)
        .agg(min_by("cells", _EPOCH).alias("cells"))
        .select(_RUN, inline("cells"))
    )


def _read_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    score_log, trips = read_tables(spark, input_dir, SCORE_LOG, TRAIN_TABLE)
    has_valid_logits = array_size("logits") == len(CLASSES)
    for class_index in CLASSES:
        has_valid_logits &= finite(get("logits", class_index)).isNotNull()
    scores = score_log.filter(has_valid_logits).withColumn(
        "predicted", argmax_class("logits")
    )
    labels = drop_unlabelled(trips, LABEL).select(ID, LABEL).distinct()
    return join_lookup(scores, labels, ID, "inner")
