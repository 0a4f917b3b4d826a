"""Model evaluation and decision exports based on logged scores.

Null, NaN and infinite scores are ignored. Evaluation metrics use labels from the training table
and include every logged row, even if an applicant was scored more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode

from tabloom.functions.columns import literal_array
from tabloom.functions.decisions import apply_threshold
from tabloom.functions.losses import focal_loss, log_loss
from tabloom.functions.numeric import finite, sigmoid
from tabloom.jobs import job
from tabloom.operators import curves
from tabloom.operators.evaluation import binary_metrics, confusion_matrix
from tabloom.operators.joins import join_lookup, exclude_sample
from tabloom.operators.ranking import latest_per_key
from tabloom.plans.loans import networks
from tabloom.plans.loans.tables import (
    CLASSES,
    ID,
    LABEL,
    PREDICTION_HEADER,
    SCORE_LOG,
    TEST_TABLE,
    TRAIN_TABLE,
)
from tabloom.session import run_concurrently
from tabloom.sources.csv import read_predictions, write_predictions
from tabloom.sources.storage import resolve_location
from tabloom.sources.tables import read_tables
from tabloom.sources.versions import VersionedFolder

DECISION_KEY = ["model_name", ID]
_BY_MODEL = ["model_name"]


def filter_finite_scores(log: DataFrame) -> DataFrame:
    """Return the log entries with a finite score."""
    return log.filter(finite("logit").isNotNull())


def latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest score per model and applicant, breaking ties by highest ``score_id``."""
    return latest_per_key(log, DECISION_KEY, ["scored_at", "score_id"])


@job
def loan_binary_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's accuracy, error, precision, recall and F1 at 50% and 65% thresholds."""
    predicted = apply_threshold("logit", col("threshold_percent") / 100, logits=True)
    predictions = (
        _read_labelled_scores(spark, input_dir)
        .withColumn("threshold_percent", explode(literal_array([50, 65], "int")))
        .withColumn("predicted", predicted)
    )
    return binary_metrics(
        predictions, LABEL, "predicted", [*_BY_MODEL, "threshold_percent"]
    )


@job
def loan_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    scores = _read_labelled_scores(spark, input_dir)
    predictions = scores.withColumn("predicted", apply_threshold("logit", 0))
    return confusion_matrix(predictions, LABEL, "predicted", CLASSES, _BY_MODEL)


@job
def loan_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    # Compute the range boundaries from the log alone so that the label join runs only once.
    scores, boundaries = run_concurrently(
        spark,
        lambda: _read_labelled_scores(spark, input_dir),
        lambda: curves.score_cuts(SCORE_LOG.read(spark, input_dir), "logit"),
    )
    return curves.roc_auc(scores, LABEL, "logit", _BY_MODEL, boundaries)


@job
def loan_approx_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve to within 0.002, without ranking its rows."""
    return curves.approximate_auc(
        _read_labelled_scores(spark, input_dir), LABEL, "logit", _BY_MODEL
    )


@job
def loan_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's errors and F1 at every threshold from 10% to 89%."""
    scores = _read_labelled_scores(spark, input_dir)
    return curves.threshold_sweep(
        scores, LABEL, sigmoid("logit"), curves.FINE_GRID, _BY_MODEL
    )


@job
def loan_best_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the threshold that maximizes each model's F1, on grids with 5% and 1% steps."""
    grids = {"coarse": curves.COARSE_GRID, "fine": curves.FINE_GRID}
    scores = _read_labelled_scores(spark, input_dir)
    return curves.best_threshold(scores, LABEL, sigmoid("logit"), grids, _BY_MODEL)


@job
def loan_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's mean log loss, class-weighted log loss and focal loss."""
    focal = networks.FOCAL.loss
    return (
        _read_labelled_scores(spark, input_dir)
        .groupBy(*_BY_MODEL)
        .agg(
            count("*").alias("row_count"),
            avg(log_loss(LABEL, "logit")).alias("log_loss"),
            avg(log_loss(LABEL, "logit", networks.POSITIVE_WEIGHT)).alias(
                "weighted_log_loss"
            ),
            avg(focal_loss(LABEL, "logit", focal.alpha, focal.gamma)).alias(
                "focal_loss"
            ),
        )
    )


@job
def loan_decision_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's latest decisions for the test applicants as CSV and read them back.

    Each run publishes a new version of ``decisions``, partitioned by model. It atomically replaces
    the previous export once all of its files are written. Older versions are retained: readers use
    the highest version that contains ``_COMMITTED.json``.
    """
    location = resolve_location(spark, output_dir, "loan_decision_export")
    log, applicants = read_tables(spark, input_dir, SCORE_LOG, TEST_TABLE)
    test_scores = join_lookup(
        filter_finite_scores(log), applicants.select(ID), ID, "left_semi"
    )
    decisions = latest_scores(test_scores).withColumn(
        "predicted", apply_threshold("logit", 0)
    )
    with VersionedFolder(location / "decisions").publish() as version_dir:
        write_predictions(decisions, version_dir, PREDICTION_HEADER, _BY_MODEL)
    return read_predictions(version_dir, PREDICTION_HEADER, _BY_MODEL)


@job
def loan_unscored_applicants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return test applicants with no finite score from any model, who are missing from exports."""
    log, applicants = read_tables(spark, input_dir, SCORE_LOG, TEST_TABLE)
    return exclude_sample(applicants, filter_finite_scores(log), ID)


def _read_labelled_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    log, applicants = read_tables(spark, input_dir, SCORE_LOG, TRAIN_TABLE)
    scores = filter_finite_scores(log).select(*DECISION_KEY, "logit")
    return join_lookup(scores, applicants.select(ID, LABEL), ID, "inner")
