"""Scoring and back-testing with the imported loan default models, without any fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.features.vectors import FEATURES
from tabloom.functions.decisions import apply_threshold
from tabloom.jobs import job
from tabloom.models.imported import load_inputs, load_models
from tabloom.models.scoring import score_with_models
from tabloom.operators.evaluation import (
    binary_metrics,
    classification_report,
    confusion_matrix,
)
from tabloom.operators.sizing import spread
from tabloom.operators.splits import sample_exact
from tabloom.plans.loans.networks import STRICT_THRESHOLD
from tabloom.plans.loans.recipes import add_affordability
from tabloom.plans.loans.tables import (
    CLASSES,
    ID,
    LABEL,
    PREDICTION_HEADER,
    TEST_TABLE,
    TRAIN_TABLE,
)
from tabloom.sources.csv import write_predictions
from tabloom.sources.outputs import JobOutput

TASK = "loan"
LOGISTIC = "loan_logistic"
SVM = "loan_svm"
NETWORK = "loan_network"
_BY_MODEL = ["model_name"]


def score_applications(
    applications_df: DataFrame,
    model_dir: str,
    model_names: list[str],
    output_cols: list[str],
) -> DataFrame:
    """Score a batch or streaming DataFrame of raw applications.

    Returns one row per application and model, including `output_cols`.
    """
    preprocessor, models = load_models(
        applications_df.sparkSession, model_dir, TASK, model_names
    )
    return score_with_models(
        preprocessor.transform(add_affordability(applications_df)), models, output_cols
    )


@job
def loan_saved_feature_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transform each test application into the scaled feature vector the saved models expect."""
    applications_df = add_affordability(TEST_TABLE.read(spark, input_dir))
    return (
        load_inputs(spark, input_dir, TASK)
        .transform(applications_df)
        .select(ID, FEATURES)
    )


@job
def loan_linear_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every test applicant with the saved logistic regression and SVM models."""
    output_cols = ["margin", "probability", "predicted"]
    applications_df = TEST_TABLE.read(spark, input_dir)
    scored_df = score_applications(
        applications_df, input_dir, [LOGISTIC, SVM], output_cols
    )
    return scored_df.select("model_name", ID, *output_cols)


@job
def loan_network_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every test applicant with the saved neural network at thresholds 0.5 and 0.65."""
    output_cols = ["logit", "probability", "predicted"]
    applications_df = spread(TEST_TABLE.read(spark, input_dir))
    scored_df = score_applications(applications_df, input_dir, [NETWORK], output_cols)
    strict_prediction = apply_threshold("probability", STRICT_THRESHOLD).alias(
        "predicted_strict"
    )
    return scored_df.select(ID, *output_cols, strict_prediction)


@job
def loan_saved_model_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a classification report for the three saved models on all labelled applicants."""
    applicants_df = spread(TRAIN_TABLE.read(spark, input_dir))
    scored_df = score_applications(
        applicants_df, input_dir, [LOGISTIC, SVM, NETWORK], ["predicted"]
    )
    return classification_report(scored_df, LABEL, "predicted", CLASSES, _BY_MODEL)


@job
def loan_saved_model_validation_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved linear models on 80% of the labelled applicants and predict the rest.

    Writes the accuracy, confusion matrix and classification report for the 80% under ``reports``.
    For the 20% sample, writes predicted class counts and one ``predictions`` directory per model.
    """
    output = JobOutput.create(spark, output_dir, "loan_saved_model_validation_job")
    applicants_df = sample_exact(TRAIN_TABLE.read(spark, input_dir), ID)
    scored_df = score_applications(
        applicants_df, input_dir, [LOGISTIC, SVM], ["predicted"]
    )
    scored_df = output.table(
        "scores", scored_df.select("model_name", ID, "sampled", LABEL, "predicted")
    )

    sample_df = scored_df.filter("sampled")
    validation_df = scored_df.filter("not sampled")
    output.reports(
        accuracy=lambda: binary_metrics(validation_df, LABEL, "predicted", _BY_MODEL),
        confusion_matrix=lambda: confusion_matrix(
            validation_df, LABEL, "predicted", CLASSES, _BY_MODEL
        ),
        class_scores=lambda: classification_report(
            validation_df, LABEL, "predicted", CLASSES, _BY_MODEL
        ),
        predicted_classes=lambda: sample_df.groupBy(*_BY_MODEL, "predicted").count(),
    )
    write_predictions(sample_df, output.predictions, PREDICTION_HEADER, _BY_MODEL)
    return scored_df
