"""Prediction and back-testing with a pipeline saved by any training job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabloom.errors import InputError
from tabloom.features.persistence import load_pipeline
from tabloom.features.stages import Screen
from tabloom.functions.metrics import error_percent
from tabloom.operators.columns import drop_unlabelled
from tabloom.operators.evaluation import classification_report, confusion_matrix
from tabloom.operators.sizing import spread
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips
from tabloom.session import limit_codegen_method_size
from tabloom.sources.csv import write_predictions
from tabloom.sources.outputs import JobOutput
from tabloom.sources.storage import Location
from tabloom.sources.tables import Table

_SCORE_COLUMNS = ("margin", "logit", "logits", "probability")


class Task(NamedTuple):
    """A prediction task's test table, output CSV header, labelled table, label and classes."""

    table: Table
    header: dict[str, str]
    labelled_table: Table
    label: str
    classes: Sequence[int]


TASKS = {
    name: Task(
        module.TEST_TABLE,
        module.PREDICTION_HEADER,
        module.TRAIN_TABLE,
        module.LABEL,
        module.CLASSES,
    )
    for name, module in (("loan", loans), ("trip", trips))
}


def predict_with_saved_pipeline(
    spark: SparkSession,
    task: Task,
    model_dir: str,
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``scores`` and ``predictions`` for the task's test table, and return the scores.

    Does not require the training table. If the saved pipeline filters out rows with invalid Yes/No
    values, they are written to ``quarantine``, as in training.
    """
    output = JobOutput.create(spark, output_dir, "predictions")
    scored_df = _score(model_dir, task.table.read(spark, input_dir), output)
    id_col, prediction_col = task.header
    score_cols = [name for name in _SCORE_COLUMNS if name in scored_df.columns]
    scored_df = output.table(
        "scores", scored_df.select(id_col, *score_cols, prediction_col)
    )
    write_predictions(scored_df, output.predictions, task.header)
    return scored_df


def back_test_saved_pipeline(
    spark: SparkSession,
    task: Task,
    model_dir: str,
    table_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a saved pipeline's classification report on any labelled Parquet table for the task.

    Also writes the error percentage and confusion matrix under ``reports``. Nothing is refitted.
    """
    output = JobOutput.create(spark, output_dir, "back-test")
    if not Location(spark, table_path).exists():
        raise InputError(f"There is no labelled table at {table_path}.")
    labelled_df = task.labelled_table.conform(
        spark.read.parquet(table_path), table_path
    )
    return back_test(task, model_dir, labelled_df, output)


def back_test(
    task: Task, model_dir: str, df: DataFrame, output: JobOutput, by: Sequence[str] = ()
) -> DataFrame:
    """Back-test on a DataFrame, optionally grouping on `by`. See `back_test_saved_pipeline`."""
    eval_cols = task.label, "predicted"
    scored_df = _score(model_dir, drop_unlabelled(df, task.label), output)
    scored_df = output.table("scores", scored_df.select(*by, task.label, *task.header))
    output.reports(
        error_percent=lambda: scored_df.groupBy(*by).agg(
            error_percent(*eval_cols).alias("percent")
        ),
        confusion_matrix=lambda: confusion_matrix(
            scored_df, *eval_cols, task.classes, by
        ),
    )
    return classification_report(scored_df, *eval_cols, task.classes, by)


def _score(model_dir: str, df: DataFrame, output: JobOutput) -> DataFrame:
    limit_codegen_method_size(df.sparkSession)
    pipeline = load_pipeline(Location(df.sparkSession, model_dir))
    if isinstance(pipeline.stages[0], Screen):
        output.quarantine(pipeline.stages[0].rejected(df))
    return pipeline.transform(spread(df))
