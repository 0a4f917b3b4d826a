"""Jobs that train, save, reload and apply the linear models.

Each model has an output subdirectory named after it, containing its ``model`` and results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabloom.jobs import job
from tabloom.models.linear import fit_linear_svm, fit_logistic
from tabloom.plans.loans.corrections import winning_records
from tabloom.plans.loans.linear_jobs import Trainer, train_and_save
from tabloom.plans.loans.tables import DELIVERY, ID, TRAIN_TABLE, read_applications
from tabloom.plans.rescoring import TASKS, back_test, predict_with_saved_pipeline
from tabloom.session import run_concurrently
from tabloom.sources import deliveries
from tabloom.sources.outputs import JobOutput


@job
def loan_reloaded_model_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both linear models, then reload them to score the test applicants."""
    output = JobOutput.create(spark, output_dir, "loan_reloaded_model_scoring")

    def score(model_output: JobOutput) -> DataFrame:
        scoring_dir = (model_output.folder / "scoring").path
        return predict_with_saved_pipeline(
            spark, TASKS["loan"], model_output.model.path, input_dir, scoring_dir
        )

    return _apply_saved_models(read_applications(spark, input_dir), output, score)


@job
def loan_reloaded_model_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back-test both saved linear models on training applicants and newly ingested applicants.

    The 'new' cohort has one deduplicated record per ingested applicant not in the training table.
    """
    output = JobOutput.create(spark, output_dir, "loan_reloaded_model_report")
    train_df = TRAIN_TABLE.read(spark, input_dir)
    parsed_df = deliveries.parse_lines(
        deliveries.read_lines(spark, input_dir, DELIVERY), DELIVERY
    )
    new_df = winning_records(deliveries.get_valid_records(parsed_df)).join(
        train_df, ID, "left_anti"
    )
    new_df = output.table("new_applicants", new_df.select(*train_df.columns))
    cohorts_df = train_df.withColumn("cohort", lit("train")).union(
        new_df.select("*", lit("new"))
    )

    def evaluate(model_output: JobOutput) -> DataFrame:
        return back_test(
            TASKS["loan"],
            model_output.model.path,
            cohorts_df,
            model_output,
            by=["cohort"],
        )

    return _apply_saved_models(read_applications(spark, input_dir), output, evaluate)


def _apply_saved_models(
    applications_df: DataFrame,
    output: JobOutput,
    apply_model: Callable[[JobOutput], DataFrame],
) -> DataFrame:
    def train_and_apply(model_name: str, trainer: Trainer) -> DataFrame:
        model_output = JobOutput(output.folder / model_name)
        train_and_save(applications_df, trainer, model_output)
        return apply_model(model_output).select(
            lit(model_name).alias("model_name"), "*"
        )

    runs = partial(train_and_apply, "logistic", fit_logistic), partial(
        train_and_apply, "svm", fit_linear_svm
    )
    logistic_df, svm_df = run_concurrently(applications_df.sparkSession, *runs)
    return logistic_df.union(svm_df)
