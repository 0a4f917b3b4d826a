"""End-to-end tests of training jobs with full settings: model quality, outputs and saved models."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabloom.plans.loans import reloaded_models, saved_models
from tabloom.plans.loans.corrections_sql import CORRECTED_APPLICANTS
from tabloom.plans.loans.features_sql import FULL_FEATURES
from tabloom.plans.loans.recipes import DERIVED_COLS
from tabloom.plans.loans.saved_models_sql import margins_query
from tabloom.plans.loans.tables import MEASURE_COLS, YES_NO_COLS
from tabloom.plans.rescoring import (
    TASKS,
    back_test_saved_pipeline,
    predict_with_saved_pipeline,
)
from tabloom.plans.trips import resumable_training
from tests.comparison import (
    assert_same_table,
    pairwise_auc,
    read_csv_folder,
    run_sql,
    values,
)


def report(output_dir, name):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def assert_predictions_match_saved_model(
    spark, task_name, scored_pdf, input_dir, output_dir
):
    task = TASKS[task_name]
    test_pdf = (
        scored_pdf[scored_pdf.split == "test"] if "split" in scored_pdf else scored_pdf
    )
    expected = sorted(test_pdf[list(task.header)].itertuples(index=False))
    written_pdf = read_csv_folder(output_dir / "predictions")
    assert list(written_pdf) == list(task.header.values())
    assert sorted(written_pdf.itertuples(index=False)) == expected
    rescored_df = predict_with_saved_pipeline(
        spark, task, str(output_dir / "model"), input_dir
    )
    assert sorted(rescored_df.select(*task.header).collect()) == expected


@pytest.fixture(scope="module")
def loan_matrix(odd_dir):
    """Return the full loan feature matrix with an intercept column, and its SQL source rows."""
    pdf = run_sql(FULL_FEATURES, odd_dir).to_pandas()
    blocks = [
        pdf[[*MEASURE_COLS, *YES_NO_COLS]],
        np.stack(pdf.dummies),
        pdf[DERIVED_COLS],
        np.ones(len(pdf)),
    ]
    return np.column_stack(blocks), pdf


def logistic_gradient(params, features, y_signed):
    sample_weights = len(y_signed) / (
        2 * np.where(y_signed > 0, (y_signed > 0).sum(), (y_signed < 0).sum())
    )
    margin_grads = (
        -sample_weights * y_signed / (1 + np.exp(y_signed * (features @ params)))
    )
    return np.append(params[:-1], 0) + 0.01 * margin_grads @ features


def svm_gradient(params, features, y_signed):
    return (
        params
        - 0.2
        * (y_signed * np.maximum(1 - y_signed * (features @ params), 0))
        @ features
    )


def test_backtest_metrics_match_written_reports(spark, odd_dir, tmp_path):
    report_df = reloaded_models.loan_reloaded_model_report(
        spark, odd_dir, str(tmp_path)
    )
    train_count = len(pd.read_parquet(f"{odd_dir}/loan_train.parquet"))
    cohort_sizes = {
        "train": train_count,
        "new": len(run_sql(CORRECTED_APPLICANTS, odd_dir)) - train_count,
    }
    assert report_df.count() == 2 * 2 * 5
    for row in report_df.where("entry = 'accuracy'").collect():
        reports_dir = tmp_path / row.model_name / "reports"
        confusion_pdf, errors_pdf = (
            read_csv_folder(reports_dir / name).query(f"cohort == '{row.cohort}'")
            for name in ("confusion_matrix", "error_percent")
        )
        assert row.support == confusion_pdf.row_count.sum() == cohort_sizes[row.cohort]
        correct_count = confusion_pdf.query("risk_flag == predicted").row_count.sum()
        assert row.f1 == pytest.approx(correct_count / row.support)
        assert row.f1 == pytest.approx(1 - errors_pdf.percent.item() / 100)

    paths = str(tmp_path / "svm/model"), f"{odd_dir}/loan_train.parquet"
    backtest_df = back_test_saved_pipeline(spark, TASKS["loan"], *paths)
    expected_df = report_df.where("model_name = 'svm' AND cohort = 'train'").select(
        *backtest_df.columns
    )
    assert_same_table(backtest_df.toArrow(), expected_df.toArrow())


def test_validation_reports_match_returned_predictions(spark, small_dir, tmp_path):
    job = saved_models.loan_saved_model_validation_job
    scored_pdf = job(spark, small_dir, str(tmp_path)).toPandas()
    expected_pdf = run_sql(
        margins_query("loan_train", "loan_logistic", "loan_svm"), small_dir
    ).to_pandas()
    joined_pdf = scored_pdf.merge(expected_pdf)
    assert (
        len(joined_pdf) == len(expected_pdf)
        and (joined_pdf.predicted == (joined_pdf.margin > 0)).all()
    )
    accuracy = (
        read_csv_folder(tmp_path / "reports/accuracy").set_index("model_name").accuracy
    )
    for name, model_pdf in scored_pdf.groupby("model_name"):
        unsampled_pdf = model_pdf[~model_pdf.sampled]
        sample_pdf = model_pdf[model_pdf.sampled]
        assert len(unsampled_pdf) == 4 * len(sample_pdf)
        assert accuracy[name] == pytest.approx(
            (unsampled_pdf.predicted == unsampled_pdf.risk_flag).mean()
        )
        written_pdf = read_csv_folder(tmp_path / f"predictions/model_name={name}")
        assert sorted(written_pdf.ProfileID) == sorted(sample_pdf.profile_id)


def run_loan_network(job, spark, input_dir, output_dir, threshold=None):
    scored_pdf = job(spark, input_dir, str(output_dir)).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert len(held_out_pdf) == 2000 and scored_pdf.probability.between(0, 1).all()
    assert pairwise_auc(held_out_pdf.risk_flag, held_out_pdf.probability) > 0.68
    assert (
        scored_pdf.predicted
        == (scored_pdf.probability > (threshold or scored_pdf.threshold))
    ).all()
    return scored_pdf, held_out_pdf


def weighted_loss(scored_pdf):
    probs = scored_pdf.probability
    return np.where(
        scored_pdf.risk_flag == 1, -7.6 * np.log(probs), -np.log1p(-probs)
    ).mean()


def test_resumed_training_matches_uninterrupted_run(spark, small_dir, folder):
    output_dir = (folder / "resumed").path
    resumed = resumable_training.trip_training_resume(
        spark, small_dir, output_dir
    ).collect()
    assert [epoch.attempt for epoch in resumed] == [1] * 10 + [2] * 15
    assert max(resumed[10].train_loss, resumed[24].train_loss) < resumed[0].train_loss
    uninterrupted = resumable_training.resume_training(
        spark, small_dir, folder / "unbroken"
    )
    for metric in ("train_loss", "held_out_loss"):
        expected = [epoch[metric] for epoch in uninterrupted.history]
        assert [epoch[metric] for epoch in resumed] == pytest.approx(expected, rel=1e-9)
    missing_input_dir = (folder / "no tables").path
    rerun_df = resumable_training.trip_training_resume(
        spark, missing_input_dir, output_dir
    )
    assert rerun_df.collect() == resumed

    model_path = f"{output_dir}/model/v000000001"
    scored_dir = (folder / "scored").path
    predictions_df = predict_with_saved_pipeline(
        spark, TASKS["trip"], model_path, small_dir, scored_dir
    )
    assert (
        predictions_df.count() + len(pd.read_parquet(f"{scored_dir}/quarantine")) == 300
    )
