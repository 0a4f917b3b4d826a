"""Tests that streaming results are unaffected by restarts, batch replays and out-of-order data."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabloom.errors import InputError
from tabloom.operators import joins
from tabloom.plans.loans.tables import DELIVERY, SCORE_LOG
from tabloom.sources.storage import Location
from tabloom.sources.versions import StoredTable
from tabloom.streaming import (
    fitted_statistics,
    fitted_statistics_sql,
    score_log,
    score_log_sql,
)
from tabloom.streaming.file_scoring import stream_loan_file_scoring
from tabloom.streaming.file_scoring_sql import DELIVERY_DECISIONS
from tabloom.streaming.runner import read_table_stream
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_csv_files, write_parquet_parts


def crash_after_first_write(job, spark, input_dir, output_dir):
    """Run a job and crash it after it writes its first batch, before Spark commits that batch."""
    original_write_json = Location.write_json

    def write_and_fail(location, value):
        original_write_json(location, value)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "write_json", write_and_fail)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (
            score_log.stream_loan_decision_upsert,
            "loan_scores",
            score_log_sql.CURRENT_DECISIONS,
        ),
        (
            score_log.stream_loan_daily_metrics,
            "loan_scores",
            score_log_sql.DAILY_METRICS,
        ),
        (
            fitted_statistics.stream_loan_scaler_statistics,
            "loan_train",
            fitted_statistics_sql.SCALER_STATISTICS,
        ),
        (
            fitted_statistics.stream_trip_target_encoding,
            "trip_train",
            fitted_statistics_sql.TRAINED_LEVEL_ENCODINGS,
        ),
    ],
    ids=["decisions", "daily figures", "scaler", "target encoding"],
)
def test_recovers_from_crash_with_late_data(
    spark, configure, odd_dir, tmp_path, job, source, statement
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    source_dir = tmp_path / f"{source}.parquet"
    if source != "loan_train":
        shutil.copy(f"{odd_dir}/loan_train.parquet", tmp_path)
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    midpoint = len(rows) // 2

    write_parquet_parts(rows[midpoint:], source_dir, parts=1, prefix="early")
    crash_after_first_write(job, spark, input_dir, output_dir)
    write_parquet_parts(rows[:midpoint], source_dir, parts=1, prefix="late")
    assert_matches_sql(job(spark, input_dir, output_dir), statement, odd_dir)


def test_restart_fails_when_single_file_source_has_changed(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/loan_train.parquet")
    job_dirs = str(tmp_path), str(tmp_path / "out")
    pq.write_table(rows[:500], tmp_path / "loan_train.parquet")
    for _ in range(2):
        stats_row = fitted_statistics.stream_loan_scaler_statistics(
            spark, *job_dirs
        ).first()
        assert stats_row.value_count + stats_row.missing_count == 500
    pq.write_table(rows, tmp_path / "loan_train.parquet")
    with pytest.raises(InputError, match="has changed"):
        fitted_statistics.stream_loan_scaler_statistics(spark, *job_dirs)


def test_large_label_table_is_bucketed_and_not_shuffled_per_batch(
    spark, odd_dir, monkeypatch
):
    original_labelled_counts = score_log.labelled_counts
    plans = []

    def count_and_capture_plan(scores_df, labels_df):
        counts_df = original_labelled_counts(scores_df, labels_df)
        plans.append(get_physical_plan(counts_df))
        return counts_df

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(score_log, "labelled_counts", count_and_capture_plan)
    metrics_df = score_log.stream_loan_daily_metrics(spark, odd_dir)
    assert_matches_sql(metrics_df, score_log_sql.DAILY_METRICS, odd_dir)
    assert len(plans) >= 3
    for plan in plans:
        exchanges = [node for node in plan.split("\n\n")[1:] if "Exchange" in node]
        assert "Bucketed: true" in plan and not any(
            "risk_flag" in node for node in exchanges
        )


def test_running_stream_picks_up_new_files(spark, odd_dir, tmp_path, folder):
    rows = pq.read_table(f"{odd_dir}/loan_scores.parquet")
    source_dir = tmp_path / "loan_scores.parquet"
    write_parquet_parts(rows[:300], source_dir, parts=1, prefix="early")
    write_parquet_parts(rows[300:], tmp_path / "waiting", parts=1, prefix="late")
    stream_df = read_table_stream(spark, folder.path, SCORE_LOG, folder / "out")
    query = score_log.start_decision_upsert(
        stream_df, folder / "out", interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (source_dir / "late.parquet").hardlink_to(tmp_path / "waiting/late-0.parquet")
        # The first call may return based on a file listing that started before the file existed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    decisions_df = score_log.get_decision_table(folder / "out").read()
    assert_matches_sql(decisions_df, score_log_sql.CURRENT_DECISIONS, odd_dir)


def test_stream_scores_files_exactly_once_and_fails_on_invalid_header(
    spark, small_dir, tmp_path, folder
):
    for name in ("saved_features", "saved_weights"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    lines_pdf = pd.read_parquet(f"{small_dir}/loan_csv_lines.parquet")
    is_early = lines_pdf.file_name == lines_pdf.file_name.max()
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    write_csv_files(lines_pdf[is_early], tmp_path / "loan_csv")
    crash_after_first_write(stream_loan_file_scoring, spark, input_dir, output_dir)
    write_csv_files(lines_pdf[~is_early], tmp_path / "loan_csv")
    decisions_df = stream_loan_file_scoring(spark, input_dir, output_dir)
    assert_matches_sql(decisions_df, DELIVERY_DECISIONS, small_dir)
    data_line_count = ((lines_pdf.line_no > 1) & (lines_pdf.line_text != "")).sum()
    assert (
        decisions_df.count() + StoredTable(folder / "out/quarantine").read().count()
        == data_line_count
    )

    # Synthetic file with an invalid header.
    (tmp_path / "loan_csv/other.csv").write_text(f"Id,Amount\n{DELIVERY.header_line}\n")
    with pytest.raises(StreamingQueryException, match="header in other.csv"):
        stream_loan_file_scoring(spark, input_dir, output_dir)
