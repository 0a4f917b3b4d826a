"""Tests for the reports and quarantine tables that jobs write as side outputs."""

import pandas as pd
import pytest

from tabloom.plans.ingestion import trip_csv_ingest
from tabloom.plans.loans.exploration import loan_profile_job
from tabloom.plans.loans.tables import MEASURE_COLS
from tabloom.plans.trips.exploration import trip_profile_job
from tests.comparison import read_csv_folder


@pytest.mark.parametrize(
    ("job", "table_name", "report"),
    [
        (loan_profile_job, "loan_train", "table_info"),
        (trip_profile_job, "trip_train", "train_info"),
    ],
)
def test_profile_jobs_report_shape_and_preview(
    spark, odd_dir, tmp_path, job, table_name, report
):
    job(spark, odd_dir, str(tmp_path))
    source_pdf = pd.read_parquet(f"{odd_dir}/{table_name}.parquet")
    totals = (
        read_csv_folder(tmp_path / "reports" / report).set_index("data_type").loc["all"]
    )
    assert (totals.row_count, totals.column_count) == source_pdf.shape
    preview = read_csv_folder(tmp_path / "reports/preview")
    assert list(preview.iloc[:, 0]) == sorted(source_pdf.iloc[:, 0])[:5]


def test_each_trip_line_is_either_ingested_or_quarantined(spark, odd_dir, tmp_path):
    ingested_count = trip_csv_ingest(spark, odd_dir, str(tmp_path)).count()
    lines = pd.read_parquet(f"{odd_dir}/trip_csv_lines.parquet").set_index("line_id")
    rejected = pd.read_parquet(tmp_path / "quarantine")
    assert (
        ingested_count + len(rejected)
        == ((lines.line_no > 1) & (lines.line_text != "")).sum()
    )
    assert len(rejected) > 0 and rejected.reason.notna().all()
    assert list(rejected.line_text) == list(lines.line_text[rejected.line_id])
