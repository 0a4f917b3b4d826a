"""Tests for CSV I/O, delivery ingestion and versioned tables. All malformed input is synthetic."""

import csv
import io
from datetime import UTC, datetime
from functools import partial

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from tabloom.errors import InputError
from tabloom.functions.fields import NULL_TOKENS
from tabloom.operators.ranking import latest_per_key
from tabloom.plans.ingestion import loan_csv_ingest
from tabloom.plans.ingestion_sql import LOAN_RECORDS
from tabloom.plans.loans import corrections
from tabloom.plans.loans import tables as loans
from tabloom.plans.loans.corrections_sql import CORRECTED_APPLICANTS
from tabloom.plans.loans.logged_scores import loan_decision_export
from tabloom.plans.loans.logged_scores_sql import TEST_DECISIONS
from tabloom.sources import deliveries
from tabloom.sources.csv import read_csv, read_predictions, write_predictions
from tabloom.sources.outputs import JobOutput
from tabloom.sources.tables import Table
from tabloom.sources.versions import KeyedTable, StoredTable
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    read_csv_folder,
    values,
)
from tests.odd_tables import write_csv_files

NOTE_TABLE = Table("notes", {"id": "int", "a": "string", "b": "string", "y": "int"})
NOTE_DELIVERY = deliveries.Delivery(
    "notes", NOTE_TABLE, "id", "y", classes=[0], label_required=False
)


def lines_table(table, lines):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in deliveries.LINE_TYPES.items()
    )
    exported_at = datetime(2025, 1, 1, tzinfo=UTC)
    return table(
        schema, [(n, "f.csv", n, exported_at, line) for n, line in enumerate(lines, 1)]
    )


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('n,x,a.b,none\n1,2,7,\nNA,inf,"Nan, ""q""",null\n')
    df = read_csv(spark, str(path))
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("a.b", "string"),
        ("none", "double"),
    ]
    assert df.collect() == [(1, 2, "7", None), (None, float("inf"), 'Nan, "q"', None)]
    with pytest.raises(PySparkException, match="a.b is not of type int"):
        read_csv(spark, str(path), StructType().add("a.b", "integer")).collect()


def test_table_read_from_csv_matches_parquet(spark, small_dir, tmp_path):
    train_pdf = pd.read_parquet(f"{small_dir}/loan_train.parquet")
    train_pdf.set_axis(loans.TRAIN_TABLE.header, axis=1).to_csv(
        tmp_path / "loan_train.csv", index=False
    )
    expected_df = loans.TRAIN_TABLE.read(spark, small_dir).replace(float("nan"), None)
    assert_same_table(
        loans.TRAIN_TABLE.read(spark, str(tmp_path)).toArrow(), expected_df.toArrow()
    )


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="loan_train is at neither"):
        loans.TRAIN_TABLE.read(spark, str(tmp_path))
    with pytest.raises(InputError, match="no deliveries"):
        loan_csv_ingest(spark, str(tmp_path))
    pd.DataFrame({"profile_id": ["a"]}).to_parquet(tmp_path / "loan_train.parquet")
    with pytest.raises(InputError, match="lacks the column.*risk_flag"):
        loans.TRAIN_TABLE.read(spark, str(tmp_path))


def test_predictions_round_trip_preserves_edge_case_ids(table, folder):
    rows = [
        (text, 1)
        for text in ["", " pad ", "NA", 'a,"b"', "x\\", "two\nlines", "#1", "é"]
    ]
    header = {"id": "Id", "p": "Class"}
    write_predictions(table("id string, p int", rows), folder / "out", header)
    assert sorted(read_predictions(folder / "out", header).collect()) == sorted(rows)


SPECIAL_CHARACTERS = " ,\"\\#'a\t\x00é" + chr(0xFFFF)
FIELD_STRATEGY = st.text(SPECIAL_CHARACTERS, max_size=5) | st.sampled_from(NULL_TOKENS)


@given(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), min_size=20, max_size=40),
    st.booleans(),
)
@example([("," * 30_000, "a" + chr(0xFFFF) + "b"), ("next", "line")], False)
def test_well_formed_csv_lines_round_trip(table, pairs, quote_all):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    )
    writer.writerows([NOTE_DELIVERY.table.header, *((1, *pair, 0) for pair in pairs)])
    parsed_df = deliveries.parse_lines(
        lines_table(table, buffer.getvalue().splitlines()), NOTE_DELIVERY
    )
    expected = [
        tuple(None if field in NULL_TOKENS else field for field in pair)
        for pair in pairs
    ]
    assert (
        deliveries.get_valid_records(parsed_df).select("a", "b").collect() == expected
    )


def test_rejected_lines_include_reason(table):
    expected_reasons = {
        "1,a,b": "not 4 fields",
        "1,a,b,0,": "not 4 fields",
        " ": "not 4 fields",
        **{"," * num_commas: "not 4 fields" for num_commas in (20_479, 20_480, 30_000)},
        "52k,a,b,0": "unreadable number in id",
        "3000000000,a,b,0": "unreadable number in id",
        "NA,a,b,0": "missing id",
        "1,a,b,7": "impossible y",
    }
    parsed_df = deliveries.parse_lines(
        lines_table(table, ["id,a,b,y", "", "1,a,b,", *expected_reasons]), NOTE_DELIVERY
    )
    rejected_df = deliveries.get_rejected_lines(parsed_df)
    assert dict(rejected_df.select("line_text", "reason").collect()) == expected_reasons
    assert deliveries.get_valid_records(parsed_df).count() == 1


def test_csv_file_ingestion_matches_landing_table_ingestion(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2048")
    lines_pdf = pd.read_parquet(f"{small_dir}/loan_csv_lines.parquet")
    write_csv_files(lines_pdf, tmp_path / "loan_csv")
    records_df = loan_csv_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(records_df, LOAN_RECORDS, small_dir)
    skipped_count = ((lines_pdf.line_no == 1) | (lines_pdf.line_text == "")).sum()
    rejected_pdf = pd.read_parquet(tmp_path / "out/quarantine")
    assert records_df.count() + len(rejected_pdf) + skipped_count == len(lines_pdf)

    file_lines_df = deliveries.read_lines(spark, str(tmp_path), loans.DELIVERY)
    sorted_df = file_lines_df.orderBy("file_name", "line_id")
    assert values(sorted_df) == list(
        lines_pdf.sort_values(["file_name", "line_no"]).line_text
    )

    (tmp_path / "loan_csv/other.csv").write_text("Id,Amount\n1,2\n")
    with pytest.raises(InputError, match="header in other.csv"):
        loan_csv_ingest(spark, str(tmp_path))


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    header = loans.DELIVERY.header_line
    csv_dir = tmp_path / "loan_csv"
    csv_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (csv_dir / name).write_text(f"{header}\nid{',' * 17}0\n{header}\n")
    assert loan_csv_ingest(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    assert list(pd.read_parquet(tmp_path / "out/quarantine").line_text) == [header] * 2

    (csv_dir / "c.csv").write_text(f"Exported on Monday\n{header}\n")
    with pytest.raises(InputError, match="header in c.csv"):
        loan_csv_ingest(spark, str(tmp_path))


def test_non_empty_output_dir_is_rejected_and_preserved(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("earlier result")
    with pytest.raises(InputError, match="already holds files"):
        JobOutput.create(spark, str(tmp_path), "job")
    assert (tmp_path / "keep.txt").exists()


def test_append_is_atomic_and_idempotent(spark, table, folder):
    stored_table = StoredTable(folder)
    stored_table.append(table("id bigint", [1]), batch_id=0)
    with pytest.raises(Exception, match="lost"):
        stored_table.append(
            spark.range(9).where(assert_true(col("id") < 8, "lost").isNull()), 1
        )
    assert values(stored_table.read()) == [1]
    for _ in range(2):
        stored_table.append(table("id bigint", [2]), batch_id=1)
    assert sorted(values(stored_table.read())) == [1, 2]


def test_compaction_preserves_merge_results(table, folder):
    deduplicate = partial(latest_per_key, keys=["k"], version=["at"])
    keyed_table = KeyedTable(folder, ["k"], deduplicate, compact_after=2)
    expected = {}
    for key, timestamp in [("a", 5), ("b", 1), ("a", 3), ("b", 2), ("c", 0)]:
        keyed_table.merge(table("k string, at int", [(key, timestamp)] * 2))
        expected[key] = max(timestamp, expected.get(key, timestamp))
        assert sorted(keyed_table.read().collect()) == sorted(expected.items())
    snapshot_flags = [
        version.facts["is_snapshot"] for version in keyed_table.newest_first()
    ]
    assert snapshot_flags == [False, False, True, False, False, False]


def test_merge_rewrites_only_affected_buckets_and_read_scans_once(
    spark, folder, tmp_path
):
    deduplicate = partial(latest_per_key, keys=["id"], version=["at"])
    keyed_table = KeyedTable(folder, ["id"], deduplicate, compact_after=0, buckets=8)
    keyed_table.replace(spark.range(200).withColumn("at", lit(0)))
    keyed_table.merge(spark.range(7, 8).withColumn("at", lit(1)))
    assert len(list(tmp_path.glob(f"{keyed_table.latest().folder.name}/*=*"))) == 1
    assert sorted(keyed_table.read().collect()) == [
        (key, int(key == 7)) for key in range(200)
    ]
    plan = get_physical_plan(keyed_table.read())
    assert plan.count("ReadSchema") == 1 and "Exchange" not in plan


def test_correction_upserts_are_order_independent_and_idempotent(
    spark, small_dir, folder
):
    lines_df = deliveries.read_lines(spark, small_dir, loans.DELIVERY)
    latest_export = lines_df.agg(F.max("exported_at")).first()[0]
    corrections.initialize_applicant_table(
        loans.TRAIN_TABLE.read(spark, small_dir), folder
    )
    for predicate in (
        col("exported_at") == latest_export,
        col("exported_at") < latest_export,
    ):
        corrections.upsert_deliveries(lines_df.where(predicate), folder)
    incremental_result = corrections.applicant_table(folder).read().toArrow()

    rerun_df = corrections.loan_delivery_upsert(spark, small_dir, folder.path)
    assert_matches_sql(rerun_df, CORRECTED_APPLICANTS, small_dir)
    assert_same_table(
        corrections.applicant_table(folder).read().toArrow(), incremental_result
    )


def test_reruns_skip_applied_files_and_quarantine_each_line_once(
    spark, small_dir, tmp_path
):
    original_append = StoredTable.append

    def fail_on_applied_files(stored_table, *args):
        if stored_table.location.name == "applied_files":
            raise OSError("simulated crash")
        original_append(stored_table, *args)

    run_upsert = partial(
        corrections.loan_delivery_upsert, spark, small_dir, str(tmp_path)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="simulated"
    ):
        patch.setattr(StoredTable, "append", fail_on_applied_files)
        run_upsert()
    run_upsert()
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(run_upsert(), CORRECTED_APPLICANTS, small_dir)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    rejected_pdf = pd.read_parquet(tmp_path / "quarantine")
    assert len(rejected_pdf) > 0 and rejected_pdf.line_id.is_unique


def test_second_export_adds_version_and_preserves_first(
    spark, odd_dir, small_dir, tmp_path
):
    first_df = loan_decision_export(spark, odd_dir, str(tmp_path))
    second_df = loan_decision_export(spark, small_dir, str(tmp_path))
    assert_matches_sql(second_df, TEST_DECISIONS, small_dir)
    for version_dir, df in zip(
        sorted(tmp_path.glob("decisions/v*")), (first_df, second_df), strict=True
    ):
        written_pdf = pd.concat(map(read_csv_folder, version_dir.glob("model_name=*")))
        assert list(written_pdf) == ["ProfileID", "RiskFlag"]
        expected = sorted(row[1:] for row in df.collect())
        assert sorted(written_pdf.itertuples(index=False)) == expected
