"""Test the corpus jobs and the pipeline on the sample tables."""

import pytest

import corpus_pipeline
from tabloom.llm import jobs, jobs_sql
from tabloom.llm.__main__ import main
from tabloom.llm.decontamination import find_benchmark_text
from tabloom.llm.near_duplicates import near_duplicate_groups
from tabloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.contamination_report, jobs_sql.CONTAMINATION_BY_DOCUMENT),
        (jobs.duplicate_groups, jobs_sql.DUPLICATE_COMPONENTS),
    ],
    ids=["contamination", "duplicates"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    assert_matches_sql(job(spark, medium_dir), statement, medium_dir)


@pytest.mark.slow
def test_toxicity_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = jobs.toxicity_scores(spark, medium_dir).join(
        LABELS.read(spark, medium_dir), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) / len(rows) > 0.95


@pytest.mark.slow
def test_pipeline_outputs_clean_deduplicated_sharded_documents(spark, medium_dir):
    result = corpus_pipeline.run(spark, medium_dir)
    assert result.columns == [*DOCUMENTS.columns, "shard", "slot"]
    assert (
        700 < result.count() == result.select("shard", "slot").distinct().count() < 850
    )
    assert (
        result.join(LABELS.read(spark, medium_dir), "doc_id")
        .filter("quality = 0")
        .isEmpty()
    )
    assert near_duplicate_groups(result).filter("NOT kept").isEmpty()
    items = BENCHMARK.read(spark, medium_dir)
    assert find_benchmark_text(result, items).filter("n_hit > 0").isEmpty()


@pytest.mark.parametrize(("number", "kept"), list(enumerate([None, 8, 10, 10, 10])))
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, small_dir, odd_docs, folder, number, kept
):
    _, stage = corpus_pipeline.STAGES[number]
    result = (folder / "result").write_table(stage(spark, odd_docs, small_dir))
    assert sorted(result.columns) == sorted(odd_docs.columns)
    assert result.count() == kept if kept else result.filter("doc_id < 4").isEmpty()
    assert stage(spark, odd_docs.limit(0), small_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "rows"), [("chat_records", 20), ("document_fingerprints", 200)]
)
def test_cli_writes_job_output(spark, small_dir, tmp_path, capsys, job, rows):
    output = str(tmp_path / "result")
    assert main([job, "--input", str(tmp_path), "--output", output]) == 1
    assert "is at neither" in capsys.readouterr().err
    assert main([job, "--input", small_dir, "--output", output]) == 0
    assert spark.read.parquet(output).count() == rows
