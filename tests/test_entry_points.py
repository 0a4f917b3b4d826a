"""Tests for the CLI, session helpers and the jobs' physical plans."""

import json
import re
from types import SimpleNamespace

import pandas as pd
import pytest

from tabloom.cli import main
from tabloom.errors import InputError
from tabloom.plans.loans.logged_scores import loan_roc_auc
from tabloom.plans.trips.exploration import trip_top_spending_levels
from tabloom.session import run_concurrently, get_checkpoint_dir
from tests.comparison import get_physical_plan


def test_list_describes_batch_and_streaming_jobs(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert (
        "loan_roc_auc\n    Compute" in listing
        and "stream_trip_target_encoding" in listing
    )


@pytest.mark.parametrize("job", ["class_balance"])
def test_run_writes_result(spark, small_dir, tmp_path, job):
    assert main(["run", job, "--input", small_dir, "--output", str(tmp_path)]) == 0
    assert len(pd.read_parquet(tmp_path / "result/v000000001")) >= 5


def test_invalid_input_prints_error_and_exits_nonzero(
    spark, small_dir, tmp_path, capsys
):
    path_args = ["--input", small_dir, "--output", str(tmp_path / "out")]
    assert main(["predict", "loan", "--model", str(tmp_path), *path_args]) == 1
    assert "no saved pipeline" in capsys.readouterr().err


def test_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert set(
        re.findall(
            "ReadSchema: (.*)", get_physical_plan(loan_roc_auc(spark, small_dir))
        )
    ) == {
        "struct<model_name:string,profile_id:string,logit:double>",
        "struct<profile_id:string,risk_flag:int>",
    }
    plan = get_physical_plan(trip_top_spending_levels(spark, small_dir))
    assert (
        "PushedFilters: [IsNotNull(spend_category)]" in plan and "trip_id" not in plan
    )


def test_exact_auc_shuffles_scored_rows_once(spark, small_dir):
    nodes = get_physical_plan(loan_roc_auc(spark, small_dir)).split("\n\n")[1:]
    partial_sum_index = next(
        i for i, node in enumerate(nodes) if "partial_sum(wins" in node
    )
    assert sum(") Exchange" in node for node in nodes[:partial_sum_index]) == 1
