"""Tests for quantiles, distinct counts, class weights and correlations against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tabloom.operators import balance, levels, profiling, quantiles
from tabloom.operators.correlation import (
    compute_correlation_matrix,
    compute_target_correlation,
)
from tabloom.plans.data_checks import approx_column_cardinality
from tabloom.plans.loans.exploration import loan_approx_quartiles
from tabloom.plans.loans.features_sql import AFFORDABILITY
from tests.comparison import run_sql, values


@given(st.lists(st.none() | st.floats() | st.integers(-2, 2).map(float), max_size=30))
@example([5e-324, 1e-323, 1.5e-323, -0.0, 0.0, 1.7e308, -1.7e308])
def test_order_statistics_match_sorted_finite_values(table, numbers):
    actual = quantiles.compute_order_statistics(
        table("x double", numbers), ["x"], range
    )["x"]
    expected = sorted(x for x in numbers if x is not None and math.isfinite(x))
    assert (actual.count, actual.values) == (len(expected), dict(enumerate(expected)))


def test_exact_quantiles_handle_clustered_and_tied_values(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "crowded": 1e9 + rng.lognormal(-8, 5, 30_001).clip(max=1e5),
            "hot": np.where(rng.random(30_001) < 0.4, 1.0, rng.normal(1, 1e-3, 30_001)),
            "negative": -rng.integers(0, 10**6, 30_001),
        }
    )
    probabilities = [0, 0.1234, 0.25, 0.5, 0.999, 1]
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pdf), list(pdf), probabilities
    )
    for name in pdf:
        np.testing.assert_allclose(
            actual[name], np.quantile(pdf[name], probabilities), rtol=1e-15
        )


def test_summary_interpolates_and_distinguishes_sample_from_population_stddev(table):
    rows = [(1, 5, None), *((x, None, None) for x in (2, 3, 10, None))]
    df = table("x int, one int, none int", rows)
    summary = {
        row.column_name: row
        for row in profiling.describe_numeric(df, df.columns).collect()
    }
    assert summary["x"][1:] == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))
    assert summary["one"][1:] == (1, 5, None, 5, 5, 5, 5, 5)
    assert summary["none"][1:] == (0, *[None] * 7)
    assert profiling.compute_column_moments(
        df, ["x"]
    ).first().deviation == pytest.approx(3.535534)


def test_table_info_counts_by_type(table):
    df = table(
        "a string, b double, c double", [("x", math.nan, 1.0), (None, math.inf, 2.0)]
    )
    by_type = profiling.table_info(profiling.profile_nulls(df))
    info = {row.data_type: row[1:] for row in by_type.collect()}
    assert info == {"string": (2, 1, 1), "double": (2, 2, 2), "all": (2, 3, 3)}


def test_distinct_values_preserve_bigint_precision(table):
    df = table(
        "n bigint, x double", [(2**60, 0.0), (2**60 + 1, -0.0), (None, math.nan)]
    )
    assert dict(profiling.count_distinct_values(df, df.columns).collect()) == {
        "n": 2,
        "x": 1,
    }
    assert set(values(profiling.distinct_values(df, "n"))) == {2**60, 2**60 + 1, None}


def test_empty_table_profile_includes_all_columns(table):
    empty = table("t string, x double", [])
    assert values(profiling.profile_nulls(empty), "row_count") == [0, 0]
    assert dict(profiling.count_distinct_values(empty, empty.columns).collect()) == {
        "t": 0,
        "x": 0,
    }
    assert values(profiling.approximate_distinct_counts(empty)) == [0, 0]
    assert tuple(levels.audit_yes_no_columns(empty, ["t"]).first()) == (
        "t",
        0,
        0,
        0,
        0,
        None,
        True,
    )
    assert tuple(compute_correlation_matrix(empty, ["x"]).first()) == (
        "x",
        "x",
        0,
        None,
    )
    assert tuple(quantiles.approximate_quantiles(empty, ["x"], [50]).first()) == (
        "x",
        50,
        0,
        None,
    )


def test_class_weights(table):
    df = table("y int", [0, 0, 0, 1, None])
    assert balance.compute_imbalance_ratio(df, "y") == 3
    assert balance.compute_imbalance_ratio(df.where("y = 0"), "y") is None
    assert values(balance.add_class_weights(df, "y")) == pytest.approx(
        [2 / 3] * 3 + [2, None]
    )
    assert values(balance.add_class_weights(df, "y", "positive")) == [1, 1, 1, 3, None]


def test_correlations_are_pairwise_complete_and_stable_for_large_offsets(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=500)
    pdf = pd.DataFrame({"a": base, "b": base + rng.normal(size=500), "flat": 0.1})
    pdf = (pdf * 1024).round() / 1024
    pdf.loc[::3, "b"] = np.nan
    pdf["flat_with_b"] = np.where(pdf.b.isna(), pdf.a, 0.25)
    df = spark.createDataFrame(pdf + 2**30).repartition(3)
    expected = pdf.corr()

    matrix = compute_correlation_matrix(df, df.columns).toPandas()
    actual = matrix.pivot(index="column_a", columns="column_b", values="correlation")
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    target_corr = (
        compute_target_correlation(df, df.columns, "b")
        .toPandas()
        .set_index("column_name")
    )
    np.testing.assert_allclose(
        target_corr.correlation[df.columns], expected.b, atol=1e-6
    )


@pytest.fixture(params=["odd_dir", "medium_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinalities_are_within_five_percent(spark, input_dir):
    estimates = approx_column_cardinality(spark, input_dir).toPandas()
    assert len(estimates) == 43
    for name, columns in estimates.groupby("table_name"):
        pdf = pd.read_parquet(f"{input_dir}/{name}.parquet").replace(
            [np.inf, -np.inf], np.nan
        )
        for column in columns.itertuples():
            exact, non_null_count = pdf[column.column_name].agg(["nunique", "count"])
            assert column.distinct_estimate <= column.value_count == non_null_count
            assert abs(column.distinct_estimate - exact) <= max(0.05 * exact, 1)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, input_dir):
    measures = run_sql(
        f"SELECT *, {AFFORDABILITY} FROM loan_train", input_dir
    ).to_pandas()
    estimates = loan_approx_quartiles(spark, input_dir).collect()
    assert len(estimates) == 39
    for name, percentile, count, estimate in estimates:
        finite_values = measures[name][np.isfinite(measures[name])]
        assert count == len(finite_values) and (finite_values == estimate).any()
        assert (finite_values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (finite_values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1
