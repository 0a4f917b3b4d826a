"""Tests for mutual information estimators, checked against a brute-force reference."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array

from tabloom.operators import neighbours
from tabloom.operators.information import binned_mutual_information
from tabloom.plans.loans.exploration import loan_mutual_information_neighbours


def digamma(count):
    return math.fsum(1 / k for k in range(1, count)) - np.euler_gamma


def brute_force_mutual_information(points, k=3):
    """Compute the k-NN mutual information estimate from all exact pairwise distances."""
    positions = [
        int((Fraction(p.position) + Fraction(p.residue)) * 2**200) for p in points
    ]
    labels = [point.label for point in points]
    terms = []
    for position, label in zip(positions, labels, strict=True):
        distances = [abs(other - position) for other in positions]
        radius = sorted(
            d for d, other in zip(distances, labels, strict=True) if other == label
        )[k]
        terms.append(
            digamma(labels.count(label)) + digamma(sum(d < radius for d in distances))
        )
    return max(0.0, digamma(len(points)) + digamma(k) - np.mean(terms))


@pytest.mark.parametrize("segment_size", [45, 10**6])
def test_knn_estimate_matches_brute_force_for_any_segment_size(
    spark, monkeypatch, segment_size
):
    monkeypatch.setattr(neighbours, "POINTS_PER_SEGMENT", segment_size)
    rng = np.random.default_rng(2)
    label = rng.choice(3, 400, p=[0.7, 0.26, 0.04])
    columns = {
        "noisy": label + rng.normal(size=400),
        "dummy": (rng.random(400) < 0.2 + 0.4 * label).astype(float),
        "separated": 10.0 * label + rng.random(400),
        "large_ties": 1e9 + rng.binomial(4, 0.2 + 0.3 * label),
        "with_gaps": np.where(
            rng.random(400) < 0.3, np.nan, label + rng.random(400) * 2
        ),
    }
    df = spark.createDataFrame(pd.DataFrame({"id": range(400), "y": label, **columns}))
    features = array(*columns)

    actual = neighbours.knn_mutual_information(
        df, features, list(columns), "y", "id"
    ).collect()
    points = neighbours.build_jittered_points(df, features, "y", "id").collect()
    assert len(actual) == len(columns)
    for name, row_count, mi in actual:
        column_points = [
            point for point in points if point.column_no == list(columns).index(name)
        ]
        assert row_count == len(column_points)
        assert (
            0
            < mi
            == pytest.approx(brute_force_mutual_information(column_points), abs=1e-10)
        )


def test_knn_estimate_requires_four_rows_per_class(table):
    rows = [
        (n, int(n < 4), [float(n), float(n) if n else None, None]) for n in range(12)
    ]
    df = table("id int, y int, x array<double>", rows)
    actual = neighbours.knn_mutual_information(
        df, "x", ["four", "three", "none"], "y", "id"
    )
    summary = {name: (count, mi is None) for name, count, mi in actual.collect()}
    assert summary == {"four": (12, False), "three": (11, True), "none": (0, True)}


def test_binning_is_invariant_to_monotonic_transform(spark):
    df = spark.range(1000).selectExpr(
        "int(id < 500) AS y",
        "double(id) AS x",
        "exp(id / 9) AS bent",
        "string(id % 2) AS parity",
    )
    rows = binned_mutual_information(df, ["x", "bent"], ["parity"], "y").collect()
    actual = {row.column_name: row[1:] for row in rows}
    assert actual["x"] == pytest.approx((10, math.log(2)))
    assert actual["bent"] == pytest.approx(actual["x"])
    assert actual["parity"] == pytest.approx((2, 0), abs=1e-12)


def test_constant_column_has_zero_mutual_information(spark):
    df = spark.range(1000).selectExpr(
        "int(id < 117) AS y", "0.1d AS x", "string(NULL) AS t"
    )
    assert set(binned_mutual_information(df, ["x"], ["t"], "y").collect()) == {
        ("x", 1, 0),
        ("t", 1, 0),
    }


def test_loan_features_are_ranked_by_mutual_information(spark, odd_dir):
    ranked = (
        loan_mutual_information_neighbours(spark, odd_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(ranked.place) == list(range(1, len(ranked) + 1))
    assert (
        ranked.information.is_monotonic_decreasing
        and ranked.information.between(0, 0.1).all()
    )
    assert list(ranked.in_top) == list(ranked.place <= 15)
    assert {"trust_metric", "work_category_a.b", "work_category_Salaried "} <= set(
        ranked.feature
    )
