"""Tests for column expressions on edge cases that a naive Spark implementation would mishandle."""

import math

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType

from tabloom.functions import fields, losses, metrics, numeric, text
from tabloom.functions.columns import literal_array
from tabloom.functions.decisions import apply_threshold, argmax_class
from tests.comparison import get_physical_plan, values

NAN, INF = math.nan, math.inf


def test_finite_and_clip_preserve_nulls(table):
    df = table("x double", [NAN, INF, -INF, None, 6000.0, -6000.0, 7.0])
    clipped = df.select(numeric.clip(numeric.finite("x"), -5000, 5000))
    assert values(clipped) == [None, None, None, None, 5000, -5000, 7]


def test_ratio_is_null_where_division_is_undefined(table):
    df = table("a bigint, b bigint", [(5, -1), (5, 0), (5, None), (0, 2**63 - 1)])
    assert values(df.select(numeric.ratio("a", "b", offset=1))) == [
        None,
        5.0,
        None,
        0.0,
    ]


def test_log_amount_treats_negative_amounts_as_zero(table):
    df = table("x double", [-5.0, -1.0, None, math.e - 1])
    assert values(df.select(numeric.log_amount("x"))) == pytest.approx([0, 0, None, 1])


def test_digamma_matches_harmonic_numbers_across_lookup_table_boundary(table):
    counts = [1, 2, 3, 64, 65, 1000, 100_000]
    expected = [
        math.fsum(1 / k for k in range(1, n)) - 0.5772156649015329 for n in counts
    ]
    result = table("n bigint", [*counts, 10**12]).select(numeric.digamma("n"))
    assert values(result) == pytest.approx([*expected, math.log(1e12)], abs=1e-11)


def test_strip_removes_only_leading_and_trailing_whitespace(table):
    df = table("t string", ["\t\xa0 a \u2003b\u3000\n", " ", "", None, "\u200bx"])
    assert values(df.select(text.strip("t"))) == ["a \u2003b", "", "", None, "\u200bx"]


def test_literal_arrays_are_exact_and_constant_folded(spark):
    numbers = [0.1 + 0.2, 5e-324, -1e308, None]
    strings = ['"', "\\", "\x00", "\U0001f600", ""]
    df = spark.range(1).select(
        literal_array(numbers, "double").alias("a"),
        literal_array(strings, "string").alias("b"),
    )
    assert tuple(df.first()) == (numbers, strings)
    assert "from_json" not in get_physical_plan(df)


def test_threshold_is_exclusive_and_maps_nan_to_null(table):
    df = table("x double", [0.0, 1e4, -1e4, NAN, None])
    assert values(df.select(apply_threshold("x", logits=True))) == [0, 1, 0, None, None]


def test_argmax_breaks_ties_by_lowest_index(table):
    df = table("x array<double>", [[1.0, 3.0, 3.0], [1000.0, 0.0, -1000.0], None])
    assert values(df.select(argmax_class("x"))) == [1, 0, None]


def test_binary_losses_stay_finite_for_large_logits(table):
    df = table("y int, z double", [(0, 800.0), (1, 800.0), (1, 0.0), (1, None)])
    weighted = values(df.select(losses.log_loss("y", "z", positive_weight=2)))
    assert weighted == pytest.approx([800, 0, 2 * math.log(2), None])
    focal = values(df.select(losses.focal_loss("y", "z", alpha=0.25)))
    assert focal == pytest.approx([200, 0, math.log(2) / 16, None])


def test_log_loss_is_bounded_at_zero_probability(table):
    df = table("y int, p double", [(1, 0.0), (0, 1.0), (1, 1.0), (0, 0.5)])
    result = values(df.select(losses.log_loss("y", "p", logits=False)))
    assert result == pytest.approx([100, 100, 0, math.log(2)])


def test_cross_entropy_with_label_smoothing(table):
    df = table(
        "y int, z array<double>", [(2, [1000.0, 0.0, -1000.0]), (0, [5.0, 5.0, 5.0])]
    )
    result = values(df.select(losses.cross_entropy("y", "z", 3, smoothing=0.02)))
    assert result == pytest.approx([0.98 * 2000 + 0.02 * 1000, math.log(3)])


def test_metrics_match_on_raw_and_aggregated_rows(table):
    df = table("y int, p int", [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)])
    expected = (2 * 2 / 3 + 2 * 2 / 3) / 5
    row = df.agg(
        metrics.f1_weighted("y", "p", [0, 1, 2]), metrics.error_percent("y", "p")
    ).first()
    assert row == pytest.approx((expected, 40))
    counts = df.groupBy("y", "p").count()
    assert (
        counts.agg(metrics.f1_weighted("y", "p", [0, 1, 2], "count")).first()[0]
        == row[0]
    )
    assert df.agg(metrics.f1_binary("y", "p", positive=7)).first()[0] == 0


def test_field_parsing_and_type_inference_are_strict(table):
    cases = {
        "+7": (7, 7.0, "integer"),
        str(2**63): (None, 2.0**63, "decimal"),
        "4.5e-1": (None, 0.45, "decimal"),
        "-inf": (None, -INF, "decimal"),
        "NaN": (None, None, "null"),
        **dict.fromkeys(
            [" 7", "7\n", "1d", "Infinity", "Nan", "."], (None, None, "text")
        ),
    }
    field = col("t")
    parsed = table("t string", list(cases)).select(
        fields.parse_field(field, LongType()),
        fields.parse_field(field, DoubleType()),
        fields.infer_field_type(field),
    )
    assert [tuple(row) for row in parsed.collect()] == list(cases.values())
