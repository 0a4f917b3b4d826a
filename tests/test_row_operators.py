"""Tests for column selection, value cleaning and derived features."""

import math

import pytest
from pyspark.errors import PySparkException

from tabloom.errors import InputError
from tabloom.operators import cleaning, columns, derived
from tests.comparison import values


@pytest.fixture
def mixed(table):
    schema = "id string, `a.b` double, n_included int, t_included string, y int"
    return table(schema, [("x", 1.9, None, "7", 1)])


def test_selects_columns_by_type_name_and_role(mixed):
    assert columns.select_columns(mixed, "numeric").columns == [
        "a.b",
        "n_included",
        "y",
    ]
    assert columns.select_columns(mixed, "string", "included").columns == ["t_included"]
    features_df = columns.select_features(mixed, "id", "y", drop=["t_included"])
    assert features_df.columns == ["id", "a.b", "n_included"]


def test_align_columns_zero_fills_missing_drops_extras_and_keeps_nulls(mixed):
    aligned_df = columns.align_columns(mixed, ["new", "n_included", "a.b"])
    assert aligned_df.first().asDict() == {"new": 0, "n_included": None, "a.b": 1.9}


def test_casts_columns_to_requested_types(mixed):
    cast_df = columns.cast_columns(
        mixed, {"a.b": "int", "t_included": "double", "y": "string"}
    )
    assert tuple(cast_df.first()) == ("x", 1, None, 7.0, "1")


def test_require_columns_reports_missing_columns(mixed):
    with pytest.raises(InputError, match="the input lacks the column.* p, q"):
        columns.require_columns(mixed, ["id", "p", "q"], "the input")


def test_null_and_nan_labels_are_dropped(table):
    assert values(
        columns.drop_unlabelled(table("y double", [0.0, None, math.nan]), "y")
    ) == [0.0]


def test_text_is_stripped_before_commas_are_removed(table):
    df = table("t string", [" 8-14,", "Windy ,", "Cloudy, ", None])
    assert values(cleaning.clean_text(df, ["t"])) == ["8-14", "Windy ", "Cloudy", None]


def test_replacements_and_sentinels_require_exact_match(table):
    df = table("t string", ["typo", "a typo", "nan", "NAN", None])
    df = cleaning.replace_values(df, "t", {"typo": "fixed"})
    df = cleaning.fill_constant(
        cleaning.sentinels_to_null(df, ["t"], ["nan"]), ["t"], "gap"
    )
    assert values(df) == ["fixed", "a typo", "gap", "NAN", "gap"]


@pytest.mark.parametrize(
    ("other", "expected"), [("zero", [1, 0, 0, 0]), ("null", [1, 0, None, None])]
)
def test_lenient_yes_no_encoding(table, other, expected):
    df = table("t string", ["Yes", "No", "yes", None])
    assert values(cleaning.encode_yes_no(df, ["t"], other)) == expected


def test_strict_yes_no_encoding_reports_invalid_value(table):
    valid_df = table("t string", ["Yes", None])
    assert values(cleaning.encode_yes_no(valid_df, ["t"], "error")) == [1, 0]
    with pytest.raises(PySparkException, match="t is neither Yes nor No: yes"):
        cleaning.encode_yes_no(table("t string", ["yes"]), ["t"], "error").collect()


@pytest.mark.parametrize(
    ("start", "expected"), [(1, [2, 1, 0, 0]), (0, [1, 0, -1, -1])]
)
def test_ordinal_encoding(table, start, expected):
    df = table("t string", ["high", "low", " low", None])
    assert (
        values(cleaning.encode_ordinal(df, {"t": ["low", "high"]}, start)) == expected
    )


def test_positive_and_presence_flags(table):
    numeric_df = table("x double", [2.0, 0.0, None, math.nan])
    assert values(derived.add_positive_flag(numeric_df, "x", "flag")) == [1, 0, 0, 0]
    presence_df = derived.presence_flag(
        table("t string", ["none", "", None]), "t", "flag"
    )
    assert (presence_df.columns, values(presence_df)) == (["flag"], [1, 1, 0])


def test_sums_propagate_nulls_but_row_totals_ignore_them(table):
    df = table("a_in bigint, b_in bigint, c_in string", [(1, 2, "x"), (1, None, "x")])
    assert values(derived.add_sum_feature(df, ["a_in", "b_in"], "total")) == [3, None]
    assert values(derived.add_row_total(df, "_in", "total")) == [3, 1]


def test_product_and_share_features_avoid_overflow_and_division_by_zero(table):
    df = table("a bigint, b bigint", [(2**62, 2**62), (0, 0)])
    assert values(derived.add_product_feature(df, "a", "b", "p")) == [2.0**124, 0]
    assert values(derived.add_share_feature(df, "a", "b", "s")) == [0.5, 0]
