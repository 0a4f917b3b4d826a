"""Tests for fitting, applying and persisting preprocessing pipelines."""

import json
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col

from tabloom.errors import InputError, SizeLimitError
from tabloom.features import indicators
from tabloom.features.numeric import impute_median, standardize
from tabloom.features.persistence import load_pipeline, save_pipeline
from tabloom.features.stages import FunctionTransformer, chain, fit_transform
from tabloom.features.vectors import assemble_features, feature_names
from tabloom.operators.splits import union_splits
from tabloom.plans.loans import recipes as loan_recipes
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import recipes as trip_recipes
from tabloom.plans.trips import tables as trips
from tests.comparison import get_physical_plan, values


def test_statistics_come_from_training_rows_only(table):
    train = table("x double", [1.0, 2.0, 3.0, 10.0])
    test = table("x double", [1e6, math.inf])
    combined = union_splits(train, test)
    assert values(impute_median(combined, ["x"]).transform(combined))[-1] == 2.5
    scaler = standardize(combined, ["x"])
    assert (scaler.centers["x"], scaler.spreads["x"]) == pytest.approx((4, 3.535534))


def test_scaler_and_imputer_handle_constant_and_all_null_columns(spark, table):
    train = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1d AS flat", "double(NULL) AS none"
    )
    test = table("flat double, none double", [(1.1, 5.0), (None, None)])
    assert standardize(train, train.columns).transform(test).collect() == [
        (1, None),
        (None, None),
    ]
    assert impute_median(train, train.columns).transform(test).collect()[1] == (0.1, 0)


def test_one_hot_uses_fitted_levels_on_new_data(table):
    encoder = indicators.one_hot(table("t string", ["c", "a", "b", "B", None]), ["t"])
    encoded = encoder.transform(table("t string", ["b", "z", None]))
    assert feature_names(encoded, "dummies") == ["t_a", "t_b", "t_c"]
    assert values(encoded) == [[0, 1, 0], [0, 0, 0], [0, 0, 0]]


def test_one_hot_orders_null_level_first(table):
    df = table("t string", ["a", "", None])
    encoder = indicators.one_hot(df, ["t"], drop_first=False, null_is_level=True)
    assert values(encoder.transform(df)) == [[0, 0, 1], [0, 1, 0], [1, 0, 0]]
    assert values(indicators.one_hot(df.limit(1), ["t"]).transform(df)) == [[], [], []]


def test_one_hot_encodes_high_cardinality_columns(spark):
    df = spark.range(300).selectExpr("id", "format_string('%03d', id) AS t")
    encoded = indicators.one_hot(df, ["t"]).transform(df).collect()
    assert all(
        row.dummies == [int(n == row.id) for n in range(1, 300)] for row in encoded
    )


@pytest.mark.parametrize("drop_first", [False, True])
@pytest.mark.parametrize("null_is_level", [False, True])
def test_long_levels_use_persisted_lookup_table(
    table, folder, drop_first, null_is_level
):
    levels = [None, "a", "long" * 100 + "1", "long" * 100 + "2"]
    df = table("id int, t string", list(enumerate([*levels, "unseen"])))
    save_pipeline(
        chain(indicators.one_hot(df.limit(4), ["t"], drop_first, null_is_level)), folder
    )
    encoded = load_pipeline(folder).transform(df)
    expected_levels = levels[1 - null_is_level + drop_first :]
    for row in encoded.collect():
        assert row.dummies == [int(level == row.t) for level in expected_levels]
    assert "long" * 10 not in get_physical_plan(encoded)


def test_columns_over_cardinality_limit_are_rejected_or_skipped(spark, monkeypatch):
    monkeypatch.setattr(indicators, "MAX_DUMMIES", 20)
    monkeypatch.setattr(indicators, "MAX_INLINE_LEVELS", 10)
    df = spark.range(100).selectExpr("string(id) AS wide", "string(id % 3) AS narrow")
    with pytest.raises(SizeLimitError, match="one-hot"):
        indicators.one_hot(df, df.columns)
    encoder = indicators.one_hot(df, df.columns, max_levels=10)
    assert [dummy.name for dummy in encoder.dummies] == ["narrow_1", "narrow_2"]
    assert indicators.one_hot(df, ["wide"], max_levels=10).dummies == []


def test_binary_encoding_selects_only_strict_yes_no_columns(table):
    rows = [
        ("Yes", "Yes", "Yes", "Tour"),
        ("No", "Yes", "No", "Solo"),
        (None, None, "no", None),
    ]
    df = table("clean string, one_sided string, dirty string, other string", rows)
    assert indicators.encode_binary_auto(df, df.columns).columns == ["clean"]


def test_assemble_features_preserves_order_and_names(table):
    df = table("x int, t string, y double", [(None, "b", 0.5), (1, "a", None)])
    df = indicators.one_hot(df, ["t"]).transform(df)
    filled = assemble_features(df, ["y", "dummies", "x"], fill=0.0).transform(df)
    assert feature_names(filled) == ["y", "t_b", "x"]
    assert values(filled) == [[0.5, 1, 0], [0, 0, 1]]
    assert values(assemble_features(df, ["x"]).transform(df)) == [[None], [1]]


@pytest.mark.parametrize(
    ("task", "recipe"),
    [
        (loans, loan_recipes.full_recipe),
        (loans, loan_recipes.tree_recipe),
        (trips, trip_recipes.label_recipe),
        (trips, trip_recipes.engineered_recipe),
    ],
    ids=lambda value: value.__name__,
)
def test_reloaded_pipeline_is_projection_with_same_output(
    spark, odd_dir, folder, task, recipe
):
    train = task.TRAIN_TABLE.read(spark, odd_dir)
    test = task.TEST_TABLE.read(spark, odd_dir)
    model = Pipeline(stages=recipe()).fit(train)
    save_pipeline(model, folder)
    reloaded = load_pipeline(folder).transform(test).select(task.ID, "features")
    assert (
        reloaded.collect()
        == model.transform(test).select(task.ID, "features").collect()
    )
    plan = get_physical_plan(reloaded)
    assert "Exchange" not in plan and "Python" not in plan and "_train" not in plan


def test_single_row_transform_matches_batch(spark, small_dir):
    applications = loans.read_applications(spark, small_dir)
    model, features = fit_transform(loan_recipes.full_recipe(), applications)
    row = features.filter("split = 'test'").first()
    single_row_df = model.transform(applications.filter(col(loans.ID) == row[loans.ID]))
    assert values(single_row_df, "features") == [row.features]


@pytest.mark.parametrize("name", ["os:getcwd", "tabloom.session:tempfile.mkdtemp"])
def test_load_rejects_manifest_referencing_untrusted_code(folder, tmp_path, name):
    # This manifest is synthetic test data.
    (tmp_path / "pipeline.json").write_text(
        json.dumps({"stages": [{"function": name}]})
    )
    with pytest.raises(InputError, match="trusted package"):
        load_pipeline(folder)


def test_failed_save_leaves_no_loadable_pipeline(folder):
    with pytest.raises(TypeError, match="top-level"):
        save_pipeline(chain(FunctionTransformer(lambda df: df)), folder)
    with pytest.raises(InputError, match="no saved pipeline"):
        load_pipeline(folder)


def test_load_error_names_missing_attachment(folder, tmp_path):
    (tmp_path / "pipeline.json").write_text(
        json.dumps({"stages": [{"array": "attachment-0"}]})
    )
    with pytest.raises(InputError, match="lacks its part attachment-0"):
        load_pipeline(folder)
