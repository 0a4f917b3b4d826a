"""Tests for feature recipes on a small synthetic dataset with hand-computed expected values."""

from math import exp, inf, log, nan

import numpy as np
import pytest
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import features as trip_features
from tabloom.plans.trips import tables as trips
from tabloom.plans.trips.exploration import trip_correlation_job

# Column values for three training rows and one test row. Unlisted columns are null.
LOANS = {
    "profile_id": ["a", "b", "c", "d"],
    "risk_flag": [0, 1, 0, None],
    "annual_earnings": [99, -1, None, 9],
    "requested_sum": [200, 50, 80, 30],
    "active_accounts": [2, 0, 1, -1],
    "repay_period": [9, 4, 1, 2],
    "debt_factor": [0.5, nan, 0.25, inf],
    "work_category": ["B", "a", None, "A"],
    "owns_property": ["Yes", "1", "No", "yes"],
}
TRIPS = {
    "trip_id": ["a", "b", "c", "d"],
    "spend_category": [0, 1, 2, None],
    "country": ["X", "X", None, "Z"],
    "main_activity": ["Widlife Tourism", " Beach", "Wildlife Tourism", "Golf"],
    "age_group": ["15-24", "65+", "<18", "45-64"],
    "total_trip_days": ["15-29", "15-30", "4-6,", "30+"],
    "travel_companions": ["Alone", "With Spouse", None, "Alone"],
    "num_females": [1.0, nan, 4.0, None],
    "num_males": [0.0, 1.0, 9999.0, 2.5],
    "mainland_stay_nights": [3, None, 6, 1],
    "island_stay_nights": [0, 2, 7, 1],
    "has_special_requirements": [None, "none", "", None],
    "food_included": ["Yes", "No", None, "Yes"],
    "guide_included": ["Yes", "Yes", None, "No"],
}


@pytest.fixture(scope="module")
def result(spark, table, tmp_path_factory):
    """Return a function that runs a job on the rows above and returns its output sorted by ID."""
    input_dir = tmp_path_factory.mktemp("by-hand")
    for task, columns in ((loans, LOANS), (trips, TRIPS)):
        for spec, row_slice in (
            (task.TRAIN_TABLE, slice(3)),
            (task.TEST_TABLE, slice(3, 4)),
        ):
            rows = zip(
                *(columns.get(name, [None] * 4)[row_slice] for name in spec.columns)
            )
            schema = ", ".join(map(" ".join, spec.types.items()))
            table(schema, list(rows)).write.parquet(f"{input_dir}/{spec.name}.parquet")

    def run_job(job):
        pdf = job(spark, str(input_dir)).toPandas()
        return pdf.sort_values(list(pdf.filter(regex="_id$|column_name")))

    return run_job


def standardize(*values):
    """Scale by the mean and population standard deviation of the first three (training) values."""
    train = np.array(values[:3], float)
    return (np.array(values, float) - np.nanmean(train)) / (np.nanstd(train) or 1)


def assert_columns_close(pdf, **expected):
    for name, values in expected.items():
        actual = np.array(list(pdf[name]), float)
        np.testing.assert_allclose(actual, values, atol=1e-9, err_msg=name)


def test_label_encoded_trip_features(result):
    assert_columns_close(
        result(trip_features.trip_features_labels),
        country=[1, 1, 0, 0],
        main_activity=[1, 0, 1, 2],
        total_trip_days=[3, -1, 1, 4],
        food_included=[1, 0, 0, 1],
        has_island_stay=[0, 1, 1, 1],
        num_females=standardize(1, 0, 4, 0),
        total_group_size=standardize(1, 1, 10003, 2.5),
        total_stay_nights=standardize(3, nan, 13, 2),
    )


def test_one_hot_trip_features(result):
    pdf = result(trip_features.trip_features_one_hot)
    assert_columns_close(
        pdf.assign(countries=pdf.dummies.str[:3], width=pdf.dummies.str.len()),
        num_females=standardize(1, 2.5, 4, 2.5),
        mainland_stay_nights=standardize(3, nan, 6, 1),
        age_group=standardize(1, 4, 0, 3),
        total_trip_days=standardize(0, 4, 0, 5),
        countries=np.transpose(
            [standardize(0, 0, 1, 0), standardize(1, 1, 0, 0), [0, 0, 0, 1]]
        ),
        width=[3 + 4 + 3 + 3 + 3 + 3 + 10] * 4,
    )


def test_compact_trip_features(result):
    pdf = result(trip_features.trip_features_compact)
    frequent_encoding = 1 - 0.5 / (1 + exp(1.8))
    rare_encoding = 1 + 1 / (1 + exp(1.9))
    assert list(pdf.flag_names.iloc[0]) == ["food_included"]
    assert_columns_close(
        pdf,
        country=[frequent_encoding, frequent_encoding, rare_encoding, 1],
        travel_companions=[5, 2, 0, 5],
        mainland_stay_nights=[3, 0, 6, 1],
        flags=[[1], [0], [0], [1]],
    )


def test_target_encoded_trip_features(result):
    levels = {
        "no companions": (0, 0, 1, 0),
        "with spouse": (0, 1, 0, 0),
        "no food": (0, 1, 0, 0),
        "food": (1, 0, 0, 1),
        "no guide": (0, 0, 0, 1),
        "guide": (1, 1, 0, 0),
    }
    assert_columns_close(
        result(trip_features.trip_features_target),
        has_special_req_flag=standardize(0, 1, 1, 0),
        num_males=standardize(0, 1, 9999, 2.5),
        country=[0, 0, 0, 0],
        dummies=np.transpose([standardize(*level) for level in levels.values()]),
    )


def test_engineered_trip_features(result):
    female_ratios = [1 / 1.000001, 2.5 / 3.500001, 4 / 10003.000001, 2.5 / 5.000001]
    assert_columns_close(
        result(trip_features.trip_features_engineered),
        num_males=standardize(0, 1, 5000, 2.5),
        female_ratio=standardize(*female_ratios),
        total_nights=standardize(3, nan, 13, 2),
        package_inclusions_count=standardize(2, 1, 0, 1),
        activity_x_purpose=[0, 0, 0, 0],
    )


def test_trip_correlations(result):
    pdf = result(trip_correlation_job).set_index("column_name")
    assert "guide_included" not in pdf.index
    assert_columns_close(
        pdf.loc[
            ["mainland_stay_nights", "spend_category", "age_group", "food_included"]
        ],
        correlation=[1, 1, -((3 / 52) ** 0.5), -1],
        pair_count=[2, 3, 3, 2],
        place=[1, 3, 7, 8],
    )
