"""Trip table schemas and readers: one visitor form per row, with a spending class from 0 to 2.

The training table contains unlabelled rows and exact duplicates, which share the same id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tabloom.operators.columns import drop_unlabelled
from tabloom.operators.splits import stratified_holdout_condition, union_splits
from tabloom.sources.deliveries import Delivery
from tabloom.sources.tables import Table, read_tables

ID = "trip_id"
LABEL = "spend_category"
CLASSES = (0, 1, 2)

HEAD_COUNT_COLS = ["num_females", "num_males"]
NIGHT_COUNT_COLS = ["mainland_stay_nights", "island_stay_nights"]
COUNT_COLS = [*HEAD_COUNT_COLS, *NIGHT_COUNT_COLS]
INCLUSION_COLS = [
    "intl_transport_included",
    "accomodation_included",
    "food_included",
    "domestic_transport_included",
    "sightseeing_included",
    "guide_included",
    "insurance_included",
]
YES_NO = ["is_first_visit", *INCLUSION_COLS]

TRAIN_TABLE = Table(
    "trip_train",
    {
        ID: "string",
        "country": "string",
        "age_group": "string",
        "travel_companions": "string",
        **dict.fromkeys(HEAD_COUNT_COLS, "double"),
        "main_activity": "string",
        "visit_purpose": "string",
        "tour_type": "string",
        "info_source": "string",
        "arrival_weather": "string",
        "has_special_requirements": "string",
        **dict.fromkeys(NIGHT_COUNT_COLS, "bigint"),
        "days_booked_before_trip": "string",
        "total_trip_days": "string",
        **dict.fromkeys(YES_NO, "string"),
        LABEL: "int",
    },
)
TEST_TABLE = TRAIN_TABLE.without(LABEL, name="trip_test")
SCORE_LOG = Table(
    "trip_scores",
    {"run_name": "string", "epoch_no": "int", ID: "string", "logits": "array<double>"},
)
DELIVERY = Delivery(
    "trip_csv",
    TRAIN_TABLE,
    ID,
    LABEL,
    CLASSES,
    label_required=False,
    label_written_as="double",
)
PREDICTION_HEADER = {ID: "trip_id", "predicted": "spend_category"}

CATEGORICAL_COLS = [
    name
    for name, data_type in TRAIN_TABLE.types.items()
    if data_type == "string" and name != ID
]


def read_labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labelled training rows, including duplicates."""
    return drop_unlabelled(TRAIN_TABLE.read(spark, input_dir), LABEL)


def read_trips(
    spark: SparkSession, input_dir: str, keep_unlabelled: bool = False
) -> DataFrame:
    """Union the training rows (labelled only, by default) and test rows with a ``split`` column."""
    train, test = read_tables(spark, input_dir, TRAIN_TABLE, TEST_TABLE)
    return union_splits(
        train if keep_unlabelled else drop_unlabelled(train, LABEL), test
    )


def build_holdout_condition(trips: DataFrame) -> Column:
    """Build a stratified 20% holdout condition over labelled trips, keeping duplicates together."""
    return stratified_holdout_condition(trips, ID, LABEL, copies=True)
