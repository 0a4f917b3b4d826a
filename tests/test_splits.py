"""Tests that samples and splits have exact sizes and depend only on ids, labels and seed."""

import math
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, xxhash64

from tabloom.errors import InputError
from tabloom.operators import splits
from tabloom.plans.loans.sampling import loan_exact_sample, loan_stratified_split
from tabloom.plans.trips.exploration import trip_stratified_split
from tests.comparison import get_physical_plan, values


def get_sampled_ids(df, flag_col="held_out"):
    return set(values(df.where(flag_col), "id"))


def test_class_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    fraction = Fraction(1, 5)
    assert splits.allocate_class_quotas({0: 4, 1: 4, 2: 2}, fraction) == {
        0: 1,
        1: 1,
        2: 0,
    }
    assert splits.allocate_class_quotas({2: 1, 1: 1, 0: 1}, fraction) == {
        0: 1,
        1: 0,
        2: 0,
    }
    assert splits.allocate_class_quotas({0: 15}, fraction) == {0: 3}


@given(
    st.lists(st.none() | st.integers(0, 3), max_size=60),
    st.sampled_from([0, 0.2, 0.7, 1]),
)
def test_stratified_split_meets_class_quotas(table, labels, fraction):
    df = splits.stratified_split(
        table("id int, y int", list(enumerate(labels))), "id", "y", fraction
    )
    class_counts = Counter(label for label in labels if label is not None)
    assert None not in values(df)
    held_out_counts = Counter(values(df.where("held_out"), "y"))
    assert held_out_counts == Counter(
        splits.allocate_class_quotas(class_counts, Fraction(str(fraction)))
    )


def test_split_is_independent_of_row_order_partitioning_and_duplicates(spark):
    df = spark.range(3000).withColumn("y", (col("id") < 400).cast("int"))
    expected = get_sampled_ids(splits.stratified_split(df, "id", "y"))
    duplicates_df = spark.range(1500).selectExpr("7L AS id", "1 AS y")
    shuffled_df = df.orderBy(desc("id")).union(duplicates_df).repartition(5)
    assert (
        get_sampled_ids(splits.stratified_split(shuffled_df, "id", "y", copies=True))
        == expected
    )
    assert get_sampled_ids(splits.stratified_split(df, "id", "y", seed=1)) != expected


def test_multi_pass_sampling_selects_lowest_hashes(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_BORDER_IDS", 2)
    df = spark.range(50_003)
    expected_df = df.orderBy(xxhash64(lit(42), "id")).limit(10_001)
    sample_df = splits.sample_exact(df, "id")
    assert get_sampled_ids(sample_df, "sampled") == set(values(expected_df))
    assert "Exchange" not in get_physical_plan(sample_df)
    with pytest.raises(InputError, match="ids must be unique"):
        splits.sample_exact(spark.range(10).select(lit(1).alias("id")), "id")


def test_splits_can_be_recovered_after_union(table):
    combined_df = splits.union_splits(
        table("id int, y int", [(1, 0)]), table("id int", [2])
    )
    assert tuple(splits.filter_split(combined_df, "test").first()) == ("test", 2, None)
    assert values(splits.filter_training_rows(combined_df), "id") == [1]


@pytest.mark.parametrize("job", [loan_exact_sample, loan_stratified_split])
def test_loan_samples_have_exact_size_and_are_unbiased(spark, medium_dir, job):
    result_pdf = (
        job(spark, medium_dir).toDF("profile_id", "risk_flag", "drawn").toPandas()
    )
    joined_pdf = pd.read_parquet(f"{medium_dir}/loan_train.parquet").merge(result_pdf)
    assert joined_pdf.drawn.sum() * 5 == len(joined_pdf) == len(result_pdf)
    joined_pdf["id_range"] = (joined_pdf.profile_id.rank() - 1) // 500
    for column in ("risk_flag", "work_category", "id_range"):
        for _, group in joined_pdf.groupby(column):
            assert abs(group.drawn.mean() - 0.2) <= 2 / math.sqrt(len(group))


def test_trip_split_counts_duplicated_trips_once(spark, odd_dir):
    split_pdf = trip_stratified_split(spark, odd_dir).toPandas()
    labelled_pdf = pd.read_parquet(f"{odd_dir}/trip_train.parquet").dropna(
        subset="spend_category"
    )
    assert (
        split_pdf.set_index("trip_id").copies.to_dict()
        == labelled_pdf.trip_id.value_counts().to_dict()
    )
    quotas = splits.allocate_class_quotas(
        Counter(split_pdf.spend_category), Fraction(1, 5)
    )
    assert Counter(split_pdf[split_pdf.held_out].spend_category) == quotas
