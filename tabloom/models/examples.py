"""Selection and validation of labelled examples for classifier training."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabloom.errors import InputError
from tabloom.features.vectors import FEATURES, feature_names
from tabloom.functions.columns import as_column
from tabloom.models.shards import Shard, pack_shards
from tabloom.operators.balance import class_sizes
from tabloom.operators.columns import drop_unlabelled
from tabloom.operators.splits import HELD_OUT, filter_training_rows


class Examples(NamedTuple):
    """A DataFrame of ``features`` and ``label``, with its feature names and class counts."""

    rows: DataFrame
    feature_names: list[str]
    class_sizes: dict[int, int]

    def pack(self, **options: Any) -> RDD[Shard]:
        """Pack the rows into shards. See `pack_shards` for the options."""
        row_count = sum(self.class_sizes.values())
        return pack_shards(self.rows, row_count, len(self.feature_names), **options)


def training_examples(df: DataFrame, label_col: str, class_count: int) -> Examples:
    """Return the labelled training rows not marked ``held_out``, raising if there are none."""
    examples = _build_examples(df.filter(~_is_held_out(df)), label_col, class_count)
    if not examples.class_sizes:
        raise InputError(f"There are no training rows with a {label_col}.")
    return examples


def binary_examples(df: DataFrame, label_col: str) -> Examples:
    """Return `training_examples` for a binary label, raising if class 0 or 1 is missing."""
    examples = training_examples(df, label_col, 2)
    if len(examples.class_sizes) < 2:
        raise InputError(
            f"Training needs rows of both classes of {label_col}, but one is absent."
        )
    return examples


def held_out_examples(df: DataFrame, label_col: str, class_count: int) -> Examples:
    """Return the labelled training rows marked ``held_out``. The result may be empty."""
    return _build_examples(df.filter(_is_held_out(df)), label_col, class_count)


def _is_held_out(df: DataFrame) -> Column:
    return col(HELD_OUT) if HELD_OUT in df.columns else lit(False)


def _build_examples(df: DataFrame, label_col: str, class_count: int) -> Examples:
    names = feature_names(df)
    labelled_df = drop_unlabelled(filter_training_rows(df), label_col)
    examples_df = labelled_df.select(
        FEATURES, as_column(label_col).cast("int").alias("label")
    )
    sizes = class_sizes(examples_df, "label")
    if not set(sizes) <= set(range(class_count)):
        raise InputError(
            f"{label_col} must run from 0 to {class_count - 1}, but has {list(sizes)}."
        )
    return Examples(examples_df, names, sizes)
