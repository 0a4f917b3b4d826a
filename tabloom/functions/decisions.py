"""Convert model scores to predicted classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, lit, nanvl

from tabloom.functions.columns import ColumnLike, as_column
from tabloom.functions.numeric import sigmoid


def apply_threshold(
    score: ColumnLike, threshold: float | Column = 0.5, logits: bool = False
) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0; null for null or NaN.

    If `logits` is true, the score is converted from log-odds to a probability first.
    """
    value = sigmoid(score) if logits else as_column(score)
    return (nanvl(value, lit(None)) > threshold).cast("int")


def argmax_class(scores: ColumnLike) -> Column:
    """Return the zero-based index of the largest array element, or the first such index on ties."""
    values = as_column(scores)
    return (array_position(values, array_max(values)) - 1).cast("int")
