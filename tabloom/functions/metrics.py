"""Classification metrics as aggregate expressions, so one ``agg`` computes several in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, when

from tabloom.functions.columns import ColumnLike, as_column
from tabloom.functions.numeric import sum_columns, ratio_or_zero


def accuracy(label: ColumnLike, predicted: ColumnLike) -> Column:
    """Compute the fraction of correct predictions."""
    return avg((as_column(label) == as_column(predicted)).cast("double"))


def error_percent(label: ColumnLike, predicted: ColumnLike) -> Column:
    """Compute the percentage of incorrect predictions."""
    return 100 * (1 - accuracy(label, predicted))


def f1_from_counts(
    n_correct: ColumnLike, n_actual: ColumnLike, n_predicted: ColumnLike
) -> Column:
    """Compute a class's F1 from its true positive, actual and predicted counts; 0/0 is 0."""
    return ratio_or_zero(
        2 * as_column(n_correct), as_column(n_actual) + as_column(n_predicted)
    )


def count_where(condition: Column, rows: ColumnLike | None = None) -> Column:
    """Count rows matching the condition. For pre-aggregated data, `rows` is the count column."""
    if rows is None:
        return count_if(condition)
    return F.sum(when(condition, as_column(rows)).otherwise(0))


def f1_binary(
    label: ColumnLike,
    predicted: ColumnLike,
    positive: int = 1,
    rows: ColumnLike | None = None,
) -> Column:
    """Compute the F1 score of the `positive` class. See `count_where` for `rows`."""
    is_actual = as_column(label) == positive
    is_predicted = as_column(predicted) == positive
    conditions = (is_actual & is_predicted, is_actual, is_predicted)
    return f1_from_counts(*(count_where(condition, rows) for condition in conditions))


def f1_weighted(
    label: ColumnLike,
    predicted: ColumnLike,
    classes: Sequence[int],
    rows: ColumnLike | None = None,
) -> Column:
    """Compute the mean of the per-class F1 scores, weighted by support."""
    y_true = as_column(label)
    y_pred = as_column(predicted)
    supports = [count_where(y_true == value, rows) for value in classes]
    scores = [f1_binary(y_true, y_pred, value, rows) for value in classes]
    weighted = [
        support * score for support, score in zip(supports, scores, strict=True)
    ]
    return ratio_or_zero(sum_columns(weighted), sum_columns(supports))
