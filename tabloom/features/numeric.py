"""Imputation and scaling of numeric columns using training-set statistics.

The statistics are inlined as literals, so each transform is a projection in batch or streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tabloom.features.stages import Stage
from tabloom.functions.columns import as_column
from tabloom.functions.numeric import finite
from tabloom.operators.profiling import compute_column_moments
from tabloom.operators.quantiles import column_medians
from tabloom.operators.splits import filter_training_rows


@dataclass(eq=False)
class MedianImputer(Stage):
    """Replaces null, NaN and infinite values with the fitted median."""

    medians: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(finite(name), lit(median))
                for name, median in self.medians.items()
            }
        )


@dataclass(eq=False)
class Standardizer(Stage):
    """Standardizes each column as ``(value - center) / spread``, preserving nulls."""

    centers: dict[str, float | None]
    spreads: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (as_column(name) - center) / self.spreads[name]
                for name, center in self.centers.items()
            }
        )


def impute_median(df: DataFrame, columns: Sequence[str]) -> MedianImputer:
    """Fit an imputer using exact medians. Columns with no finite training values default to 0."""
    medians = column_medians(filter_training_rows(df), columns)
    return MedianImputer({name: median or 0.0 for name, median in medians.items()})


def standardize(df: DataFrame, columns: Sequence[str]) -> Standardizer:
    """Fit means and population standard deviations (MLlib's scaler uses the sample estimate).

    Constant columns are only centered. Columns with no finite training values become null.
    """
    means = dict.fromkeys(columns)
    stddevs = dict.fromkeys(columns, 1.0)
    for row in compute_column_moments(filter_training_rows(df), columns).collect():
        means[row.column_name] = row.mean
        stddevs[row.column_name] = row.deviation or 1.0
    return Standardizer(means, stddevs)
