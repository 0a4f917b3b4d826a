"""The model input: one array of doubles per row, whose entry names travel in the schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when

from tabloom.errors import InputError
from tabloom.features.stages import Stage
from tabloom.functions.columns import as_column, quoted
from tabloom.functions.numeric import finite, log_amount

FEATURES = "features"
_ENTRY_NAMES_KEY = "entry_names"


def named_array(array: Column, name: str, entry_names: Sequence[str]) -> Column:
    """An array column that carries the names of its entries as metadata."""
    return array.alias(name, metadata={_ENTRY_NAMES_KEY: list(entry_names)})


def feature_names(df: DataFrame, column: str = FEATURES) -> list[str]:
    """The entry names of an array made by `named_array`."""
    if column not in df.columns or _ENTRY_NAMES_KEY not in df.schema[column].metadata:
        raise InputError(
            f"The table has no {column} vector yet; add one with assemble_features."
        )
    return df.schema[column].metadata[_ENTRY_NAMES_KEY]


@dataclass(eq=False)
class FeatureVector(Stage):
    """Adds ``features``, whose entries are `names`. Null scalars become `fill` if that is given."""

    columns: list[str]
    names: list[str]
    fill: float | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        fill, blocks = lit(self.fill), []
        arrays = {
            field.name for field in df.schema if _ENTRY_NAMES_KEY in field.metadata
        }
        for is_array, names in groupby(self.columns, lambda name: name in arrays):
            if is_array:
                blocks += map(as_column, names)
            else:
                blocks.append(
                    F.array(*(coalesce(quoted(name), fill) for name in names))
                )
        vector = concat(*(block.cast("array<double>") for block in blocks))
        return df.select("*", named_array(vector, FEATURES, self.names))


def assemble_features(
    df: DataFrame, columns: Sequence[str], fill: float | None = None
) -> FeatureVector:
    """Fix the order of the model's inputs from number columns and named arrays. Starts no job."""
    names = [
        entry
        for name in columns
        for entry in df.schema[name].metadata.get(_ENTRY_NAMES_KEY, [name])
    ]
    return FeatureVector(list(columns), names, fill)


@dataclass(frozen=True)
class SavedInput:
    """One input of a model that was trained elsewhere: a 'number', its 'log', or a 'level'."""

    feature: str
    kind: str
    source_column: str
    level_text: str
    center: float
    spread: float

    def scaled_value(self) -> Column:
        """The input for a row. Missing numbers count as 0, and null matches no level."""
        source = as_column(self.source_column)
        if self.kind == "level":
            absent, present = ((value - self.center) / self.spread for value in (0, 1))
            return when(source == self.level_text, present).otherwise(absent)
        number = coalesce(finite(source), lit(0.0))
        return (
            (log_amount(number) if self.kind == "log" else number) - self.center
        ) / self.spread


@dataclass(eq=False)
class SavedInputs(Stage):
    """Adds ``features`` in the saved order, whichever levels the rows at hand happen to hold."""

    inputs: list[SavedInput]

    def _transform(self, df: DataFrame) -> DataFrame:
        vector = F.array(*(each.scaled_value() for each in self.inputs))
        return df.select(
            "*", named_array(vector, FEATURES, [each.feature for each in self.inputs])
        )
