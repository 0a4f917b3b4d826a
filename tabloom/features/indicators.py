"""0/1 features fitted from the training data: one-hot dummies and detected Yes/No flags."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    when,
)

from tabloom.features.stages import Stage
from tabloom.features.vectors import named_array
from tabloom.functions.columns import as_column, literal_array
from tabloom.operators.cleaning import encode_yes_no
from tabloom.operators.joins import join_lookup
from tabloom.operators.levels import count_levels, find_yes_no_columns
from tabloom.operators.ranking import rank_within_groups
from tabloom.operators.sizing import collect_bounded, collect_if_small
from tabloom.operators.splits import filter_training_rows
from tabloom.sources.storage import get_scratch_location

DUMMIES = "dummies"
# Every row gets an entry per level, so above this limit a single row would take megabytes. Use
# `encode_target` or `encode_labels` for such high-cardinality columns.
MAX_DUMMIES = 1_000_000
# Columns that exceed either limit use a vocabulary table. Long levels are truncated in dummy names.
MAX_INLINE_LEVELS = 500
MAX_INLINE_LENGTH = 200
# Looking up a precomputed vector for each level is fastest, but takes quadratic space.
_MAX_LOOKUP_LEVELS = 24


@dataclass(frozen=True)
class Dummy:
    """An indicator variable for one level, with the level's row counts at fit time."""

    column: str
    level: str | None
    train_count: int
    test_count: int
    if_absent: float = 0
    if_present: float = 1

    @property
    def name(self) -> str:
        """The feature name, formatted as ``<column>_<level>``."""
        return f"{self.column}_{self.level}"


@dataclass(eq=False)
class OneHot(Stage):
    """Adds the one-hot array column ``dummies``. An unseen level sets none of its column's entries.

    Using one array instead of a column per level avoids collisions between levels that differ only
    in case, and keeps the query plan from growing with cardinality. Columns in `tabled` get their
    level's position by joining a vocabulary table with the columns ``_level`` and ``_place``.
    """

    dummies: list[Dummy]
    element_type: str = "int"
    tabled: dict[str, DataFrame] = field(default_factory=dict)

    def _transform(self, df: DataFrame) -> DataFrame:
        groups = [
            list(group)
            for _, group in groupby(self.dummies, lambda dummy: dummy.column)
        ]
        positions = {}
        for i, group in enumerate(groups):
            name = f"_place_{i}"
            level = as_column(group[0].column)
            if (vocabulary := self.tabled.get(group[0].column)) is not None:
                joined_df = join_lookup(
                    df.withColumn("_level", level), vocabulary, "_level"
                )
                df = joined_df.withColumnRenamed("_place", name).drop("_level")
                pos = col(name)
            else:
                pos = array_position(
                    literal_array([d.level for d in group], "string"), level
                )
            default_pos = (level.isNull() & lit(group[0].level is None)).cast("int")
            positions[name] = coalesce(pos.cast("int"), default_pos)
        blocks = list(map(self._block, groups, map(as_column, positions)))
        dummies = concat(*blocks) if blocks else literal_array([], self.element_type)
        output_col = named_array(
            dummies, DUMMIES, [dummy.name for dummy in self.dummies]
        )
        return df.withColumns(positions).select("*", output_col).drop(*positions)

    def _block(self, group: Sequence[Dummy], place: Column) -> Column:
        """Build a column's one-hot array, setting the entry at the 1-based `place` (none if 0)."""
        if len(group) <= _MAX_LOOKUP_LEVELS:
            vectors = [
                [
                    dummy.if_present if dummy is matched else dummy.if_absent
                    for dummy in group
                ]
                for matched in [None, *group]
            ]
            return get(literal_array(vectors, f"array<{self.element_type}>"), place)

        absent = literal_array([dummy.if_absent for dummy in group], self.element_type)
        present = literal_array(
            [dummy.if_present for dummy in group], self.element_type
        )
        spliced = concat(
            F.slice(absent, 1, place - 1),
            F.slice(present, place, 1),
            F.slice(absent, place + 1, len(group)),
        )
        return when(place > 0, spliced).otherwise(absent)


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    null_is_level: bool = False,
    scaled: bool = False,
    max_levels: int | None = None,
) -> OneHot:
    """Fit one dummy per level, ordered by column and then code point, with null first if included.

    Levels come from all rows, so unioned training and test sets share one feature layout. Columns
    with more than `max_levels` training levels are skipped. If `scaled` is set, each dummy is
    standardized from its training count, without another pass over the data.
    """
    rows, ranked_df = _collect_levels(df, columns, max_levels)
    dummies, vocabularies = [], {}
    for name in columns:
        levels = [row for row in rows if row.column_name == name]
        n_train = sum(row.train_count for row in levels)
        levels = [row for row in levels if null_is_level or row.level_text is not None]
        if (
            max_levels is None
            or sum(row.train_count > 0 for row in levels) <= max_levels
        ):
            selected = levels[1:] if drop_first else levels
            dummies += [
                _scaled_dummy(row, n_train) if scaled else Dummy(*row)
                for row in selected
            ]
            if not _can_inline_levels(levels):
                offset = len(selected) - sum(
                    row.level_text is not None for row in levels
                )
                vocabularies[name] = _build_vocabulary(ranked_df, name, offset)
    return OneHot(dummies, "double" if scaled else "int", vocabularies)


@dataclass(eq=False)
class YesNoFlags(Stage):
    """Encodes the detected Yes/No columns; see `encode_yes_no` for `other`."""

    columns: list[str]
    other: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return encode_yes_no(df, self.columns, self.other)


def encode_binary_auto(
    df: DataFrame, columns: Sequence[str], other: str = "zero"
) -> YesNoFlags:
    """Detect columns whose only training values are 'Yes' and 'No'. Other pairs remain strings."""
    return YesNoFlags(find_yes_no_columns(filter_training_rows(df), columns), other)


def _collect_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int | None
) -> tuple[list[Row], DataFrame | None]:
    """Collect sorted level counts. Columns that exceed `max_levels` may be omitted.

    Long levels are truncated in the collected rows. If the levels are too long or too numerous to
    inline, also return them untruncated as a ranked DataFrame.
    """
    counts = count_levels(df, columns)
    truncated_cols = {"level_text": left("level_text", lit(MAX_INLINE_LENGTH + 1))}
    rows = collect_if_small(counts.withColumns(truncated_cols), MAX_INLINE_LEVELS)
    if rows is not None and _can_inline_levels(rows):
        return (
            sorted(rows, key=lambda row: (row.level_text is not None, row.level_text)),
            None,
        )

    if max_levels is not None:
        train_levels = counts.filter(
            (col("train_count") > 0) & col("level_text").isNotNull()
        )
        n_levels = dict(train_levels.groupBy("column_name").count().collect())
        counts = count_levels(
            df, [name for name in columns if n_levels.get(name, 0) <= max_levels]
        )
    ranked_df = rank_within_groups(
        counts, "column_name", [asc_nulls_last("level_text")]
    )
    rows = collect_bounded(
        ranked_df.withColumns(truncated_cols), MAX_DUMMIES, "one-hot levels"
    )
    rows.sort(key=lambda row: (row.level_text is not None, row.place))
    make_level_row = Row(*counts.columns)
    return [make_level_row(*row[:-1]) for row in rows], ranked_df


def _can_inline_levels(levels: Sequence[Row]) -> bool:
    max_length = max((len(row.level_text or "") for row in levels), default=0)
    return len(levels) <= MAX_INLINE_LEVELS and max_length <= MAX_INLINE_LENGTH


def _build_vocabulary(ranked_df: DataFrame, column: str, offset: int) -> DataFrame:
    """Build a column's level-to-position lookup table, materialized so that its size is known."""
    levels_df = ranked_df.filter(
        (col("column_name") == column) & col("level_text").isNotNull()
    )
    vocabulary = levels_df.select("level_text", col("place") + offset).toDF(
        "_level", "_place"
    )
    return get_scratch_location(ranked_df.sparkSession, "levels").write_table(
        vocabulary
    )


def _scaled_dummy(level: Row, n_train: int) -> Dummy:
    mean = level.train_count / max(n_train, 1)
    stddev = math.sqrt(mean * (1 - mean)) or 1.0
    return Dummy(*level, if_absent=(0 - mean) / stddev, if_present=(1 - mean) / stddev)
