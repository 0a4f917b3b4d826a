"""String cleaning and categorical encoding expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, try_element_at, when

from tabloom.functions.columns import ColumnLike, as_column, literal_map

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

YES = "Yes"
NO = "No"


def strip(text: ColumnLike) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that `trim` keeps."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ordinal_code(text: ColumnLike, levels: Sequence[str], start: int = 1) -> Column:
    """Encode a string as its index in `levels`, counted from `start`; ``start - 1`` if absent."""
    codes = {level: code for code, level in enumerate(levels, start)}
    matched_code = try_element_at(literal_map(codes, "int"), as_column(text))
    return coalesce(matched_code, lit(start - 1))
