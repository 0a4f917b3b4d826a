"""Helpers for quoting column names and building array and map literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnLike) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal.

    The values are passed as one JSON string that Catalyst constant-folds, so the query plan does
    not grow with the array length as it would with ``array(lit(...), ...)``.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_map(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a map literal with string keys, constant-folded like `literal_array`."""
    return from_json(lit(json.dumps(dict(entries))), f"map<string,{value_type}>")
