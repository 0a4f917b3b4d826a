"""Input table definitions, resolved by name within a job's input directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabloom.errors import InputError
from tabloom.functions.columns import quoted
from tabloom.operators.columns import cast_columns, require_columns
from tabloom.session import run_concurrently
from tabloom.sources.csv import read_csv
from tabloom.sources.storage import Location


@dataclass(frozen=True)
class Table:
    """An input table definition: its name, SQL column types and CSV header names."""

    name: str
    types: Mapping[str, str]
    titles: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return list(self.types)

    @property
    def header(self) -> list[str]:
        """The CSV header names in schema order."""
        return [self.titles.get(name, name) for name in self.types]

    def without(self, column: str, name: str) -> Table:
        """Return a renamed copy without `column`, e.g. a test table without the label."""
        types = {
            col: data_type for col, data_type in self.types.items() if col != column
        }
        return replace(self, name=name, types=types)

    def only(self, columns: Sequence[str]) -> Table:
        """Return a copy that selects only the given columns."""
        return replace(self, types={name: self.types[name] for name in columns})

    def conform(self, df: DataFrame, source: str) -> DataFrame:
        """Select and cast the columns of `df`, read from `source`, to match the declared schema."""
        df = require_columns(df, self.columns, source)
        casts = {
            name: self.types[name]
            for name, dtype in df.dtypes
            if dtype != self.types[name]
        }
        return cast_columns(df, casts) if casts else df

    def parquet(self, spark: SparkSession, folder: str) -> Location:
        """Return the expected location of the table's Parquet file or directory."""
        return Location(spark, folder) / f"{self.name}.parquet"

    def csv(self, spark: SparkSession, folder: str) -> Location:
        """Return the expected location of the table's CSV file or directory."""
        return Location(spark, folder) / f"{self.name}.csv"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read ``<name>.parquet`` with the declared schema, falling back to ``<name>.csv``.

        Fails fast if the table or a column is missing.
        """
        parquet = self.parquet(spark, folder)
        if parquet.exists():
            return self.conform(spark.read.parquet(parquet.path), parquet.path)

        csv = self.csv(spark, folder)
        if not csv.exists():
            raise InputError(
                f"The input {self.name} is at neither {parquet.path} nor {csv.path}."
            )
        fields = zip(self.header, self.types.values(), strict=True)
        schema = ", ".join(f"{quoted(name)} {data_type}" for name, data_type in fields)
        return read_csv(spark, csv.path, StructType.fromDDL(schema)).toDF(*self.columns)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, listing their files and validating their columns concurrently."""
    return run_concurrently(
        spark, *(partial(table.read, spark, folder) for table in tables)
    )
