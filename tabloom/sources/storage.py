"""Hadoop file system paths, and I/O for the small files that jobs store alongside their tables."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabloom.session import get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system the session can access. Use ``/`` to join paths."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isDirectory()
        )

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def file_versions(self) -> list[str]:
        """Return the name, size and modification time of this file or of each directory entry."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(
            f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}"
            for status in statuses
        )

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._hadoop_path, self._hadoop_path):
            raise OSError(f"Could not create {self.path}")

    def read_json(self) -> Any:
        """Read a value written by `write_json`."""
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Write a small value to a new JSON file."""
        self.write_bytes(json.dumps(value, indent=1).encode())

    def read_array(self) -> np.ndarray:
        """Read an array written by `write_array`."""
        return np.load(io.BytesIO(self.read_bytes()), allow_pickle=False)

    def write_array(self, array: np.ndarray) -> None:
        """Write an array to a new file in NumPy's ``.npy`` format."""
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        self.write_bytes(buffer.getvalue())

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the session's checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def resolve_location(spark: SparkSession, path: str | None, purpose: str) -> Location:
    """Return the location for `path`, or a new scratch location if no path is given."""
    return Location(spark, path) if path else get_scratch_location(spark, purpose)


@contextmanager
def work_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a scratch directory deleted on exit.

    The directory is under the shared checkpoint directory, so the tables survive executor loss.
    Collect or checkpoint any results that are needed later before leaving the block.
    """
    scratch_dir = get_scratch_location(spark, purpose)
    try:
        yield lambda df: (scratch_dir / uuid.uuid4().hex).write_table(df)
    finally:
        scratch_dir._file_system.delete(scratch_dir._hadoop_path, True)
