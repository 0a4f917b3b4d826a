"""Versioned storage backed by numbered directories.

A version is committed once its marker file exists. The marker is written last, so readers never
see a partial write, and nothing is ever overwritten or deleted. Assumes a single writer at a time;
cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tabloom.errors import InputError
from tabloom.sources.storage import Location

_COMMIT_MARKER = "_COMMITTED.json"
_BUCKET_COLUMN = "key_bucket"
_VERSION_PATTERN = re.compile(r"v(\d{9})")


class Version(NamedTuple):
    """A committed version's directory and commit metadata."""

    folder: Location
    facts: dict[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions with arbitrary content."""

    location: Location

    def newest_first(self) -> Iterator[Version]:
        """Lazily yield committed versions, newest first."""
        for name in reversed(self._names()):
            marker = self.location / name / _COMMIT_MARKER
            if marker.exists():
                yield Version(self.location / name, marker.read_json())

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Location]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        names = self._names()
        version_dir = self.location / f"v{int(names[-1][1:]) + 1 if names else 1:09d}"
        yield version_dir
        (version_dir / _COMMIT_MARKER).write_json(metadata)

    def _names(self) -> list[str]:
        return [
            name
            for name in self.location.child_names()
            if _VERSION_PATTERN.fullmatch(name)
        ]


@dataclass(frozen=True)
class StoredTable(VersionedFolder):
    """A versioned Parquet table made up of the latest snapshot and all subsequent appends."""

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with a new snapshot of `rows`."""
        self._write(rows, is_snapshot=True, batch_id=batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. A micro-batch replayed after a restart is not written twice."""
        latest = self.latest()
        last_batch_id = latest.facts["batch_id"] if latest else None
        if batch_id is None or last_batch_id is None or batch_id > last_batch_id:
            self._write(rows, is_snapshot=False, batch_id=batch_id)
        else:
            # A replayed batch must still be evaluated to update the stream's state store.
            rows.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self._scan(self._live_versions())

    def _write(self, rows: DataFrame, **metadata: Any) -> None:
        with self.publish(schema=rows.schema.jsonValue(), **metadata) as version_dir:
            rows.write.parquet(version_dir.path)

    def _live_versions(self) -> list[Version]:
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if version.facts["is_snapshot"]:
                break
        if not versions:
            raise InputError(f"Nothing has been stored at {self.location.path} yet.")
        return versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.location.spark.read.schema(
            StructType.fromJson(versions[0].facts["schema"])
        )
        return reader.parquet(*(version.folder.path for version in versions))


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key and snapshots hash-partitioned into `buckets`.

    `combine` reduces rows to one per key and must be commutative and associative, e.g. keeping the
    latest row or summing counts. A merge writes only a delta. Once more than `compact_after` deltas
    are pending, they are compacted into the affected buckets, and the new snapshot references the
    existing files for all other buckets. Keys must not be null.
    """

    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 32
    buckets: int = 32

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table contents with a new bucketed snapshot of `rows`."""
        self._write_buckets(rows, [None] * self.buckets, batch_id)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes`, using `combine` to merge rows for existing keys."""
        self.append(self.combine(changes), batch_id)
        bucket_versions, deltas = self._parts()
        if len(deltas) <= self.compact_after:
            return
        changes = self._scan(deltas)
        keys = list(self.keys)
        existing = self._scan_buckets(
            bucket_versions, self._touched(changes, bucket_versions)
        )
        merged = self.combine(
            existing.join(changes, keys, "left_semi").unionByName(changes)
        )
        compacted = merged.unionByName(existing.join(changes, keys, "left_anti"))
        self._write_buckets(compacted, bucket_versions, batch_id)

    def read(self) -> DataFrame:
        """Read each key's current row, scanning buckets once and shuffling only affected ones."""
        bucket_versions, deltas = self._parts()
        all_buckets = set(range(len(bucket_versions)))
        if not deltas:
            return self._scan_buckets(bucket_versions, all_buckets)
        changes = self._scan(deltas)
        affected = self._touched(changes, bucket_versions)
        merged = self.combine(
            changes.unionByName(self._scan_buckets(bucket_versions, affected))
        )
        return merged.unionByName(
            self._scan_buckets(bucket_versions, all_buckets - affected)
        )

    def _parts(self) -> tuple[list[str | None], list[Version]]:
        """Return the name of the version storing each bucket, if any, and the pending deltas."""
        *deltas, oldest = versions = self._live_versions()
        if "homes" in oldest.facts:
            return oldest.facts["homes"], deltas
        return [None] * self.buckets, versions

    def _bucket(self, bucket_versions: Sequence[str | None]) -> Column:
        return pmod(xxhash64(*self.keys), lit(len(bucket_versions)))

    def _touched(
        self, changes: DataFrame, bucket_versions: Sequence[str | None]
    ) -> set[int]:
        if not any(bucket_versions):
            return set()
        return {
            bucket
            for (bucket,) in changes.select(self._bucket(bucket_versions))
            .distinct()
            .collect()
        }

    def _scan_buckets(
        self, bucket_versions: Sequence[str | None], bucket_ids: set[int]
    ) -> DataFrame:
        reader = self.location.spark.read.schema(
            StructType.fromJson(self.latest().facts["schema"])
        )
        bucket_dirs = [
            self.location / f"{bucket_versions[i]}/{_BUCKET_COLUMN}={i}"
            for i in bucket_ids
            if bucket_versions[i]
        ]
        df = reader.parquet(*(bucket_dir.path for bucket_dir in bucket_dirs))
        return df if bucket_dirs else df.limit(0)

    def _write_buckets(
        self,
        rows: DataFrame,
        bucket_versions: Sequence[str | None],
        batch_id: int | None,
    ) -> None:
        bucket_versions = list(bucket_versions)
        metadata = {
            "is_snapshot": True,
            "batch_id": batch_id,
            "schema": rows.schema.jsonValue(),
        }
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket(bucket_versions)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        with self.publish(homes=bucket_versions, **metadata) as version_dir:
            bucketed.write.partitionBy(_BUCKET_COLUMN).parquet(version_dir.path)
            for name in version_dir.child_names():
                if name.startswith(_BUCKET_COLUMN):
                    bucket_versions[int(name.partition("=")[2])] = version_dir.name
