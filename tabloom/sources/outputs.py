"""Output folder layout and writers for a job run's tables, reports and model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabloom.errors import InputError
from tabloom.session import run_concurrently
from tabloom.sources.csv import CSV_DIALECT
from tabloom.sources.storage import Location, resolve_location

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """Standard job output layout: ``predictions``, ``model``, ``quarantine`` and ``reports``."""

    folder: Location

    @classmethod
    def create(cls, spark: SparkSession, path: str | None, job_name: str) -> JobOutput:
        """Use `path`, which must be new or empty, or else a folder in the checkpoint directory."""
        folder = resolve_location(spark, path, job_name)
        if path and folder.child_names():
            raise InputError(
                f"{path} already holds files. Give every run its own output folder."
            )
        logger.info("%s writes to %s", job_name, folder.path)
        return cls(folder)

    @property
    def predictions(self) -> Location:
        """The output location for predictions."""
        return self.folder / "predictions"

    @property
    def model(self) -> Location:
        """The output location for the fitted pipeline."""
        return self.folder / "model"

    @property
    def best_weights(self) -> Location:
        """The checkpoint location for the network weights from the best epoch so far."""
        return self.folder / "best_weights"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back to avoid recomputation."""
        return (self.folder / name).write_table(df)

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Write rejected rows and their rejection reasons to ``quarantine`` for review."""
        rejected_df.write.parquet((self.folder / "quarantine").path)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable CSV report to ``reports/<name>``."""
        path = (self.folder / "reports" / name).path
        df.write.options(header=True, **CSV_DIALECT).csv(path)
        logger.info("Wrote the report %s", path)

    def reports(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write several named reports concurrently."""

        def write_report(name: str) -> None:
            self.report(name, builders[name]())

        run_concurrently(
            self.folder.spark, *(partial(write_report, name) for name in builders)
        )

    def figures(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``reports/<name>.json``."""
        logger.info("%s: %s", name, metrics)
        (self.folder / "reports" / f"{name}.json").write_json(metrics)

    def history(
        self, epoch_metrics: Sequence[Mapping[str, Any]], name: str = "history"
    ) -> None:
        """Write per-epoch training metrics to ``reports/<name>.json``."""
        (self.folder / "reports" / f"{name}.json").write_json(epoch_metrics)
