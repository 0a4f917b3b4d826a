"""Early stopping and learning rate halving, shared by training and audits of logged runs."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabloom.functions.columns import quoted
from tabloom.shipping import ship_package

# Halve the learning rate after PLATEAU_EPOCHS consecutive epochs that fail to beat the last
# improvement by a relative margin of PLATEAU_MIN_DELTA.
PLATEAU_EPOCHS = 4
PLATEAU_MIN_DELTA = 1e-4


class EpochDecision(NamedTuple):
    """The result of applying a stopping rule to one epoch.

    `rate_factor` multiplies the initial learning rate to give the rate for the next epoch.
    """

    improved: bool
    is_best: bool
    is_stop: bool
    rate_factor: float


@dataclass(frozen=True)
class StoppingRule:
    """An early stopping rule that monitors one metric across epochs.

    An epoch improves if it beats `baseline` and all earlier epochs by more than `tolerance`.
    Training stops after `patience` consecutive epochs without improvement; None disables stopping.
    """

    metric: str
    maximize: bool
    patience: int | None = None
    halve_on_plateau: bool = True
    baseline: float | None = None
    tolerance: float = 0.0

    def judge(self, values: Iterable[float]) -> list[EpochDecision]:
        """Return one decision per epoch, up to and including the epoch that stops the run."""
        sign = 1 if self.maximize else -1
        best_value = -math.inf if self.baseline is None else sign * self.baseline
        plateau_threshold, rate_factor = -math.inf, 1.0
        unimproved_epochs = plateau_length = 0
        decisions, best_index = [], None
        for value in (sign * value for value in values):
            improved = value > best_value + self.tolerance
            best_value = max(best_value, value)
            unimproved_epochs = 0 if improved else unimproved_epochs + 1
            best_index = len(decisions) if improved else best_index

            plateau_length += 1
            if value > plateau_threshold:
                plateau_threshold = value * (1 + sign * PLATEAU_MIN_DELTA)
                plateau_length = 0
            elif plateau_length == PLATEAU_EPOCHS and self.halve_on_plateau:
                rate_factor, plateau_length = rate_factor / 2, 0

            decisions.append(
                EpochDecision(
                    improved, False, unimproved_epochs == self.patience, rate_factor
                )
            )
            if decisions[-1].is_stop:
                break
        return [
            decision._replace(is_best=i == best_index)
            for i, decision in enumerate(decisions)
        ]


def apply_stopping_rule(
    epochs: DataFrame, run_column: str, epoch_column: str, rule: StoppingRule
) -> DataFrame:
    """Apply a rule to a DataFrame with one row per run and epoch, adding `EpochDecision` columns.

    Epochs after a run's early stop are dropped.
    """
    metrics = epochs.select(*map(quoted, (run_column, epoch_column, rule.metric)))
    decision_schema = StructType.fromDDL(
        "improved boolean, is_best boolean, is_stop boolean, rate_factor double"
    )

    def evaluate_run(history: pa.Table) -> pa.Table:
        history = history.sort_by(epoch_column)
        decisions = rule.judge(history[rule.metric].to_pylist())
        result = history.slice(0, len(decisions))
        for name, values in zip(
            EpochDecision._fields, zip(*decisions, strict=True), strict=True
        ):
            result = result.append_column(name, pa.array(values))
        return result

    ship_package(epochs.sparkSession)
    return metrics.groupBy(quoted(run_column)).applyInArrow(
        evaluate_run, StructType([*metrics.schema, *decision_schema])
    )
