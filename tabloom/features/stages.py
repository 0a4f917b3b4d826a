"""Adapters that wrap this package's operators as ``pyspark.ml`` pipeline stages.

A recipe is a plain list of `Screen`, `FunctionTransformer`, `FunctionEstimator` and
`ParallelEstimator` stages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame

from tabloom.operators.cleaning import invalid_text_reason
from tabloom.session import run_concurrently

Recipe = list[Estimator | Transformer]
StageType = TypeVar("StageType", bound=Transformer)


class Stage(Transformer):
    """Base class for dataclass transformers, whose fields hold all the state to persist."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False, init=False)
class FunctionTransformer(Stage):
    """A stateless transformer that calls ``operator(df, **arguments)``."""

    operator: Callable[..., DataFrame]
    arguments: dict[str, Any]

    def __init__(
        self,
        operator: Callable[..., DataFrame],
        arguments: dict[str, Any] | None = None,
        **kwargs: Any,
    ) -> None:
        super().__init__()
        self.operator = operator
        self.arguments = {**(arguments or {}), **kwargs}

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.operator(df, **self.arguments)


@dataclass(eq=False)
class Screen(Stage):
    """An initial stage that keeps rows whose `columns` contain only nulls or `allowed` values."""

    columns: list[str]
    allowed: list[str]

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with a ``reason`` column, for the job to quarantine."""
        reason = invalid_text_reason(self.columns, self.allowed)
        return df.filter(reason.isNotNull()).withColumn("reason", reason)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.filter(invalid_text_reason(self.columns, self.allowed).isNull())


class FunctionEstimator(Estimator):
    """An estimator that calls ``fit_fn(df, **kwargs)`` to produce a fitted transformer."""

    def __init__(self, fit_fn: Callable[..., Transformer], **kwargs: Any) -> None:
        super().__init__()
        self._fitter = partial(fit_fn, **kwargs)

    def _fit(self, df: DataFrame) -> Transformer:
        return self._fitter(df)


class ParallelEstimator(Estimator):
    """Fits several stages concurrently. The stages must read different columns."""

    def __init__(self, *stages: Estimator) -> None:
        super().__init__()
        self._stages = stages

    def _fit(self, df: DataFrame) -> PipelineModel:
        fit_fns = (partial(stage.fit, df) for stage in self._stages)
        return PipelineModel(run_concurrently(df.sparkSession, *fit_fns))


def fit_transform(recipe: Recipe, df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit a recipe and transform the same DataFrame, building the query plan only once."""
    fitted_stages = []
    for stage in recipe:
        fitted_stages.append(stage.fit(df) if isinstance(stage, Estimator) else stage)
        df = fitted_stages[-1].transform(df)
    return chain(*fitted_stages), df


def chain(*stages: Transformer) -> PipelineModel:
    """Combine stages and nested pipelines into one flat pipeline."""
    return PipelineModel(_flatten_stages(stages))


def find_stage(pipeline: PipelineModel, stage_type: type[StageType]) -> StageType:
    """Return the pipeline's first stage of the given type."""
    for stage in _flatten_stages([pipeline]):
        if isinstance(stage, stage_type):
            return stage
    raise LookupError(f"The pipeline has no {stage_type.__name__} stage.")


def _flatten_stages(stages: Sequence[Transformer]) -> list[Transformer]:
    return [
        stage
        for item in stages
        for stage in (
            _flatten_stages(item.stages) if isinstance(item, PipelineModel) else [item]
        )
    ]
