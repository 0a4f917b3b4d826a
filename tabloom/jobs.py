"""Job registration and discovery."""

from __future__ import annotations

import functools
import importlib
import pkgutil
from collections.abc import Callable
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tabloom.session import limit_codegen_method_size

Arguments = ParamSpec("Arguments")
Job = Callable[Concatenate[SparkSession, Arguments], DataFrame]

_JOB_PACKAGES = ("tabloom.plans", "tabloom.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job[Arguments]) -> Job[Arguments]:
    """Register a CLI job and limit codegen method size, even on externally created sessions."""

    @functools.wraps(function)
    def run(
        spark: SparkSession, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        limit_codegen_method_size(spark)
        return function(spark, *args, **kwargs)

    _jobs[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
