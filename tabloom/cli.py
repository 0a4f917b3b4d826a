"""The command line: list the jobs, run one, or predict and back-test with a saved pipeline."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from tabloom.errors import InputError, SizeLimitError
from tabloom.jobs import get_all_jobs
from tabloom.plans.rescoring import (
    TASKS,
    back_test_saved_pipeline,
    predict_with_saved_pipeline,
)
from tabloom.session import build_session
from tabloom.sources.storage import Location
from tabloom.sources.versions import StoredTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job_fn in get_all_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job_fn).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    try:
        if args.command == "run":
            _run_job(spark, args)
        else:
            _use_saved_pipeline(spark, args)
    except (InputError, SizeLimitError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job, save its output as a new version of ``result``, and show the first rows."""
    job_fn = get_all_jobs()[args.job]
    parameters = inspect.signature(job_fn).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in parameters else {}
    if args.changes:
        if "settings" not in parameters:
            raise InputError(f"{args.job} has no settings to change.")
        job_kwargs["settings"] = _apply_overrides(
            parameters["settings"].default, args.changes
        )

    result_table = StoredTable(Location(spark, args.output) / "result")
    result_table.replace(job_fn(spark, args.input, **job_kwargs))
    result_table.read().show()


def _use_saved_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    pipeline_args = spark, TASKS[args.task], args.model, args.input, args.output
    if args.command == "predict":
        predict_with_saved_pipeline(*pipeline_args)
    else:
        back_test_saved_pipeline(*pipeline_args).show()


def _apply_overrides(settings: Any, overrides: Sequence[str]) -> Any:
    """Return the settings with ``name=value`` overrides applied to their scalar fields."""
    parsers = {
        int: int,
        float: float,
        str: str,
        bool: {"true": True, "false": False}.__getitem__,
    }
    types = {
        name: type(value)
        for name, value in vars(settings).items()
        if type(value) in parsers
    }
    for override in overrides:
        name, _, raw_value = override.partition("=")
        try:
            settings = dataclasses.replace(
                settings, **{name: parsers[types[name]](raw_value)}
            )
        except (KeyError, ValueError) as error:
            choices = ", ".join(
                f"{key} ({type_.__name__})" for key, type_ in types.items()
            )
            raise InputError(
                f"Cannot set {override}. The settings are: {choices}."
            ) from error
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and what they do")

    run = commands.add_parser("run", help="run a job")
    run.add_argument(
        "job", choices=list(get_all_jobs()), metavar="JOB", help="a name from 'list'"
    )
    run.add_argument(
        "--set",
        action="append",
        dest="changes",
        metavar="NAME=VALUE",
        help="change a setting of a training job, such as epochs=5; may be repeated",
    )
    predict = commands.add_parser(
        "predict", help="predict a test table with a saved pipeline"
    )
    back_test = commands.add_parser(
        "back-test", help="judge a saved pipeline on labelled rows"
    )
    back_test.add_argument("--input", required=True, help="a labelled Parquet table")
    for command in (run, predict):
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
    for command in (predict, back_test):
        command.add_argument("task", choices=list(TASKS))
        command.add_argument(
            "--model", required=True, help="the 'model' folder of a training job"
        )
    for command in (run, predict, back_test):
        command.add_argument("--output", required=True, help="the folder to write to")
        command.add_argument(
            "--master", help="a Spark master, unless spark-submit gives one"
        )
    return parser
