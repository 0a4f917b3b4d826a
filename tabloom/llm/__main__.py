"""Run one corpus job: ``python -m tabloom.llm JOB --input FOLDER --output NEW_FOLDER``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from tabloom.errors import InputError, SizeLimitError
from tabloom.llm import jobs
from tabloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.chat_records,
        jobs.contamination_report,
        jobs.document_fingerprints,
        jobs.duplicate_groups,
        jobs.license_report,
        jobs.quality_scores,
        jobs.repeated_passages,
        jobs.shard_manifest,
        jobs.source_mixture,
        jobs.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result as Parquet and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="tabloom.llm",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit gives one"
    )
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    try:
        JOBS[args.job](spark, args.input).write.parquet(args.output)
    except (InputError, SizeLimitError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
