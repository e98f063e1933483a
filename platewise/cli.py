"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from platewise.jobs import Job, get_folder_jobs, get_live_jobs
from platewise.session import session_builder
from platewise.streaming.consumer import Pace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    run_job(
        session_builder(f"platewise {options['job'].__name__}").getOrCreate(), **options
    )


def run_job(
    spark: SparkSession, job: Job, result: str | None, **job_kwargs: Any
) -> None:
    """Run a job and write its output to the new directory ``result``, or show the first rows if none is given."""
    if "files_per_batch" in job_kwargs:
        job_kwargs["pace"] = Pace(
            job_kwargs.pop("files_per_batch"), job_kwargs.pop("every")
        )
    result_df = job(spark, **job_kwargs)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=40)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platewise", description="Run one job on an input folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_folder_jobs() | get_live_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result",
            help="a new folder in which to store the returned rows as Parquet",
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if hints[parameter.name] is Pace:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that are waiting"
            )
            subparser.add_argument(
                "--every",
                help="keep running, with a batch this often, such as '5 minutes'",
            )
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        converter = _get_type_converter(hints[parameter.name])
        if parameter.default is parameter.empty:
            subparser.add_argument(option, type=converter, required=True)
        elif converter is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            nargs = "+" if get_origin(hints[parameter.name]) is Sequence else None
            subparser.add_argument(
                option,
                type=converter,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_type_converter(hint: Any) -> Callable[[str], Any]:
    base_type = next(iter(get_args(hint)), hint)
    return {date: date.fromisoformat, datetime: _instant}.get(base_type, base_type)


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
