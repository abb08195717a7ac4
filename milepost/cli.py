"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from milepost.jobs import JOBS
from milepost.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, data_dir, result_dir, master = (
        options.pop(name) for name in ("job", "data", "result", "master")
    )
    result_df = jobs[job_name](build_session(master), data_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build one subcommand per job, with an option for each job parameter after the first two."""
    parser = argparse.ArgumentParser(prog="milepost", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data", help="folder of input tables")
        subparser.add_argument(
            "--result", help="new folder for the result; else rows are shown"
        )
        subparser.add_argument("--master", help="Spark master, such as local[*]")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_get_option_parser(parameter),
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}",
            )
    return parser


def _get_option_parser(parameter: inspect.Parameter):
    """Return the type converter for an option. Numbers, booleans and lists are parsed as JSON."""
    if parameter.name == "output" or isinstance(parameter.default, str):
        return str
    return (
        datetime.fromisoformat
        if isinstance(parameter.default, datetime)
        else json.loads
    )
