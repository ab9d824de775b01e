"""Run a job: ``python -m rollbook JOB --input FOLDER [--store FOLDER] [--result FOLDER]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from typing import Any, get_args

from rollbook.jobs import Job, discover_jobs
from rollbook.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
}


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the ``add_argument`` kwargs for a job's keyword parameter. Lists are parsed as JSON."""
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, **common_kwargs}
    return {"type": _ARG_PARSERS.get(param_type, json.loads), **common_kwargs}


def _add_job_subparser(subparsers: Any, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument("--input", required=True, help="folder of the input tables")
    subparser.add_argument(
        "--store", help="folder of the store; without it, nothing is kept"
    )
    subparser.add_argument(
        "--result", help="new folder for the result; without it, rows are shown"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, input_dir, store_dir, result_dir = map(
        options.pop, ("job", "input", "store", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    result = job(build_session(), input_dir, store_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()
