"""Command-line interface: ``quern <study> <job> ...`` runs a job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quern.plans import (
    books,
    crime,
    diabetes,
    digit_networks,
    digits,
    events,
    fever,
    heart,
    housing,
    housing_regression,
    posts,
    sms,
    stations,
    thermal,
    weather,
    wine,
)
from quern.runtime import build_session
from quern.streaming import jobs as stream

STUDIES = {
    "weather": weather,
    "stations": stations,
    "books": books,
    "diabetes": diabetes,
    "heart": heart,
    "thermal": thermal,
    "fever": fever,
    "sms": sms,
    "posts": posts,
    "wine": wine,
    "crime": crime,
    "housing": housing,
    "housing-regression": housing_regression,
    "digits": digits,
    "digit-networks": digit_networks,
    "events": events,
    "stream": stream,
}
# Argument parsers keyed by type annotation prefix. Callables and other objects can only be passed from Python.
_ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "Mapping": json.loads,
    "Sequence": json.loads,
}


def discover_jobs(study: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first parameter is ``spark``, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for name, function in vars(study).items()
        if inspect.isfunction(function)
        and function.__module__ == study.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(
    available: Mapping[str, ModuleType] = STUDIES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each study and job."""
    parser = argparse.ArgumentParser(
        prog="quern", description="From raw tables and text to evaluated models."
    )
    studies = parser.add_subparsers(required=True, metavar="study")
    for study_name, study in available.items():
        jobs = studies.add_parser(study_name, **_help_kwargs(study)).add_subparsers(
            required=True, metavar="job"
        )
        for name, job in discover_jobs(study).items():
            _add_arguments(jobs.add_parser(name, **_help_kwargs(job)), job)
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, ModuleType] = STUDIES
) -> None:
    """Run one job, and save its main result or show the first rows."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("quern").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def _help_kwargs(obj: object) -> dict[str, str]:
    docstring = inspect.getdoc(obj).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the main result as Parquet to this new folder",
    )
    for name, param in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default_kwargs = {"default": param.default, "help": "default: %(default)s"}
        converter = next(
            (
                fn
                for prefix, fn in _ARGUMENT_PARSERS.items()
                if param.annotation.startswith(prefix)
            ),
            None,
        )
        if param.default is param.empty:
            parser.add_argument(name, type=converter)
        elif param.annotation == "bool":
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **default_kwargs
            )
        elif converter:
            parser.add_argument(flag, type=converter, **default_kwargs)
