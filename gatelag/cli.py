"""Command-line interface: ``python -m gatelag JOB DATA_DIR [options]``. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from gatelag.curation.selection import Selection
from gatelag.errors import InputError
from gatelag.plans import curation, dashboard, evaluation, features, scoring, training
from gatelag.session import build_session
from gatelag.sources.storage import resolve_output_folder
from gatelag.sources.tables import export_csv, write_table
from gatelag.streaming import flights, predictions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    curation,
    dashboard,
    features,
    training,
    scoring,
    evaluation,
    flights,
    predictions,
)
_DESCRIPTION = "Flight-delay analytics and prediction on Spark."
_NUMERIC_FILTERS = ("months", "weekdays")


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in (hints := get_type_hints(function))
        and hints["return"] is DataFrame
    }


def _add_job_subparser(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        param_type = get_args(hint)[0] if parameter.default is None else hint
        if param_type is Selection:
            for field in fields(Selection):
                element_type = int if field.name in _NUMERIC_FILTERS else str
                subparser.add_argument(
                    f"--{field.name}", nargs="+", type=element_type, help="default: all"
                )
        elif param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif param_type in (str, int, float):
            subparser.add_argument(flag, type=param_type, default=parameter.default)
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result there, named after the job"
    )
    subparser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format for --save",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print unless --save is given",
    )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatelag", description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    description: str = _DESCRIPTION,
) -> int:
    options = vars(build_parser(modules, description).parse_args(argv))
    job = discover_jobs(modules)[options["job"]]
    options["selection"] = Selection(
        **{field.name: options.get(field.name) for field in fields(Selection)}
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gatelag").setLevel(logging.INFO)

    spark = build_session()
    try:
        output_dir = options["save"] and resolve_output_folder(
            spark, options["data_dir"], options["save"]
        )
        result_df = job(
            spark,
            **{
                name: options[name]
                for name in inspect.signature(job).parameters
                if name in options
            },
        )
    except InputError as error:
        print(f"gatelag: {error}", file=sys.stderr)
        return 2
    if output_dir:
        (export_csv if options["format"] == "csv" else write_table)(
            result_df, output_dir, options["job"]
        )
    else:
        result_df.show(options["show"], truncate=False)
    return 0
