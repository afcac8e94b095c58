"""Command-line interface: ``python -m crashlens JOB INPUT [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import SparkSession

from crashlens.models.settings import Settings
from crashlens.plans import (
    associations,
    deliveries,
    estimates,
    features,
    model_quality,
    predictions,
    preparation,
    profiles,
    reports,
    retraining,
    study,
    tuning,
    updates,
)
from crashlens.streaming import csv_folder, feed

_JOB_MODULES = (
    study,
    deliveries,
    profiles,
    preparation,
    reports,
    associations,
    features,
    predictions,
    model_quality,
    tuning,
    retraining,
    estimates,
    updates,
    csv_folder,
    feed,
)
_INPUTS = {
    "data_dir": "the folder that holds the Parquet tables",
    "path": "a CSV file, a folder of them, or a pattern",
}
_OPTIONS = {
    "year": (int, "the year to study (default: %(default)s)"),
    "folder": (str, "where the job keeps its tables (default: a new scratch folder)"),
    "clean_folder": (
        str,
        "where clean_collisions stores, and other jobs read, the cleaned table",
    ),
    "every": (
        str,
        "keep running, and look for input at this interval, such as '1 minute'",
    ),
}


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` that take an input path, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _INPUTS.keys() & inspect.signature(function).parameters.keys()
    }


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="crashlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for param_name, param in inspect.signature(job).parameters.items():
            if param_name in _INPUTS:
                subparser.add_argument(param_name, help=_INPUTS[param_name])
            elif param_name in _OPTIONS:
                arg_type, help_text = _OPTIONS[param_name]
                _add_option(subparser, param_name, arg_type, param.default, help_text)
            elif param_name == "settings":
                for field in fields(Settings):
                    help_text = f"{field.metadata['meaning']} (default: %(default)s)"
                    _add_option(
                        subparser,
                        field.name,
                        type(field.default),
                        field.default,
                        help_text,
                    )
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        subparser.add_argument(
            "--output", help="write Parquet below this folder instead of printing"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    arg_type: type,
    default: object,
    help_text: str,
) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", type=arg_type, default=default, help=help_text
    )


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the selected job and print or write its results. ``jobs`` defaults to collision jobs."""
    jobs = jobs or find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, num_rows, output_dir = (
        options.pop(key) for key in ("job", "rows", "output")
    )
    if settings_kwargs := {
        s.name: options.pop(s.name) for s in fields(Settings) if s.name in options
    }:
        options["settings"] = Settings(**settings_kwargs)
    spark = SparkSession.builder.appName(f"crashlens {job_name}").getOrCreate()
    results = jobs[job_name](spark, **options)
    for table_name, df in (
        results if isinstance(results, dict) else {job_name: results}
    ).items():
        if output_dir:
            df.write.parquet(f"{output_dir}/{table_name}")
        else:
            print(table_name)
            df.show(num_rows, truncate=False)
