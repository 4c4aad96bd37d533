"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from stratafit import plans, streaming
from stratafit.session import build_session

MAX_DISPLAY_ROWS = 50
JOB_PACKAGES = (plans, streaming)


def find_jobs(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a public function that takes a session and an input directory."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_candidate = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if is_candidate and leading_params in (
                    ["spark", "data_dir"],
                    ["spark", "folder"],
                ):
                    jobs[name] = function
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser("stratafit", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_param, *option_params = inspect.signature(job).parameters.values()
        input_description = (
            "Parquet tables" if input_param.name == "data_dir" else "delivered files"
        )
        subparser.add_argument(
            input_param.name, help=f"the folder of {input_description}"
        )
        for param in option_params:
            _add_option(subparser, param)
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to, instead of showing its start",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="of --result",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    file_format = options.pop("format")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.save(output_path, file_format, header=True)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.name == "output_dir":
        parser.add_argument(
            flag, help="the folder for the job's tables; without it they are not kept"
        )
    else:
        parser.add_argument(
            flag,
            type=type(param.default),
            default=param.default,
            help="default: %(default)s",
        )
