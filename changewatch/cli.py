"""Command-line interface: ``changewatch <job> --source <folder> --target <folder> [options]``.

A job is a public function with the signature ``(spark, source, ...)`` in one of the job packages. Help text is
generated from its docstring and options from its keyword-only parameters, so the CLI stays in sync with the code.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from changewatch import learning, plans, streaming
from changewatch.operators.upkeep import TypedColumn
from changewatch.session import build_session
from changewatch.sources.outputs import overwrite_table
from changewatch.streaming.runner import Pace

Job = Callable[..., DataFrame]

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[TypedColumn]: {
        "type": TypedColumn.parse,
        "nargs": "+",
        "metavar": "FAMILY:QUALIFIER:TYPE",
    },
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "source",
        ]:
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return all change feed jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changewatch", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder that holds the input"
        )
        subparser.add_argument(
            "--target", required=True, help="folder under which the job writes"
        )
        subparser.add_argument(
            "--master", help="Spark master URL; by default that of spark-submit"
        )
        for option in _get_job_options(job):
            if not dataclasses.is_dataclass(option.annotation):
                # Datetime options are specific to a feed, so they are required even if they have a default.
                is_required = (
                    option.annotation is datetime or option.default is option.empty
                )
                _add_option(
                    subparser,
                    option.name,
                    option.annotation,
                    option.default,
                    is_required,
                )
                continue
            for field in dataclasses.fields(option.annotation):
                is_required = (
                    option.annotation is Pace and field.name == "batch_interval_ms"
                )
                _add_option(
                    subparser, field.name, field.type, field.default, is_required
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job. If it has no ``target`` parameter, write its result to ``<target>/<job>``."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args["job"]
    options = {
        option.name: _get_option_value(option, args) for option in _get_job_options(job)
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(args["master"])
    if "target" in inspect.signature(job).parameters:
        job(spark, args["source"], args["target"], **options)
    else:
        overwrite_table(
            job(spark, args["source"], **options), args["target"], job.__name__
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    type_: Any,
    default: Any,
    required: bool = False,
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = None if required else "default: %(default)s"
    parser.add_argument(
        flag,
        default=default,
        required=required,
        help=help_text,
        **_ARGPARSE_KWARGS_BY_TYPE[type_],
    )


def _get_option_value(option: inspect.Parameter, args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(option.annotation):
        return option.annotation(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(option.annotation)
            }
        )
    return args[option.name]
