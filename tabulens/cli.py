"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabulens.plans import (
    comparisons,
    distributions,
    evaluation,
    explanation,
    failure_report,
    failure_training,
    features,
    prediction,
    profiling,
    sampling,
    sensor_distributions,
    sensors,
    table_training,
    wafer_training,
)
from tabulens.session import build_session
from tabulens.sources.tables import ResultFolder
from tabulens.streaming import daily_metrics, sensor_ingest, wafers

JOB_MODULES = (
    profiling,
    comparisons,
    distributions,
    sensors,
    sensor_distributions,
    features,
    sampling,
    evaluation,
    explanation,
    table_training,
    wafer_training,
    failure_training,
    failure_report,
    prediction,
    sensor_ingest,
    wafers,
    daily_metrics,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _get_option_parser(param: inspect.Parameter) -> Callable[[str], object]:
    """Return the function that parses a job parameter from its command-line value.

    Non-string values are parsed as JSON. For dataclasses, the JSON overrides individual fields of
    the default.
    """
    if dataclasses.is_dataclass(param.default):
        return lambda text: dataclasses.replace(param.default, **json.loads(text))
    return str if param.annotation in (str, str | None) else json.loads


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabulens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for param in inspect.signature(job).parameters.values():
            if param.name != "spark":
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=param.default is param.empty,
                    default=argparse.SUPPRESS,
                    type=_get_option_parser(param),
                )
        subparser.add_argument(
            "--result-dir", help=f"save the main table there as {name}.parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and show the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabulens").setLevel(logging.INFO)

    spark = build_session()
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if result_dir:
        result_df = ResultFolder(spark, result_dir).write(job_name, result_df)
    result_df.show()
