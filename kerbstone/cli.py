"""Command-line interface: `kerbstone JOB DATA_DIR OUTPUT [options]`.

Each public function in the job modules becomes a subcommand, with its keyword parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.columns import MissingColumnsError
from kerbstone.plans.outcome import RESULT_TABLE
from kerbstone.queries import (
    audits,
    cleaning,
    features,
    files,
    models,
    places,
    preparation,
    profiles,
    reports,
    samples,
    streams,
)
from kerbstone.runtime.session import build_session
from kerbstone.runtime.writing import write_table

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    preparation,
    cleaning,
    audits,
    profiles,
    samples,
    features,
    files,
    reports,
    places,
    streams,
    models,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output: str, **options: Any
) -> DataFrame:
    """Run a job and write its result to `output`. Jobs that accept `output` handle their own writes."""
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output, **options)
    return write_table(job(spark, data_dir, **options), f"{output}/{RESULT_TABLE}").rows


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run the requested job, preview its result, and return the exit code."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    spark_conf = dict(options.pop("conf"))
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    try:
        result_df = run_job(build_session(spark_conf), job, **options)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
    ) as exc:
        print(f"kerbstone: {exc}", file=sys.stderr)
        return 1
    if n_rows:
        result_df.show(n_rows, truncate=False)
    return 0


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder to read from")
    common.add_argument("output", help="the folder for the job's tables and report")
    common.add_argument(
        "--show", type=int, default=10, metavar="N", help="rows to print (default: 10)"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="kerbstone", description="Run a data preparation job with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=docstring
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if isinstance(default, bool):
            subparser.add_argument(
                f"--{name}", action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, (int, float, str)):
            subparser.add_argument(
                f"--{name}",
                type=type(default),
                default=default,
                help="default: %(default)s",
            )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
