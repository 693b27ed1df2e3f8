"""Run a warehouse job, or a SQL statement over a stored warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import Job, find_jobs
from tillhouse.layers import Warehouse
from tillhouse.plans.runner import LoadFailed
from tillhouse.session import build_session
from tillhouse.storage.scratch import stage

EXIT_LOAD_FAILED = 1
EXIT_CHECK_FAILED = 3

# argparse settings keyed by the job parameter's type annotation; other options are parsed as strings.
_OPTION_TYPES = {
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "*"},
}
_OPTION_HELP = {
    "source": "a folder of extracts, or a stored warehouse",
    "target": "the warehouse to write to; without one the job is a trial run",
    "as_of": "the reporting day; a full refresh takes today, and other loads keep the day that is stored",
    "every": "keep running, and look for new files at this interval, such as '5 minutes'",
}

_logger = logging.getLogger("tillhouse")


def sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the bronze, silver and gold tables of a stored warehouse."""
    Warehouse.at(spark, source).enter_in_catalog()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return 0 on success, or a non-zero exit code if a load or data quality check fails."""
    options = vars(_build_parser().parse_args(argv))
    job, output_path, max_rows = (
        options.pop(name) for name in ("job", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except LoadFailed as exc:
        _logger.error("%s: %s", exc, exc.__cause__)
        return EXIT_LOAD_FAILED

    is_quality_check = "passed" in result_df.columns
    if is_quality_check:
        result_df = stage(result_df)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        # Job results are unordered, so sort them for display. A SQL statement may have its own ORDER BY.
        (result_df if job is sql else result_df.orderBy(*result_df.columns)).show(
            max_rows, truncate=False
        )
    return (
        EXIT_CHECK_FAILED
        if is_quality_check and not result_df.filter("NOT passed").isEmpty()
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (find_jobs() | {"sql": sql}).items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter except the Spark session; parameters with a default are optional."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        type_kwargs = _OPTION_TYPES.get(
            parameter.annotation.removesuffix(" | None"), {}
        )
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(name, help=_OPTION_HELP.get(name), **type_kwargs)
        else:
            display_default = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            help_text = (
                _OPTION_HELP.get(name)
                if default is None
                else f"default: {display_default}"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=help_text,
                **type_kwargs,
            )
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    subparser.add_argument(
        "--rows", type=int, default=60, help="the number of rows to show"
    )
    subparser.set_defaults(job=job)
