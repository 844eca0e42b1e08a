"""Command-line interface: ``python -m stampcard JOB --option value``.

Every job is a function that takes a SparkSession and returns a DataFrame. Its name becomes the
subcommand, its docstring the help text, and its remaining parameters the options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stampcard.ingest import jobs as ingest_jobs
from stampcard.ingest.end_to_end import analyse_csv_exports, analyse_raw_log
from stampcard.ingest.landing import land_files
from stampcard.ingest.log_conversion import convert_log_to_avro
from stampcard.ingest.resumable import load_new_log_files
from stampcard.ingest.staged_load import staged_load
from stampcard.plans import jobs as report_jobs
from stampcard.quality import jobs as quality_jobs
from stampcard.recommend import jobs as recommend_jobs
from stampcard.session import build_session
from stampcard.sources.csv_files import read_inferred_csv
from stampcard.sources.warehouse import Warehouse
from stampcard.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    """Parse ``name=value`` strings into a dict."""
    return dict(pair.split("=", 1) for pair in pairs)


def sql(
    spark: SparkSession, data_dir: str, query: str, values: Sequence[str] = ()
) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables.

    Each ``name=value`` in ``values`` is bound to the named parameter ``:name``, never interpolated.
    """
    Warehouse(spark, data_dir).register_views()
    return spark.sql(query, args=_parse_key_value_pairs(values))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_jobs() -> dict[str, Job]:
    """Return the file-based jobs, followed by the public functions of each ``jobs`` module."""
    jobs: list[Job] = [
        convert_log_to_avro,
        staged_load,
        load_new_log_files,
        land_files,
        read_inferred_csv,
        analyse_raw_log,
        analyse_csv_exports,
        sql,
    ]
    for module in (
        ingest_jobs,
        quality_jobs,
        report_jobs,
        streaming_jobs,
        recommend_jobs,
    ):
        jobs += get_module_jobs(module).values()
    return {job.__name__: job for job in jobs}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=getattr(value_type, "parse", value_type),
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    common.add_argument(
        "--expect-empty", action="store_true", help="fail if the result has rows"
    )
    common.add_argument(
        "--conf", metavar="KEY=VALUE", nargs="+", default=(), help="Spark settings"
    )


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stampcard", description="Run a stampcard job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        _add_common_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stampcard").setLevel(logging.INFO)
    spark = build_session(_parse_key_value_pairs(args.conf))
    values = [
        getattr(args, parameter.name) for parameter in _get_job_parameters(args.job)
    ]
    result_df = args.job(spark, *values)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    if args.expect_empty and not result_df.isEmpty():
        raise SystemExit(f"{args.job.__name__} found rows")
