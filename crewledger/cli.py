"""Command-line interface. Each job is exposed as a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import PurePosixPath
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crewledger import layout
from crewledger.jobs import Job, get_all_jobs
from crewledger.operators.quality import DataQualityError
from crewledger.plans.ingestion.master_lists import load_master_lists
from crewledger.session import build_session
from crewledger.sources import catalog
from crewledger.sources.files import FORMATS, export
from crewledger.sources.warehouse import LAYERS, Warehouse


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a command, then either show the first rows or export the full result."""
    options = _build_parser(jobs or get_all_jobs()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        result_df = options.command(spark, options)
        if options.output:
            export(result_df, options.output, options.formats)
        else:
            result_df.show(options.show, truncate=False)
    except (AnalysisException, DataQualityError, LookupError, ValueError) as exc:
        sys.exit(f"crewledger: {exc}")


def day(text: str) -> date:
    """Parse a date argument in yyyy-MM-dd format."""
    return date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config argument in key=value format."""
    key, value = text.split("=", 1)
    return key, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common.add_argument(
        "--output", metavar="DIR", help="write the whole result below this folder"
    )
    common.add_argument(
        "--formats",
        nargs="+",
        choices=FORMATS,
        default=["parquet"],
        help="formats for --output",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Workforce data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for command in (_load_lists, _tables, _sql, _publish, _compact):
        name = command.__name__.removeprefix("_")
        admin_parser = subparsers.add_parser(
            name, parents=[common], help=command.__doc__, description=command.__doc__
        )
        admin_parser.add_argument("--warehouse", required=True, metavar="DIR")
        admin_parser.set_defaults(command=command)
    subparsers.choices["load_lists"].add_argument(
        "files", nargs="+", help="such as lists/departments.csv"
    )
    subparsers.choices["sql"].add_argument("query")

    for name, job in sorted(jobs.items()):
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, parents=[common], help=job_doc.splitlines()[0], description=job_doc
        )
        job_parser.add_argument(
            "--data-dir",
            required=True,
            metavar="DIR",
            help="folder of the source tables",
        )
        for parameter in _get_keyword_params(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        job_parser.set_defaults(command=_run, job=job)
    return parser


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` options for a parameter of type ``T``, ``T | None`` or ``Sequence[T]``."""
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        return {"action": "store_true"}
    return {
        "type": {date: day, Warehouse: str}.get(arg_type, arg_type),
        "nargs": "*" if get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_keyword_params(options.job)
    }
    if kwargs.get("warehouse"):
        kwargs["warehouse"] = Warehouse(spark, options.warehouse)
    return options.job(spark, options.data_dir, **kwargs)


def _load_lists(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load master lists from CSV files with a header row, each named after its list."""
    paths = {PurePosixPath(path).stem: path for path in options.files}
    return load_master_lists(
        spark, paths, warehouse=Warehouse(spark, options.warehouse)
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the warehouse's tables with their row counts."""
    return catalog.table_sizes(Warehouse(spark, options.warehouse), layout.ALL_TABLES)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the warehouse tables, using view names such as gold_dim_position."""
    catalog.register_views(Warehouse(spark, options.warehouse), layout.ALL_TABLES)
    return spark.sql(options.query)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the bronze, silver and gold tables as metastore views for BI tools."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = [table for table in layout.ALL_TABLES if table.layer in LAYERS]
    catalog.publish_views(warehouse, tables)
    return catalog.table_sizes(warehouse, tables)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact tables that span multiple writes, and list the directories that can now be expired."""
    return catalog.compact_tables(
        Warehouse(spark, options.warehouse), layout.ALL_TABLES
    )
