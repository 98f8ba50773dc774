"""Run the marketplace batch pipeline, its staging or reporting step, or a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketmile.catalog import jobs
from marketmile.plans.ingest.transfers import copy_tables
from marketmile.plans.reports.batch import run_batch, run_staging, write_reports
from marketmile.plans.reports.distance import FALLBACK_STATE
from marketmile.plans.reports.staging import CLEANING_STRATEGIES
from marketmile.session import build_session
from marketmile.sources.csv_files import InputError, find_csv_exports
from marketmile.sources.jdbc import JdbcStore
from marketmile.sources.slicing import ColumnRanges
from marketmile.sources.stores import MissingTableError, ParquetStore, TableStore
from marketmile.streaming.runtime import StreamRun

# Read database credentials from the environment to keep them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "MARKETMILE_DB_USER",
    "password": "MARKETMILE_DB_PASSWORD",
}

# Each ``run`` option applies only to jobs that accept at least one of these parameters.
_PARAMETERS_FOR_OPTION = {
    "store": {"store"},
    "work_dir": {"work_dir", "run"},
    "every": {"run"},
    "files_per_batch": {"run"},
    "expire_after": {"run"},
}

_TYPE_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:34}{job.__doc__.splitlines()[0]}")
        return 0
    if options.command == "run":
        _reject_unused_options(parser, options)
        options.set = _parse_job_parameters(parser, options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmile").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    try:
        result = options.action(spark, options)
        result.show(options.rows, truncate=40)
    except (InputError, MissingTableError) as error:
        print(f"marketmile: {error}", file=sys.stderr)
        return 1
    is_rejected = "published" in result.columns and not result.first().published
    return 1 if is_rejected else 0


def _run_batch_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_batch(
        spark,
        **_build_staging_arguments(spark, options),
        limit_percent=options.limit_percent,
        distinct_units=options.distinct_units,
        anchor=options.anchor,
    )


def _run_stage_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_staging(spark, **_build_staging_arguments(spark, options))


def _build_staging_arguments(spark: SparkSession, options: argparse.Namespace) -> dict:
    return {
        "csv_dir": options.csv_dir,
        "store": _create_store(spark, options),
        "paths": _resolve_csv_paths(spark, options),
        "single_line": options.single_line,
        "csv_options": dict(options.csv_option),
        "cleaning": options.cleaning,
        "with_reviews": options.with_reviews,
        "diagnostics": (
            ParquetStore(spark, options.diagnostics) if options.diagnostics else None
        ),
    }


def _run_export_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = _create_store(spark, options)
    if isinstance(source, JdbcStore):
        source.slicings.update(options.slices)
    return copy_tables(source, ParquetStore(spark, options.folder), options.tables)


def _parse_column_ranges(text: str) -> tuple[str, ColumnRanges]:
    table, range_spec = text.split("=", 1)
    column, lower, upper, count = range_spec.split(",")
    parse_bound = datetime.fromisoformat if "-" in lower[1:] else float
    return table, ColumnRanges.even(
        column, parse_bound(lower), parse_bound(upper), int(count)
    )


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_reports(
        _create_store(spark, options),
        distinct_units=options.distinct_units,
        item_report=options.item_report,
        anchor=options.anchor,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    job_kwargs = dict(options.set)
    if "run" in inspect.signature(job).parameters:
        stream_args = options.files_per_batch, options.every, options.expire_after
        job_kwargs["run"] = StreamRun(spark, options.work_dir, *stream_args)
    elif options.work_dir:
        job_kwargs["work_dir"] = options.work_dir
    if options.store:
        job_kwargs["store"] = _create_store(spark, options)
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _resolve_csv_paths(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, str]:
    if not options.find_by_header:
        return dict(options.path)
    return find_csv_exports(spark, options.csv_dir, **dict(options.csv_option)) | dict(
        options.path
    )


def _create_store(spark: SparkSession, options: argparse.Namespace) -> TableStore:
    if not options.store.startswith("jdbc:"):
        return ParquetStore(spark, options.store)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcStore(spark, options.store, {**credentials, **dict(options.jdbc_option)})


def _reject_unused_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    parameters = inspect.signature(jobs()[options.job]).parameters
    for option, target_parameters in _PARAMETERS_FOR_OPTION.items():
        if getattr(options, option) and target_parameters.isdisjoint(parameters):
            parser.error(f"{options.job} has no use for --{option.replace('_', '-')}")


def _parse_job_parameters(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> dict:
    """Parse each ``--set`` value using the type of the job parameter's default."""
    value_parsers = {
        name: _TYPE_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(jobs()[options.job]).parameters.items()
        if type(parameter.default) in _TYPE_PARSERS
    }
    try:
        return {name: value_parsers[name](text) for name, text in options.set}
    except KeyError as error:
        parser.error(
            f"{options.job} has no parameter {error}; it has {sorted(value_parsers)}"
        )
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmile", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    batch = commands.add_parser(
        "batch", help="stage CSV exports and write the four reports"
    )
    stage = commands.add_parser(
        "stage", help="clean CSV exports and replace the staged tables"
    )
    report = commands.add_parser(
        "report", help="write the reports from the staged tables"
    )
    export = commands.add_parser(
        "export", help="copy database tables into Parquet folders"
    )
    run = commands.add_parser("run", help="run one job on Parquet exports")
    commands.add_parser("jobs", help="list the jobs")

    store_help = "a folder, or a jdbc: URL"
    for command in (batch, stage):
        command.add_argument("csv_dir", help="the folder that holds <table>.csv")
        _add_key_value_option(
            command, "--path", "TABLE=PATH", "an input that lies elsewhere"
        )
        command.add_argument(
            "--find-by-header",
            action="store_true",
            help="know the inputs by columns, not names",
        )
        _add_key_value_option(
            command, "--csv-option", "KEY=VALUE", "an option of Spark's CSV source"
        )
        command.add_argument(
            "--single-line",
            action="append",
            default=[],
            metavar="TABLE",
            help="no value of this input spans lines, so its files can be split over tasks",
        )
        command.add_argument(
            "--cleaning", choices=CLEANING_STRATEGIES, default="standard"
        )
        command.add_argument(
            "--with-reviews", action="store_true", help="stage the reviews too"
        )
        command.add_argument(
            "--diagnostics", help="a folder for tables on what the cleaning met"
        )
    for command in (batch, stage, report, export):
        command.add_argument("store", help=store_help)
    for command in (batch, report):
        command.add_argument(
            "--distinct-units",
            action="store_true",
            help="count repeated units of a product once",
        )
        command.add_argument(
            "--anchor", default=FALLBACK_STATE, help="the fallback seller state"
        )
    batch.add_argument(
        "--limit-percent",
        type=float,
        help="write nothing if more of any input's rows fail",
    )
    report.add_argument(
        "--item-report", action=argparse.BooleanOptionalAction, default=True
    )

    export.add_argument("folder", help="where each table's folder goes")
    export.add_argument("tables", nargs="+")
    export.add_argument(
        "--slices",
        action="append",
        default=[],
        type=_parse_column_ranges,
        metavar="TABLE=COLUMN,LOWER,UPPER,COUNT",
        help="how to divide the reading of a table",
    )

    run.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="see the jobs command"
    )
    run.add_argument("data_dir", help="the folder that holds <table>.parquet")
    _add_key_value_option(
        run, "--set", "NAME=VALUE", "a parameter of the job, such as radius_km=20"
    )
    run.add_argument("--output", help="a new folder for the result, as Parquet")
    run.add_argument("--store", help=f"where the job keeps its tables: {store_help}")
    run.add_argument("--work-dir", help="where the job keeps its files from run to run")
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )
    run.add_argument(
        "--expire-after",
        type=int,
        help="batches after which a stream deletes what it superseded",
    )

    actions = {
        batch: _run_batch_command,
        stage: _run_stage_command,
        report: _run_report_command,
        export: _run_export_command,
        run: _run,
    }
    for command, action in actions.items():
        command.set_defaults(action=action)
        command.add_argument(
            "--rows", type=int, default=40, help="result rows to print"
        )
        _add_key_value_option(command, "--conf", "KEY=VALUE", "a Spark setting")
        _add_key_value_option(
            command, "--jdbc-option", "KEY=VALUE", "an option of Spark's JDBC source"
        )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar=metavar, help=help_text
    )
