"""Read and write RFC 4180 CSV with headers: quotes are doubled and may enclose line breaks."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from marketmile.concurrency import run_concurrently
from marketmile.functions.numbers import named
from marketmile.operators.reshape import union_tables
from marketmile.sources.exports import Exports
from marketmile.sources.folders import Folder
from marketmile.sources.schemas import (
    CUSTOMER_ZIP,
    EXPORTED_TABLES,
    SAMPLE_ZIP,
    SCHEMAS,
    SELLER_ZIP,
    TEXT,
)

log = logging.getLogger(__name__)

OPTIONAL_TABLES = ("order_reviews",)
# Cleaning rebuilds the rows of these tables, so undeclared columns cannot be passed through.
_REBUILT_TABLES = ("products", "category_translation", "geolocation")

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "columnPruning": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The CSV reader parses 19,90 as 1990 and accepts only one spelling of NaN and infinity. A cast
# rejects 19,90 and accepts all spellings, so these types are read as strings and then cast.
_CAST_AFTER_READING = (DecimalType, DoubleType)
_CORRUPT_RECORD_COLUMN = "_unparsed_record"
_NOT_BLANK = r"[^\x00-\x20]"
_ONE_TASK_PER_FILE = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # Otherwise a limit scans only as many partitions as it needs to return its rows.
    "spark.sql.limit.initialNumPartitions": str(2**31 - 1),
}


class InputError(ValueError):
    """A CSV input or one of its columns is missing."""


def csv_path(folder: str, table: str) -> str:
    """Return the default path of a table's CSV file or folder of CSV files."""
    return f"{folder}/{table}.csv"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, preserving whitespace and zero-padding zip code prefixes."""
    padded_zips = {
        name: F.when(F.col(name).isNotNull(), F.format_string("%05d", name))
        for name in (CUSTOMER_ZIP, SELLER_ZIP, SAMPLE_ZIP)
        if name in rows.columns
    }
    rows.withColumns(padded_zips).write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite"
    )


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the tables concurrently to their default paths under ``folder``."""
    write_tasks = {
        name: partial(write_csv, tables[name], csv_path(folder, name))
        for name in tables
    }
    run_concurrently(spark, write_tasks)


def read_csv_as_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read all source columns, as strings unless ``inferSchema=True`` is passed."""
    schema = StructType()
    if options.get("inferSchema"):
        schema = spark.read.options(**{**_READ_OPTIONS, **options}).csv(path).schema
    return read_csv(spark, path, schema, keep_undeclared=True, **options)


def read_csv_header(spark: SparkSession, path: str, **options) -> list[str]:
    """Return the column names from the first file's header."""
    return _probe_csv(spark, path, options).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_undeclared: bool = False,
    **options,
) -> DataFrame:
    """Read the declared columns, matching each file's header by name, ignoring order and case.

    With ``keep_undeclared``, all source columns keep their positions and undeclared ones are read
    as strings. Every file's header is validated eagerly. Empty strings are read as null and blank
    lines are skipped, but a malformed record or value fails the job that reads it.

    Values may span lines, so each file is read by one task. If they do not, pass
    ``multiLine=False`` to let Spark split files across tasks.
    """
    header_groups = _group_files_by_header(spark, path, options)
    errors = [
        f"{paths[0]} lacks the columns {', '.join(missing)}"
        for header, paths in header_groups
        if (
            missing := [
                n for n in schema.names if n.lower() not in map(str.lower, header)
            ]
        )
    ]
    if errors:
        raise InputError("; ".join(errors))
    df = union_tables(
        _read_files_with_header(spark, paths, header, schema, options)
        for header, paths in header_groups
    )
    return df if keep_undeclared else df.select(*map(named, schema.names))


def find_csv_exports(spark: SparkSession, folder: str, **options) -> dict[str, str]:
    """Map exported table names to a folder's ``*.csv`` paths by matching headers to schemas."""
    table_by_columns = {
        frozenset(SCHEMAS[name].names): name for name in EXPORTED_TABLES
    }
    paths: dict[str, str] = {}
    for entry in Folder(spark, folder).names():
        if not entry.endswith(".csv"):
            continue
        path = f"{folder}/{entry}"
        header = read_csv_header(spark, path, **options)
        table = table_by_columns.get(frozenset(name.lower() for name in header))
        if table in paths:
            raise InputError(
                f"both {paths[table]} and {path} have the columns of {table}"
            )
        if table:
            paths[table] = path
    return paths


def read_csv_exports(
    spark: SparkSession,
    folder: str,
    paths: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    schemas: Mapping[str, StructType] | None = None,
    **options,
) -> Exports:
    """Read the nine tables of an export, validating all paths and headers up front.

    ``paths`` overrides default table paths, and ``single_line`` lists the tables without multiline
    values. ``schemas`` replaces the default tables and their schemas.
    A single ``InputError`` lists every missing input and column. No report requires the reviews,
    so their input errors are logged, and raised only when that table is accessed.
    """
    paths = dict(paths or {})
    schemas = schemas or {name: SCHEMAS[name] for name in EXPORTED_TABLES}
    if unknown_tables := sorted({*paths, *single_line} - schemas.keys()):
        raise InputError(f"no exported table is called {', '.join(unknown_tables)}")

    def try_read_table(name: str) -> DataFrame | InputError:
        path = paths.get(name, csv_path(folder, name))
        read_options = {"multiLine": name not in single_line, **options}
        try:
            return read_csv(
                spark, path, schemas[name], name not in _REBUILT_TABLES, **read_options
            )
        except InputError as error:
            return error

    results = run_concurrently(
        spark, {name: partial(try_read_table, name) for name in schemas}
    )
    errors = {
        name: error for name, error in results.items() if isinstance(error, InputError)
    }
    if fatal_errors := [
        str(error) for name, error in errors.items() if name not in OPTIONAL_TABLES
    ]:
        raise InputError("; ".join(fatal_errors))
    for name, error in errors.items():
        log.warning("going on without %s: %s", name, error)

    def get_table(name: str) -> DataFrame:
        if name in errors:
            raise errors[name]
        return results[name]

    return Exports(get_table)


def _probe_csv(spark: SparkSession, path: str, options: Mapping) -> DataFrame:
    try:
        return spark.read.options(
            **{**_READ_OPTIONS, **options, "inferSchema": False}
        ).csv(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise InputError(f"{path} holds no CSV file") from error


def _group_files_by_header(
    spark: SparkSession, path: str, options: Mapping
) -> list[tuple[list[str], list[str]]]:
    """Group file paths by header, reading only the first non-blank line of each file."""
    probe_df = _probe_csv(spark, path, options)
    if len(probe_df.inputFiles()) <= 1:
        return [(probe_df.columns, [path])]

    session = spark.newSession()
    for key, value in (spark.conf.getAll | _ONE_TASK_PER_FILE).items():
        if key.startswith("fs.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    lines = (
        session.read.options(**options)
        .text(path)
        .where(F.col("value").rlike(_NOT_BLANK))
    )
    lines = lines.select(F.struct("_metadata.file_path", F.hex("value")).alias("line"))
    # The limit stops each task after its first line; the observation collects these from all tasks.
    observation = Observation()
    lines.observe(observation, F.collect_set("line").alias("first_lines")).limit(
        1
    ).collect()
    files_by_header = defaultdict(list)
    for file, line in sorted(observation.get["first_lines"]):
        files_by_header[line].append(unquote(file))
    if len(files_by_header) <= 1:
        return [(probe_df.columns, [path])]
    return [
        (read_csv_header(spark, files[0], **options), files)
        for files in files_by_header.values()
    ]


def _read_files_with_header(
    spark: SparkSession,
    paths: list[str],
    header: list[str],
    schema: StructType,
    options: Mapping,
) -> DataFrame:
    declared_fields = {field.name.lower(): field for field in schema}
    fields = [
        declared_fields.get(name.lower(), StructField(name, TEXT)) for name in header
    ]
    fields_to_cast = [
        field for field in fields if isinstance(field.dataType, _CAST_AFTER_READING)
    ]
    read_schema = StructType(
        [StructField(f.name, TEXT) if f in fields_to_cast else f for f in fields]
    )
    reader = spark.read.options(
        **{**_READ_OPTIONS, **options}, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    df = reader.schema(read_schema.add(_CORRUPT_RECORD_COLUMN, TEXT)).csv(paths)

    # FAILFAST mode skips whitespace-only lines with multiLine=False but fails on them otherwise.
    # Reference the first column because Spark disallows querying only the corrupt record column.
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    error_message = F.concat_ws(
        " ", F.lit("MALFORMED_RECORD"), named(fields[0].name), corrupt_record
    )
    fail_if_malformed = F.when(
        corrupt_record.rlike(_NOT_BLANK), F.raise_error(error_message).cast("boolean")
    )
    parsed_df = df.where(corrupt_record.isNull() | fail_if_malformed).drop(
        _CORRUPT_RECORD_COLUMN
    )
    return parsed_df.withColumns(
        {field.name: _cast_or_fail(field) for field in fields_to_cast}
    )


def _cast_or_fail(field: StructField) -> Column:
    text = named(field.name)
    error_message = F.concat(
        F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text
    )
    return F.coalesce(
        text.try_cast(field.dataType),
        F.when(text.isNotNull(), F.raise_error(error_message)),
    )
