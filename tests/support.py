"""Test helpers for building small exports and comparing results with reference SQL queries."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketmile.sources.csv_files import write_csv_tables
from marketmile.sources.exports import read_exports
from marketmile.sources.folders import Folder
from marketmile.sources.schemas import EXPORTED_TABLES, MONEY, SCHEMAS, TIME

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Force large-scale query plans on small data: disable auto-broadcast and split skewed partitions.
SMALL_SCALE_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample export directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named export's schema.

    Short rows are padded with nulls. Timestamps may be ISO strings, and monetary
    values may be plain numbers.
    """
    schema = SCHEMAS[table_name]

    def coerce_value(value, data_type):
        if data_type == TIME and isinstance(value, str):
            return datetime.fromisoformat(value)
        return (
            Decimal(str(value)) if data_type == MONEY and value is not None else value
        )

    records = [
        {
            field.name: coerce_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame with the named export's schema, coercing rows with ``arrow_table``."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_exports(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a full set of Parquet exports, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_exports(spark: SparkSession, data_dir: str, folder: Path) -> str:
    """Write CSV copies of the nine tables of a full export."""
    raw = read_exports(spark, data_dir)
    write_csv_tables(spark, {name: raw[name] for name in EXPORTED_TABLES}, str(folder))
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the exports and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the SQL query's result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [DUCKDB_TO_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types)), actual.dtypes
        assert_rows_equal(actual, expected.fetchall())


def pairwise_distances_km(origins: Sequence, destinations: Sequence) -> np.ndarray:
    """Return pairwise great-circle distances between two lists of (lat, lng) points.

    Uses a different formula from the library to provide an independent check.
    """

    def to_unit_vectors(points: Sequence) -> np.ndarray:
        lat, lng = np.radians(np.array(points, dtype=float).reshape(-1, 2)).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )

    a = to_unit_vectors(origins)
    b = to_unit_vectors(destinations)
    return 6371 * np.arctan2(
        np.linalg.norm(np.cross(a[:, None], b[None]), axis=2), a @ b.T
    )


def failing_rows(spark: SparkSession) -> DataFrame:
    """Return a DataFrame that raises an error when its last row is evaluated."""
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    return spark.range(100, numPartitions=1).select(failing_expr.alias("id"))


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Simulate a crash just before the n-th snapshot commit, or just after it if ``committed``."""
    create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = next(commit_counter) == number
        if committed or not should_crash:
            create_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Folder, "create_text", create_text_or_crash):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().takeRight(300)
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max((query.executionId() for query in list_executions()), default=-1)
    plans = []
    yield plans
    plans += [
        query.physicalPlanDescription()
        for query in list_executions()
        if query.executionId() > last_id
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of input records read from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def get_max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the maximum number of shuffle records read by a single task."""
    store, counts = spark._jsc.sc().statusStore(), []
    for stage in _collect_stages(spark, action):
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        task_metrics = (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        )
        counts += [
            metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
        ]
    return max(counts)


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    approx_types = (float, Decimal)
    exact_values = [repr(value) for value in row if not isinstance(value, approx_types)]
    approx_values = [float(value) for value in row if isinstance(value, approx_types)]
    return exact_values, [
        (1, 0) if math.isnan(value) else (0, value) for value in approx_values
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, (float, Decimal)) and isinstance(right, (float, Decimal)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right
