"""Storage backends for named tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmile.concurrency import run_concurrently
from marketmile.sources.folders import Folder
from marketmile.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"


class MissingTableError(LookupError):
    """A table was never written, or its last write did not finish."""


class TableStore(Protocol):
    """A store of named tables in which every write is a full overwrite."""

    spark: SparkSession

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table idempotently, so that an interrupted write is safe to retry."""

    def read(self, name: str) -> DataFrame:
        """Read the table. Raise ``MissingTableError`` if it is missing or partially written."""


class ParquetStore:
    """A table store with one Parquet folder per table under ``root``.

    Each write goes to a staging folder, which replaces the table only once it is complete. The
    previous version is kept under ``_replaced/``, so that a bad load can be rolled back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written_schemas: dict[str, StructType] = {}

    def __str__(self) -> str:
        return self.root

    def path(self, name: str) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table, optionally partitioning it by a column."""
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", partition_by)
        version = f"{name}-{uuid.uuid4().hex}"
        folder = Folder(self.spark, self.root)
        staging_name = f"_draft-{version}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        try:
            writer.parquet(self.path(staging_name), partitionBy=partition_by)
        except Exception:
            folder.discard(staging_name)
            raise
        if folder.has(name):
            folder.rename(name, f"{REPLACED_FOLDER}/{version}")
        folder.rename(staging_name, name)
        self._written_schemas[name] = df.schema

    def read(self, name: str) -> DataFrame:
        """Read the table. Raise ``MissingTableError`` if it has no ``_SUCCESS`` marker."""
        if not Folder(self.spark, self.path(name)).has("_SUCCESS"):
            raise MissingTableError(
                f"{self.path(name)} holds no completely written table"
            )
        reader = self.spark.read
        if name in self._written_schemas:
            reader = reader.schema(self._written_schemas[name])
        return reader.parquet(self.path(name))


def create_scratch_store(spark: SparkSession, prefix: str) -> ParquetStore:
    """Create an empty store in the shared scratch folder."""
    return ParquetStore(spark, new_scratch_path(spark, prefix))


def write_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple tables concurrently."""
    write_tasks = {name: partial(store.write, name, df) for name, df in tables.items()}
    run_concurrently(store.spark, write_tasks)
    log.info("replaced %s in %s", ", ".join(tables), store)


def publish(name: str, df: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Overwrite a table and read it back, using a new scratch store by default."""
    store = store or create_scratch_store(df.sparkSession, "published")
    store.write(name, df)
    return store.read(name)
