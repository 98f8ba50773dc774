"""Read exports as streams and run streaming queries with checkpoints on shared storage."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketmile.sources.folders import Folder
from marketmile.sources.schemas import SCHEMAS
from marketmile.sources.scratch import new_scratch_path
from marketmile.sources.snapshots import SnapshotTable

# Split a backlog into micro-batches of this many files, so an interruption loses little work.
FILES_PER_BATCH = 1000

# Keep state that grows with the input on disk, and upload only its changelog per batch.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTING = threading.Lock()


class StreamRun:
    """Runs a streaming job with a given working directory and trigger.

    By default it processes the available files and then stops, which suits scheduled jobs. With
    ``every``, such as ``"1 minute"``, it polls for new files until it is stopped.

    With ``expire_after``, snapshot folders written by this run are deleted that many batches after
    they were superseded. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
        expire_after: int | None = None,
    ):
        self.spark = spark
        self.work_dir = work_dir or new_scratch_path(spark, "stream")
        self.files_per_batch = files_per_batch or FILES_PER_BATCH
        self.every = every
        self.expire_after = expire_after
        self._expiries: list[_SnapshotCleaner] = []

    def arrivals(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an exported table's Parquet files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")

    def table(self, name: str, partition: Column | None = None) -> SnapshotTable:
        """Return a snapshot table in the working directory, with snapshot expiry if configured."""
        table = SnapshotTable(self.spark, f"{self.work_dir}/{name}", partition)
        if self.expire_after is not None:
            self._expiries.append(_SnapshotCleaner(table, self.expire_after))
        return table

    def append(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Append the stream to a Parquet table with exactly-once semantics and return the table."""
        path = f"{self.work_dir}/{name}"
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def maintain(
        self,
        table: SnapshotTable,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> DataFrame:
        """Call ``process_batch`` on each micro-batch to update the table, then return the table.

        The last batch may be replayed after a restart. If no file has ever arrived,
        ``process_batch`` receives an empty batch with id -1 so that the table is created.
        """

        def process_and_expire(batch: DataFrame, batch_id: int) -> None:
            process_batch(batch, batch_id)
            for cleaner in self._expiries:
                cleaner.after_batch(batch_id)

        self._run(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_and_expire)
        )
        if not table.exists():
            process_batch(self.spark.createDataFrame([], stream_df.schema), -1)
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.work_dir}/progress"
        ).trigger(**trigger)
        with _STARTING, _temporary_defaults(self.spark, _LARGE_STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


class _SnapshotCleaner:
    """Deletes superseded snapshot folders that were written after this cleaner was created."""

    def __init__(self, table: SnapshotTable, grace_batches: int):
        self._table = table
        self._grace_batches = grace_batches
        self._inherited = table.folders()
        self._last_used: dict[str, int] = {}

    def after_batch(self, batch_id: int) -> None:
        self._last_used |= dict.fromkeys(
            self._table.folders() - self._inherited, batch_id
        )
        for folder, last_used in list(self._last_used.items()):
            if batch_id - last_used > self._grace_batches:
                Folder(self._table.spark, self._table.path).discard(folder)
                del self._last_used[folder]


def merge_batch_aggregates(
    table: SnapshotTable,
    batch_id: int,
    partial_aggs: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge a batch's aggregates into a small snapshot table, skipping batches already applied.

    Aggregating here rather than in the streaming query keeps adaptive query execution, and thus
    skew handling, enabled for upstream joins. Spark disables it in stateful streams.
    """
    if table.includes_batch(batch_id):
        return
    if table.exists():
        partial_aggs = combine_aggregates(partial_aggs, table.read(), keys, combiners)
    table.overwrite(partial_aggs, batch_id)


def combine_aggregates(
    partial_aggs: DataFrame,
    existing_aggs: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge both inputs by key. Non-key columns are summed unless overridden in ``combiners``."""
    agg_exprs = [
        (combiners or {}).get(name, F.sum)(name).cast(data_type).alias(name)
        for name, data_type in partial_aggs.dtypes
        if name not in keys
    ]
    return partial_aggs.unionByName(existing_aggs).groupBy(*keys).agg(*agg_exprs)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a stream copies the config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
