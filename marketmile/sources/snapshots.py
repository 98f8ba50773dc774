"""Parquet tables with atomic partition overwrites and snapshot isolation for readers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmile.sources.folders import Folder
from marketmile.sources.stores import MissingTableError

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class _Snapshot:
    number: int = 0
    schema: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None


class SnapshotTable:
    """A table defined by a small manifest of Parquet folders, one per partition.

    Spark's built-in overwrite deletes before it writes, so an interruption loses data. Here a
    commit writes new folders first and then publishes a new manifest as a single small file. Until
    then, readers see the previous snapshot. Nothing is deleted; ``superseded_folders`` lists the
    folders eligible for cleanup.

    ``partition`` is a column expression. Its values must be low-cardinality, non-null and safe as
    folder names, such as months. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = None if partition is None else partition.cast("string")
        self._log = Folder(spark, f"{self.path}/snapshots")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().schema is not None

    def partitions(self) -> set[str]:
        """Return the partition values in the current snapshot."""
        return set(self._current().folders)

    def folders(self) -> set[str]:
        """Return the current snapshot's data folders, relative to ``path``."""
        return set(self._current().folders.values())

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so that a replay can skip it."""
        latest_batch_id = self._current().batch_id
        return latest_batch_id is not None and batch_id <= latest_batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions of the current snapshot, isolated from later commits."""
        current = self._current()
        if current.schema is None:
            raise MissingTableError(f"{self.path} holds no completely written table")
        schema = StructType.fromJson(json.loads(current.schema))
        paths = [
            f"{self.path}/{folder}"
            for value, folder in current.folders.items()
            if partitions is None or value in partitions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table."""
        self._commit(self._current(), df, {}, batch_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows."""
        current = self._current()
        retained = {
            key: folder
            for key, folder in current.folders.items()
            if key not in partitions
        }
        self._commit(
            current, df, retained, current.batch_id if batch_id is None else batch_id
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders for a retention job to delete while the table is idle."""
        referenced = {folder.split("/")[1] for folder in self.folders()}
        data_folders = Folder(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in data_folders
            if name not in referenced
        ]

    def _current(self) -> _Snapshot:
        number = self._latest_number()
        if number == 0:
            return _Snapshot()
        return _Snapshot(**json.loads(self._log.read_text(_snapshot_file_name(number))))

    def _latest_number(self) -> int:
        """Return the latest snapshot number, or 0 if there are no snapshots.

        Numbers are contiguous, so a binary search avoids listing a long history.
        """
        low, high = 0, 1
        while self._log.has(_snapshot_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._log.has(_snapshot_file_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def _commit(
        self,
        base: _Snapshot,
        df: DataFrame,
        retained: dict[str, str],
        batch_id: int | None,
    ) -> None:
        written = self._write(df)
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {conflicts}"
            )
        snapshot = _Snapshot(
            base.number + 1, df.schema.json(), retained | written, batch_id
        )
        self._log.create_text(
            _snapshot_file_name(snapshot.number), json.dumps(asdict(snapshot))
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        if self.partition is None:
            df.write.parquet(target)
            return {_DEFAULT_PARTITION: folder}
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.parquet(target, partitionBy=_PARTITION_COLUMN)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in Folder(self.spark, target).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


def _snapshot_file_name(number: int) -> str:
    return f"{number:012d}.json"
