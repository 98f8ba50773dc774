"""Small-file access to any storage that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._root):
            return []
        entries = self._file_system.listStatus(self._root)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, creating parent folders as needed. Fail if the target exists."""
        target = self._child(new_name)
        if self.has(new_name):
            raise FileExistsError(f"{target.toString()} exists already")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._child(name), target):
            raise OSError(f"{name} could not be renamed to {target.toString()}")

    def discard(self, name: str) -> None:
        """Delete a folder recursively. Use only on folders the caller created in this run."""
        self._file_system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
