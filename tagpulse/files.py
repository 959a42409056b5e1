"""File utilities for any file system that Spark supports (HDFS, object store, local)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, excluding hidden entries as Spark does."""
        matches = (
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern)) or ()
        )
        return sorted(name for name in matches if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file atomically, raising ``FileExistsError`` if it already exists.

        The existence check and creation are a single operation only on HDFS; elsewhere concurrent
        writers can both succeed.
        """
        temp_path = self._entry(f"_{name}.{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))
        self._made.add(name)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique entry name for the caller to write to."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry created or reserved by this instance, or a path under it. Other paths are ignored."""
        if name.partition("/")[0] in self._made:
            self._fs.delete(self._entry(name), True)
            self._made.discard(name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a reserved entry, or a path under it, to the final name that readers expect."""
        if self.has(name) or not self._fs.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(self.path_of(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
