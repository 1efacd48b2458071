"""Basic file operations on the file system that Spark reads the tables from."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists.

        This only guards against concurrent writers where a rename cannot overwrite a file, as on
        HDFS. On local disks and object stores, the last writer would win the race.
        """
        temp_path = self._path_type(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``. The caller must delete it after use."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/staging-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        """Recursively delete this directory, leaving the rest of its parent intact."""
        self._system.delete(self._path, True)
