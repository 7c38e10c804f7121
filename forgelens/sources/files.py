"""Thin wrappers around the Hadoop FileSystem API that work on local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a file containing ``text``. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: StoragePath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(
                f"could not rename {self.qualified()} to {target.qualified()}"
            )


class TemporaryFolder(StoragePath):
    """A new, randomly named directory that is deleted on application exit. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/forgelens-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(self.path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
