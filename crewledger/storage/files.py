"""File utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop file system: HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a file in this folder. An existing file is never overwritten."""
        temp_file = self / f".{uuid4().hex}.draft"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._path, target._path):
            self._files.delete(temp_file._path, False)
            raise FileExistsError(f"{target} was written by another job")

    def folder_until_exit(self, prefix: str) -> SharedPath:
        """Create a subfolder that is deleted when the Spark application exits."""
        folder = self._new_folder(prefix)
        self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a subfolder that is deleted when the context exits."""
        folder, cleanup = self.removable_folder(prefix)
        try:
            yield folder
        finally:
            cleanup()

    def removable_folder(self, prefix: str) -> tuple[SharedPath, Callable[[], object]]:
        """Create a subfolder and return it with a cleanup callback that deletes it."""
        folder = self._new_folder(prefix)
        return folder, lambda: self._files.delete(folder._path, True)

    def _new_folder(self, prefix: str) -> SharedPath:
        folder = self / f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(folder._path)
        return folder
