"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on shared storage."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path())

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted subdirectory names starting with ``prefix`` (empty for a missing path)."""
        path = self._path()
        entries = self._system.listStatus(path) if self._system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path())

    def make_session_folder(self) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        session_dir = self / f"roomlake-{uuid.uuid4().hex}"
        session_dir.make_folder()
        self._system.deleteOnExit(session_dir._path())
        return session_dir

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path()).toString()

    def create(self, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Move this directory to ``target``, which must not already exist."""
        destination = target._path()
        self._system.mkdirs(destination.getParent())
        if target.exists() or not self._system.rename(self._path(), destination):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    @contextmanager
    def staging(self) -> Iterator[StoragePath]:
        """Yield a uniquely named staging subdirectory and delete only that directory on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path(), True)

    def _path(self):
        return self._to_path(self.uri)
