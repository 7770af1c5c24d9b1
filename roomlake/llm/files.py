"""Read and write custom-format files on shared storage from Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from roomlake.sources.paths import StoragePath


@dataclass(frozen=True)
class TaskFolder:
    """A directory that tasks access through PyArrow, on a shared mount, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        return cls(StoragePath(spark, folder).qualified())

    @classmethod
    def new(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        path = StoragePath(spark, folder)
        if path.exists():
            raise FileExistsError(f"{folder} exists already")
        path.make_folder()
        return cls(path.qualified())

    def listing(self, spark: SparkSession, pattern: str) -> DataFrame:
        """List matching file names in a ``file`` column, with partitions balanced by file size."""
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .load(self.uri)
        )
        return files_df.selectExpr("substring_index(path, '/', -1) AS file")

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file, then rename it, so failed tasks expose no partial output."""
        filesystem, path = self._locate(name)
        _, temp_path = self._locate(f".{uuid.uuid4().hex}.partial")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access. Locally mounted files are memory-mapped, not copied."""
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        scheme, _, location = f"{self.uri}/{name}".partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(use_mmap=True), "/" + location.lstrip("/")
        scheme = "s3" if scheme == "s3a" else scheme
        return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
