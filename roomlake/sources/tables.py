"""Versioned outputs with atomic overwrites.

Spark's overwrite mode clears a directory before writing, so a failed job loses the table, and a
job cannot read the data it is overwriting. Here, every write goes to a new version directory, and
a marker file publishes it as the current version::

    merged_listings/v000001-3f9a61c2/{part-*.parquet, _PUBLISHED}
    merged_listings/v000002-b07d44e8/part-*.parquet          failed write; not visible to readers

This module never deletes versions; ``find_superseded_versions`` lists those eligible for cleanup.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomlake.errors import MissingDataError
from roomlake.operators.rows import create_empty_df
from roomlake.sources.paths import StoragePath

PUBLISH_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v([0-9]{6})-[0-9a-f]{8}")


def publish(version: StoragePath) -> None:
    """Write the marker file that makes a fully written version visible to readers."""
    (version / PUBLISH_MARKER).create()


class VersionedOutput:
    """A versioned output in any format, such as a CSV export or a saved model."""

    def __init__(self, path: StoragePath):
        self.path = path

    def new_version(self) -> StoragePath:
        """Return an unused path for the next version, which sorts after all existing versions."""
        version_numbers = [
            int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._versions()
        ]
        return (
            self.path
            / f"v{max(version_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
        )

    def write(self, writer: Callable[[str], None]) -> str:
        """Write a new version using ``writer``, publish it and return its URI."""
        version = self.new_version()
        writer(version.uri)
        publish(version)
        return version.uri

    def current(self) -> StoragePath | None:
        """Return the path of the latest published version, if any."""
        versions = (self.path / name for name in reversed(self._versions()))
        return next(
            (version for version in versions if (version / PUBLISH_MARKER).exists()),
            None,
        )

    def exists(self) -> bool:
        return self.current() is not None

    def version(self) -> str | None:
        """Return the current version name, which consumers can use to detect changes."""
        current = self.current()
        return current and current.uri.rpartition("/")[2]

    def location(self) -> str:
        """Return the current version's URI, or raise ``MissingDataError`` if there is none."""
        version = self.current()
        if version is None:
            raise MissingDataError(f"nothing has been published under {self.path.uri}")
        return version.uri

    def _versions(self) -> list[str]:
        return list(filter(_VERSION_PATTERN.fullmatch, self.path.names()))


class Table(VersionedOutput):
    """A versioned Parquet table that is fully replaced on each write."""

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StoragePath:
        """Write a new version without publishing it."""
        version = self.new_version()
        rows.write.partitionBy(*partition_by).parquet(version.uri)
        return version

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write and publish ``rows``, and return a DataFrame that reads the new version."""
        version = self.stage(rows, partition_by)
        publish(version)
        return (
            self.path.spark.read.schema(rows.schema)
            .parquet(version.uri)
            .select(rows.columns)
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        reader = self.path.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.location())


class PartitionedTable:
    """A table partitioned by a key, such as run date. Rewriting a partition replaces it."""

    def __init__(self, path: StoragePath, label: str = "ds"):
        self.path = path
        self._prefix = f"{label}="

    def __getitem__(self, key: object) -> Table:
        return Table(self.path / f"{self._prefix}{key}")

    def keys(self) -> list[str]:
        """Return the published partition keys in lexicographic order."""
        return [key for key in self._started() if self[key].exists()]

    def last_key(self, before: object = None) -> str | None:
        """Return the last published partition key, limited to keys below ``before`` if given."""
        keys = [key for key in self._started() if before is None or key < str(before)]
        return next((key for key in reversed(keys) if self[key].exists()), None)

    def tables(self, key_filter: Callable[[str], bool] | None = None) -> list[Table]:
        """Return all partitions, published or not, optionally filtered by ``key_filter``."""
        return [self[key] for key in filter(key_filter, self._started())]

    def read(
        self, schema: StructType, keys: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        tables = self.tables() if keys is None else [self[key] for key in keys]
        return read_tables(self.path.spark, tables, schema)

    def _started(self) -> list[str]:
        return [
            name.removeprefix(self._prefix) for name in self.path.names(self._prefix)
        ]


def read_tables(
    spark: SparkSession, tables: Iterable[Table], schema: StructType
) -> DataFrame:
    """Read the current versions of tables that share a schema in a single scan."""
    version_uris = [version.uri for table in tables if (version := table.current())]
    return (
        spark.read.schema(schema).parquet(*version_uris)
        if version_uris
        else create_empty_df(spark, schema)
    )


def overwrite_by_day(
    rows: DataFrame,
    root: StoragePath,
    get_table: Callable[[date], Table],
    covered_days: Iterable[date] = (),
) -> list[date]:
    """Overwrite ``get_table(day)`` for each ``ds`` in ``rows`` in one pass and return those dates.

    Existing tables for ``covered_days`` with no input rows are replaced with an empty version.
    """
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    rebalanced_df = rows.withColumn("day", F.col("ds")).hint("rebalance", "day")
    with root.staging() as staging_dir:
        output_dir = staging_dir / "days"
        rebalanced_df.write.partitionBy("day").parquet(output_dir.uri)
        days = [
            date.fromisoformat(name.removeprefix("day="))
            for name in output_dir.names("day=")
        ]
        for day in days:
            version = get_table(day).new_version()
            (output_dir / f"day={day}").move_to(version)
            publish(version)
    for table in map(get_table, set(covered_days) - set(days)):
        if table.exists():
            table.replace(create_empty_df(rows.sparkSession, rows.schema))
    return days


def find_superseded_versions(folder: StoragePath) -> Iterator[StoragePath]:
    """Recursively yield versions under ``folder`` older than their output's current version."""
    current = VersionedOutput(folder).current()
    for name in folder.names():
        if _VERSION_PATTERN.fullmatch(name):
            if current and (folder / name).uri < current.uri:
                yield folder / name
        elif not name.startswith("_"):
            yield from find_superseded_versions(folder / name)
