"""Idempotent micro-batch sinks. Rewriting a batch replaces its previous output."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roomlake.operators.rows import first_per_key
from roomlake.schemas import BIGINT
from roomlake.sources.paths import StoragePath
from roomlake.sources.tables import PartitionedTable, read_tables, overwrite_by_day


def batch_key(batch_id: int) -> str:
    """Zero-pad a batch ID so that lexicographic order matches numeric order."""
    return f"{batch_id:010d}"


class UpsertTable:
    """A keyed, merge-on-read table where each batch writes only the changed rows.

    Reads return the row from the latest batch for each key. With N = ``compaction_interval``,
    every Nth batch compacts the batches since the last compaction into its own partition, every
    Nth compaction merges the compacted partitions, and so on. This keeps write amplification low,
    and the active partitions can be derived from a batch ID without a directory listing. Batch IDs
    must be consecutive and start at 0, as Spark's do.
    """

    def __init__(
        self,
        path: StoragePath,
        schema: StructType,
        key_columns: Sequence[str],
        compaction_interval: int = 24,
    ):
        self._parts = PartitionedTable(path, "batch")
        self._stored = StructType([*schema, StructField("batch_id", BIGINT)])
        self._keys = key_columns
        self._fold_after = compaction_interval

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. The batch must contain at most one row per key."""
        df = df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)).select(
            self._stored.names
        )
        if (first_batch_id := self._first_in(batch_id)) < batch_id:
            df = self._newest(df.unionByName(self._rows(first_batch_id, batch_id - 1)))
        self._parts[batch_key(batch_id)].replace(df)

    def read(self) -> DataFrame:
        return self._newest(self._rows(0, int(self._parts.last_key() or -1))).drop(
            "batch_id"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, [F.desc("batch_id")])

    def _first_in(self, batch_id: int) -> int:
        """Return the earliest batch ID covered by this batch's partition."""
        span = 1
        while (batch_id + 1) % (span * self._fold_after) == 0:
            span *= self._fold_after
        return batch_id + 1 - span

    def _rows(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        partition_keys = []
        while last_batch_id >= first_batch_id:
            partition_keys.append(batch_key(last_batch_id))
            last_batch_id = self._first_in(last_batch_id) - 1
        return self._parts.read(self._stored, partition_keys)


class DatePartitionedLog:
    """A log of all batches, partitioned by ``ds`` so that reads scan only the required dates."""

    def __init__(self, path: StoragePath, schema: StructType):
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch and return its partition dates in ascending order."""
        df = df.select(self._schema.names)
        return overwrite_by_day(
            df, self._path, lambda day: self._day(day)[batch_key(batch_id)]
        )

    def put(self, df: DataFrame, day: date, batch_id: int) -> None:
        """Write a batch to the ``day`` partition, regardless of the dates in its rows."""
        self._day(day)[batch_key(batch_id)].replace(df.select(self._schema.names))

    def last_entry(self) -> tuple[date, int] | None:
        """Return the latest date with a published batch and that date's last batch ID, if any."""
        for day in reversed(self.days()):
            if key := self._day(day).last_key():
                return day, int(key)
        return None

    def note_days(self, days: Iterable[date]) -> None:
        """Create partition directories to mark ``days`` as seen, even if no rows are stored."""
        for day in days:
            self._day(day).path.make_folder()

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix("ds="))
            for name in self._path.names("ds=")
        ]

    def days_in(self, batch_ids: range) -> list[date]:
        """Return the partition dates written by the given batches."""
        keys = [batch_key(batch_id) for batch_id in batch_ids]
        return [
            day
            for day in self.days()
            if any(self._day(day)[key].exists() for key in keys)
        ]

    def read(self, days: Iterable[date], batch_ids: range | None = None) -> DataFrame:
        """Read the given date partitions, optionally restricted to ``batch_ids``."""
        key_filter = None if batch_ids is None else lambda key: int(key) in batch_ids
        tables = [table for day in days for table in self._day(day).tables(key_filter)]
        return read_tables(self._path.spark, tables, self._schema)

    def _day(self, day: date) -> PartitionedTable:
        return PartitionedTable(self._path / f"ds={day}", "batch")
