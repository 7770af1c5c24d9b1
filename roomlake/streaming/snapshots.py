"""Streaming jobs over platform B snapshots, which arrive in date order.

A day's snapshot may span several micro-batches. Events for a day are emitted only once it is
complete, which is when data for a later day arrives or the stream is marked as finished.
"""

from abc import abstractmethod
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from roomlake.functions.prices import exact_cost, monthly_cost
from roomlake.plans.history.snapshots import Calendar, room_timeline_window
from roomlake.schemas import BIGINT, DATE, DOUBLE, STRING, record
from roomlake.session import materialize
from roomlake.sources.tables import PartitionedTable
from roomlake.streaming.job import StreamJob, source
from roomlake.streaming.stores import DatePartitionedLog


class Progress(NamedTuple):
    """The high-water mark for emitted events: the last completed day and last included batch."""

    day: date = date.min
    batch_id: int = -1


class SnapshotJob(StreamJob):
    """Logs each micro-batch by date and emits events for newly completed days.

    Each set of events is published under its high-water mark. The output table therefore also
    tracks the job's progress, which prevents duplicate events.
    """

    logged: StructType
    announced: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = DatePartitionedLog(self.folder / "days", self.logged)
        self._announcements = DatePartitionedLog(
            self.folder / "announcements", self.announced
        )

    @abstractmethod
    def log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the data that the job needs from a micro-batch to ``log``."""

    @abstractmethod
    def announce(self, committed: Progress, target: Progress) -> DataFrame | None:
        """Return events between two high-water marks, or None if there is nothing to process."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        committed = self.progress()
        if batch_id > committed.batch_id:
            self.log_batch(batch_df, batch_id)
            cutoff_days = [day - timedelta(days=1) for day in self.log.days()[-1:]]
            self._advance(
                committed, Progress(max([committed.day, *cutoff_days]), batch_id)
            )
        else:
            # Spark commits the state of a retried batch only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    def finish(self) -> None:
        committed = self.progress()
        self._advance(
            committed, committed._replace(day=max([committed.day, *self.log.days()]))
        )

    def result(self) -> DataFrame:
        return self._announcements.read(self._announcements.days())

    def completed_days(self, committed: Progress, target: Progress) -> list[date]:
        return [day for day in self.log.days() if committed.day < day <= target.day]

    def progress(self) -> Progress:
        return Progress(*self._announcements.last_entry() or ())

    def _advance(self, committed: Progress, target: Progress) -> None:
        if (
            target != committed
            and (events_df := self.announce(committed, target)) is not None
        ):
            self._announcements.put(events_df, *target)


class ClosedRooms(SnapshotJob):
    """Emits a closure event when a room is missing from two consecutive snapshots."""

    sources = source("b_snapshots", "room_id", "ds", "rent")
    logged = record(room_id=STRING, ds=DATE, rent=BIGINT)
    announced = record(room_id=STRING, last_seen=DATE, confirmed_on=DATE, rent=BIGINT)

    def plan(self, snapshots_df: DataFrame) -> DataFrame:
        return snapshots_df

    def log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(_min_per_room_day(batch_df, "rent"), batch_id)

    def announce(self, committed: Progress, target: Progress) -> DataFrame | None:
        if not (completed_days := self.completed_days(committed, target)):
            return None
        calendar = Calendar(
            self.completed_days(Progress(), committed)[-2:] + completed_days
        )
        confirmed_on = F.col("confirmed_on")
        next_seen_on = F.col("back_on")
        return (
            _min_per_room_day(self.log.read(calendar.days), "rent")
            .withColumn("back_on", F.lead("ds").over(room_timeline_window()))
            .withColumn("first_missed", calendar.after(F.col("ds")))
            .withColumn("confirmed_on", calendar.after(F.col("first_missed")))
            .filter(
                confirmed_on.isNotNull()
                & (next_seen_on.isNull() | (next_seen_on > confirmed_on))
            )
            .withColumnRenamed("ds", "last_seen")
        )


class PriceDrops(SnapshotJob):
    """Emits an alert when a room's monthly cost falls below its historical minimum.

    The running minimum is stored as one row per room and updated once a day.
    """

    _COST = record(exact=DecimalType(38, 0), monthly=DOUBLE)
    sources = source("b_snapshots", "room_id", "ds", "deposit", "rent")
    logged = record(room_id=STRING, ds=DATE, cost=_COST)
    announced = record(
        room_id=STRING, ds=DATE, monthly_cost=DOUBLE, previous_low=DOUBLE
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lows = PartitionedTable(self.folder / "lows")

    def plan(self, snapshots_df: DataFrame) -> DataFrame:
        cost = F.struct(exact_cost(), monthly_cost()).cast(self._COST)
        return snapshots_df.select("room_id", "ds", cost.alias("cost"))

    def log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(_min_per_room_day(batch_df, "cost"), batch_id)

    def announce(self, committed: Progress, target: Progress) -> DataFrame | None:
        if not (completed_days := self.completed_days(committed, target)):
            return None
        previous_lows_df = self._lows.read(
            self.logged, [self._lows.last_key(before=completed_days[0])]
        )
        preceding_window = room_timeline_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        low_history_df = materialize(
            _min_per_room_day(self.log.read(completed_days), "cost")
            .unionByName(previous_lows_df)
            .withColumn("low", F.min("cost").over(preceding_window))
            .filter("low IS NULL OR cost.exact < low.exact")
            .withColumn("beaten_on", F.lead("ds").over(room_timeline_window()))
        )
        current_lows_df = low_history_df.filter("beaten_on IS NULL").select(
            self.logged.names
        )
        self._lows[completed_days[-1]].replace(current_lows_df)
        return low_history_df.filter("low IS NOT NULL").selectExpr(
            "room_id",
            "ds",
            "cost.monthly AS monthly_cost",
            "low.monthly AS previous_low",
        )


def _min_per_room_day(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy("room_id", "ds").agg(F.min(column).alias(column))
