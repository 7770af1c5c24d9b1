"""Generate new-room alerts by matching the search stream against the snapshot stream."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.functions.addresses import replace_commas
from roomlake.operators.rows import nan_to_null, create_empty_df
from roomlake.plans.history.snapshots import (
    get_tiebreak_columns,
    get_first_row_per_room,
)
from roomlake.plans.search.matching import matching_pairs
from roomlake.plans.search.wishes import (
    explode_address_words,
    extract_search_criteria,
    with_traits,
)
from roomlake.schemas import BIGINT, DATE, INT, STRING, record
from roomlake.session import materialize
from roomlake.sources.inputs import list_run_dates
from roomlake.streaming.job import source
from roomlake.streaming.snapshots import Progress, SnapshotJob
from roomlake.streaming.stores import DatePartitionedLog
from roomlake.vocabulary import FACILITY_COUNT_COLUMNS

# A search is matched against rooms that first appear this many days after it.
ALERT_DAY_OFFSETS = range(1, 8)

_SEARCH_SCHEMA = record(
    request_id=BIGINT,
    visitor_id=BIGINT,
    ds=DATE,
    word=STRING,
    max_deposit=BIGINT,
    max_rent=BIGINT,
    needs=INT,
)


class SearchAlerts(SnapshotJob):
    """Alerts visitors to matching rooms that first appear in the week after their search.

    The state store holds each room's earliest snapshot row, and only rows for incomplete days are
    logged. Each step matches newly completed days against all searches from the preceding week,
    and new searches against previously completed days. Late-arriving searches therefore get all
    their alerts, and no search-room pair is matched twice.
    """

    sources = source("search_requests") | source(
        "b_snapshots", *get_tiebreak_columns(FACILITY_COUNT_COLUMNS), "ds"
    )
    output_mode = "update"
    logged = sources["b_snapshots"]
    announced = record(
        request_id=BIGINT,
        room_id=STRING,
        visitor_id=BIGINT,
        ds=DATE,
        deposit=BIGINT,
        rent=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._searches = DatePartitionedLog(self.folder / "searches", _SEARCH_SCHEMA)

    def plan(self, requests_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
        dated_df = requests_df.withColumn("ds", F.col("requested_at").cast(DATE))
        searches_df = extract_search_criteria(
            dated_df.filter(F.col("visitor_id").isNotNull()), "visitor_id", "ds"
        )
        nulls_last_keys = [
            key for name in self.logged.names for key in (F.isnull(name), F.col(name))
        ]
        earliest_record = F.min(
            F.struct(F.col("ds").alias("first_ds"), *nulls_last_keys)
        ).alias("first")
        rooms_df = (
            nan_to_null(snapshots_df)
            .groupBy("room_id")
            .agg(earliest_record, F.max("ds").alias("last_ds"))
        )
        rooms_df = rooms_df.select(
            *[f"first.{name}" for name in self.logged.names], "last_ds"
        )
        return searches_df.unionByName(rooms_df, allowMissingColumns=True)

    def log_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_search = F.col("request_id").isNotNull()
        self._searches.append(
            batch_df.filter(is_search).select(_SEARCH_SCHEMA.names).distinct(), batch_id
        )
        rooms_df = batch_df.filter(~is_search)
        days = list_run_dates(rooms_df.selectExpr("explode(array(ds, last_ds)) AS ds"))
        complete_through = self.progress().day
        is_incomplete_day = F.col("ds").isin(
            [day for day in days if day > complete_through]
        )
        self.log.append(rooms_df.filter(is_incomplete_day), batch_id)
        self.log.note_days(days)

    def announce(self, committed: Progress, target: Progress) -> DataFrame:
        completed_days = self.completed_days(committed, target)
        recent_searches_df = self._searches.read(
            _shift_days(completed_days, [-offset for offset in ALERT_DAY_OFFSETS])
        )

        new_batch_ids = range(committed.batch_id + 1, target.batch_id + 1)
        search_days = self._searches.days_in(new_batch_ids)
        processed_df = self._searches.read(search_days, range(new_batch_ids.start))
        new_searches_df = self._searches.read(search_days, new_batch_ids).join(
            processed_df, "request_id", "left_anti"
        )
        backfill_days = [
            day
            for day in _shift_days(search_days, ALERT_DAY_OFFSETS)
            if day <= committed.day
        ]
        if not completed_days and not backfill_days:
            return create_empty_df(self.spark, self.announced)

        active_df = _explode_active_days(
            recent_searches_df, completed_days
        ).unionByName(_explode_active_days(new_searches_df, backfill_days))
        return matching_pairs(
            active_df, self._new_rooms(completed_days + backfill_days), "ds"
        )

    def _new_rooms(self, days: Iterable[date]) -> DataFrame:
        """Return the rooms first seen on ``days``, with one row per address word."""
        # Skip the initial snapshot: its rooms already existed and are not new.
        snapshots_df = self.log.read(set(days) & set(self.log.days()[1:]))
        rooms_df = with_traits(
            get_first_row_per_room(snapshots_df, F.asc("ds"), FACILITY_COUNT_COLUMNS)
        )
        rooms_df = explode_address_words(
            rooms_df.withColumn("address", replace_commas(F.col("address")))
        )
        return rooms_df.select("room_id", "ds", "word", "deposit", "rent", "traits")


def _explode_active_days(searches_df: DataFrame, days: list[date]) -> DataFrame:
    """Explode each search into one row per date in ``days`` that falls within its alert window."""
    alert_days = F.array(*[F.date_add("ds", offset) for offset in ALERT_DAY_OFFSETS])
    return (
        searches_df.distinct()
        .withColumn("ds", F.explode(alert_days))
        .filter(F.col("ds").isin(days))
    )


def _shift_days(days: Iterable[date], offsets: Iterable[int]) -> set[date]:
    return {day + timedelta(days=offset) for offset in offsets for day in days}
