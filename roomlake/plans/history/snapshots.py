"""The snapshot calendar, and deduplication to one row per room and day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomlake.operators.joins import choose_join_hint
from roomlake.operators.rows import (
    first_per_key,
    leading_columns,
    nan_to_null,
    ascending_nulls_last,
)
from roomlake.schemas import LISTING_B_SCHEMA
from roomlake.session import materialize
from roomlake.sources.inputs import list_run_dates

# Room ids above this row count are hot keys, deduplicated before being shuffled to a single task.
HOT_ROOM_ROWS = 20_000


class Calendar:
    """The dates that have a snapshot. Missing dates are skipped, not treated as empty snapshots."""

    def __init__(self, days: Sequence[date]):
        self.days = sorted(days)

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Calendar":
        return cls(list_run_dates(snapshots))

    def first(self) -> Column:
        return F.lit(self.days[0] if self.days else None).cast("date")

    def all(self) -> Column:
        return F.lit(self.days).cast("array<date>")

    def after(self, day: Column) -> Column:
        """Return the snapshot date following the given snapshot date, or null after the last."""
        gaps = {
            current_day: next_day
            for current_day, next_day in zip(self.days, [*self.days[1:], None])
            if next_day != current_day + timedelta(days=1)
        }
        next_ds = F.when(day.isNull(), None)
        for current_day, next_day in gaps.items():
            next_ds = next_ds.when(day == current_day, next_day)
        return next_ds.otherwise(F.date_add(day, 1))


def get_tiebreak_columns(required_columns: Sequence[str] = ()) -> list[str]:
    """Return the sort columns needed to resolve ``required_columns`` among a room's duplicate rows."""
    return (
        leading_columns(LISTING_B_SCHEMA, required_columns)
        if required_columns
        else LISTING_B_SCHEMA.names
    )


def deduplicate_daily(
    snapshots: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert NaN to null and keep one row per room and day, choosing the row that sorts first."""
    columns = get_tiebreak_columns(required_columns)
    rows = nan_to_null(snapshots.select(*columns, "ds"))
    return first_per_key(rows, ["room_id", "ds"], ascending_nulls_last(columns))


def deduplicate_daily_by_room(
    snapshots: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Run ``deduplicate_daily`` partitioned by room, so ``room_timeline_window`` reuses the shuffle."""
    rows = snapshots.select(*get_tiebreak_columns(required_columns), "ds")
    hot_keys = materialize(
        rows.groupBy("room_id").count().filter(F.col("count") > HOT_ROOM_ROWS)
    )
    if not hot_keys.isEmpty():
        hot_keys = hot_keys.hint(choose_join_hint(hot_keys))
        deduplicated = deduplicate_daily(
            rows.join(hot_keys, "room_id", "left_semi"), required_columns
        )
        rows = rows.join(hot_keys, "room_id", "left_anti").unionByName(deduplicated)
    return deduplicate_daily(rows.repartition("room_id"), required_columns)


def get_first_row_per_room(
    snapshots: DataFrame, day_order: Column, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each room's deduplicated row for its first day in ``day_order``."""
    columns = get_tiebreak_columns(required_columns)
    rows = nan_to_null(snapshots.select(*columns, "ds"))
    return first_per_key(rows, ["room_id"], [day_order, *ascending_nulls_last(columns)])


def room_timeline_window() -> WindowSpec:
    """Return a per-room window ordered by date. On deduplicated rows, the calendar bounds its size."""
    return Window.partitionBy("room_id").orderBy("ds")


def with_stay_boundaries(room_days: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``arrives``, true if the room was absent from the previous snapshot, and ``gone_on``.

    ``gone_on`` is the next snapshot date if the room is absent from that snapshot, otherwise null.
    """
    ds = F.col("ds")
    with_adjacent_dates = room_days.withColumns(
        {
            "_before": F.lag(ds).over(room_timeline_window()),
            "_after": F.lead(ds).over(room_timeline_window()),
        }
    )
    next_ds = calendar.after(ds)
    return with_adjacent_dates.withColumns(
        {
            "arrives": ~calendar.after(F.col("_before")).eqNullSafe(ds),
            "gone_on": F.when(~next_ds.eqNullSafe(F.col("_after")), next_ds),
        }
    ).drop("_before", "_after")
