"""Time on market and listing turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district_or_other
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.operators.rows import first_per_key
from roomlake.plans.history.snapshots import (
    Calendar,
    deduplicate_daily_by_room,
    get_first_row_per_room,
    room_timeline_window,
    with_stay_boundaries,
)
from roomlake.session import materialize

RELISTING_DAYS = 7

_PHYSICAL_ROOM_KEY = ("address", "floor", "area")


def spells(snapshots: DataFrame) -> DataFrame:
    """Return each continuous listing period (spell) and whether its start and end were observed."""
    calendar = Calendar.of(snapshots)
    spell_start = F.when(F.col("arrives"), F.struct("ds", "address"))
    running_window = room_timeline_window().rowsBetween(Window.unboundedPreceding, 0)
    ds, first_ds = F.col("ds"), F.col("start.ds")
    return (
        _room_days(snapshots, calendar)
        .withColumn("start", F.last(spell_start, ignorenulls=True).over(running_window))
        .filter(F.col("gone_on").isNotNull() | calendar.after(ds).isNull())
        .select(
            "room_id",
            first_ds.alias("first_ds"),
            ds.alias("last_ds"),
            (F.datediff(ds, first_ds) + 1).alias("days_listed"),
            F.col("gone_on").alias("closed_on"),
            (first_ds > calendar.first()).alias("start_seen"),
            extract_district_or_other("start.address").alias("district"),
        )
    )


def survival_curves(snapshots: DataFrame) -> DataFrame:
    """Compute, per district, the Kaplan-Meier probability that a room is still listed after N days.

    Spells already active in the first snapshot have an unknown duration and are excluded.
    """
    closed = F.col("closed_count")
    censored = F.col("censored_count")
    duration_counts = (
        spells(snapshots)
        .filter("start_seen")
        .groupBy("district", "days_listed")
        .agg(
            F.count("closed_on").alias("closed_count"),
            F.count_if(F.isnull("closed_on")).alias("censored_count"),
        )
    )
    district_window = Window.partitionBy("district")
    at_risk = F.sum(closed + censored).over(
        district_window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(1 - closed / F.col("at_risk")).over(
        district_window.orderBy("days_listed")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "district",
        "days_listed",
        "at_risk",
        closed,
        censored,
        survival.alias("survival"),
    )


def market_flow(snapshots: DataFrame) -> DataFrame:
    """Count active, new and delisted rooms per snapshot date and district."""
    calendar = Calendar.of(snapshots)
    counts = materialize(
        _room_days(snapshots, calendar)
        .groupBy("ds", extract_district_or_other("address").alias("district"))
        .agg(
            F.count("*").alias("active_rooms"),
            F.count_if("arrives").alias("arriving"),
            F.count("gone_on").alias("leaving"),
        )
    )
    date_spine = (
        counts.select("district").distinct().withColumn("ds", F.explode(calendar.all()))
    )
    return (
        date_spine.join(counts, ["ds", "district"], "left")
        .fillna(0)
        .select(
            "ds",
            "district",
            "active_rooms",
            F.when(F.col("ds") > calendar.first(), F.col("arriving")).alias(
                "new_rooms"
            ),
            F.lag("leaving")
            .over(Window.partitionBy("district").orderBy("ds"))
            .alias("gone_rooms"),
        )
    )


def relistings(snapshots: DataFrame) -> DataFrame:
    """Find new ids that match the address, floor and area of a room delisted in the prior week."""

    def get_boundary_rows(day_order: Column) -> DataFrame:
        rooms = get_first_row_per_room(snapshots, day_order, _PHYSICAL_ROOM_KEY)
        identifiable = rooms.dropna(subset=list(_PHYSICAL_ROOM_KEY)).filter(
            F.col("address") != ""
        )
        return identifiable.select(*_PHYSICAL_ROOM_KEY, "room_id", "ds", "rent")

    # Select one predecessor per physical room and possible relisting date before joining new ids.
    candidates = (
        get_boundary_rows(F.desc("ds"))
        .withColumnsRenamed({"room_id": "previous_room_id", "rent": "previous_rent"})
        .withColumn("gap_days", F.explode(F.sequence(F.lit(1), F.lit(RELISTING_DAYS))))
        .withColumn("ds", F.date_add("ds", "gap_days"))
    )
    join_keys = [*_PHYSICAL_ROOM_KEY, "ds"]
    predecessors = first_per_key(
        candidates, join_keys, ["gap_days", "previous_room_id"]
    )
    return lookup_join(
        get_boundary_rows(F.asc("ds")),
        never_broadcast(predecessors),
        join_keys,
        "inner",
    ).select(
        "room_id",
        "previous_room_id",
        F.col("ds").alias("relisted_on"),
        "gap_days",
        F.try_subtract("rent", "previous_rent").alias("rent_change"),
    )


def _room_days(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    rows = deduplicate_daily_by_room(snapshots, ["address"]).select(
        "room_id", "ds", "address"
    )
    return with_stay_boundaries(rows, calendar)
