"""Change detection between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.values import sha256_fingerprint
from roomlake.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from roomlake.operators.rows import nan_to_null, ensure_min_parallelism
from roomlake.plans.history.snapshots import (
    Calendar,
    deduplicate_daily_by_room,
    room_timeline_window,
    with_stay_boundaries,
)
from roomlake.schemas import DATE, FLOAT, LISTING_B_SCHEMA, STRING, record
from roomlake.session import materialize

CHANGE_SCHEMA = record(
    ds=DATE, room_id=STRING, change_type=STRING, changed_columns=STRING
)


def change_feed(snapshots: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Build a CDC feed of the rooms inserted, updated and deleted between consecutive snapshots."""
    calendar = calendar or Calendar.of(snapshots)
    value_columns = [name for name in LISTING_B_SCHEMA.names if name != "room_id"]
    prev_values = F.lag(F.struct(*value_columns)).over(room_timeline_window())
    rows = deduplicate_daily_by_room(snapshots).withColumn("was", prev_values)
    changed_columns = F.concat_ws(
        ",",
        *[
            F.expr(f"IF(`{name}` <=> was.`{name}`, NULL, '{name}')")
            for name in value_columns
        ],
    )
    rows = with_stay_boundaries(
        rows.select("room_id", "ds", changed_columns.alias("differing")), calendar
    )

    def build_change(
        date_column: str, change_type: str, columns: Column | None = None
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("ds"),
            "room_id",
            F.lit(change_type).alias("change_type"),
            F.lit(columns).cast("string").alias("changed_columns"),
        )

    is_new = F.col("arrives")
    changed_columns = F.col("differing")
    changes = F.array(
        F.when(is_new & (F.col("ds") > calendar.first()), build_change("ds", "insert")),
        F.when(
            ~is_new & (changed_columns != ""),
            build_change("ds", "update", changed_columns),
        ),
        F.when(F.col("gone_on").isNotNull(), build_change("gone_on", "delete")),
    )
    return rows.select(F.inline(changes)).filter(F.col("change_type").isNotNull())


def diff_snapshot_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``room_id`` and ``ds`` of each row that was 'added', 'removed' or 'changed'."""
    join_keys = ["room_id", "ds"]
    old_rows, new_rows = (
        df.select(*join_keys, F.struct(*before.columns)) for df in (before, after)
    )
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("now"), "removed")
        .otherwise("changed")
    )
    joined = old_rows.toDF(*join_keys, "was").join(
        new_rows.toDF(*join_keys, "now"), join_keys, "full"
    )
    return joined.filter("NOT was <=> now").select(
        *join_keys, change_type.alias("correction")
    )


def rows_with_unseen_values(snapshot: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the rows with a value that doesn't appear anywhere in the same column of ``baseline``.

    ``unseen_columns`` lists those columns. Both snapshots are unpivoted into (column, value)
    pairs, so a single anti join covers all thirty columns.
    """
    columns = LISTING_B_SCHEMA.names
    join_keys = ["column", "value"]
    current, baseline = (
        nan_to_null(ensure_min_parallelism(df)) for df in (snapshot, baseline)
    )
    current = materialize(
        current.select(*columns, sha256_fingerprint(*columns).alias("row"))
    )
    current_values, baseline_values = (
        df.select(_unpivot_values()).distinct() for df in (current, baseline)
    )
    unseen = broadcast_if_small(
        lookup_join(
            current_values, never_broadcast(baseline_values), join_keys, "left_anti"
        )
    )
    bitmasks = (
        lookup_join(
            current.select("row", _unpivot_values()), unseen, join_keys, "left_semi"
        )
        .groupBy("row")
        .agg(F.expr("bit_or(shiftleft(1L, column))").alias("unseen"))
    )
    unseen_names = [
        F.expr(f"IF(getbit(unseen, {bit}) = 1, '{c}', NULL)")
        for bit, c in enumerate(columns)
    ]
    flagged = lookup_join(current, bitmasks, ["row"], "inner")
    return flagged.select(
        *columns, F.concat_ws(",", *unseen_names).alias("unseen_columns")
    )


def _unpivot_values() -> Column:
    """Explode a row into (column index, string value) pairs. Adding zero normalizes -0.0 to 0.0."""
    values = [
        f"`{f.name}` + 0F" if f.dataType == FLOAT else f"`{f.name}`"
        for f in LISTING_B_SCHEMA
    ]
    string_casts = ", ".join(f"CAST({value} AS STRING)" for value in values)
    return F.expr(f"posexplode(array({string_casts}))").alias("column", "value")
