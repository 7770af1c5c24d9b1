"""Labels for the status classifier: delisted rooms are closed, and stale rooms are unclosed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from roomlake.operators.rows import (
    conform_to_schema,
    first_per_key,
    ascending_nulls_last,
)
from roomlake.plans.history.snapshots import deduplicate_daily
from roomlake.schemas import LABEL_SCHEMA
from roomlake.vocabulary import CLOSED, FACILITY_COUNT_COLUMNS, UNCLOSED

STALE_AFTER = timedelta(days=31)
ONE_DAY = timedelta(days=1)


def build_labels_a(
    stored_rooms: DataFrame,
    listed_ids: DataFrame,
    existing_labels: DataFrame,
    run_date: date,
) -> DataFrame:
    """Label platform A's delisted rooms closed, and its stale rooms with no prior label unclosed."""
    stale_cutoff = F.lit(run_date - STALE_AFTER).cast("timestamp_ntz")
    labelled_ids = never_broadcast(existing_labels.select("room_id").distinct())
    rooms = stored_rooms.join(
        listed_ids.withColumn("is_listed", F.lit(True)), "room_id", "left"
    ).join(labelled_ids.withColumn("has_label", F.lit(True)), "room_id", "left")
    status = F.when(F.isnull("is_listed"), CLOSED).when(
        (F.col("update_at") < stale_cutoff) & F.isnull("has_label"), UNCLOSED
    )
    return _as_labels(rooms.filter(status.isNotNull()), status, F.lit(run_date))


def build_labels_b(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Label platform B's rooms closed if absent on a run date but present the day before.

    The caller must ensure that both snapshots exist for every run date. Snapshots are compared
    by ID only, and full rows are processed only for the delisted rooms.
    """
    ds, join_keys = F.col("ds"), ["room_id", "ds"]
    previous_df = snapshots.filter(ds.isin([day - ONE_DAY for day in run_dates]))
    current_df = snapshots.filter(ds.isin(list(run_dates))).withColumn(
        "ds", F.date_sub(ds, 1)
    )
    delisted_keys = (
        previous_df.select(join_keys)
        .distinct()
        .join(current_df.select(join_keys).distinct(), join_keys, "left_anti")
    )
    delisted_df = lookup_join(
        previous_df, broadcast_if_small(delisted_keys), join_keys, "left_semi"
    )
    deduplicated_df = deduplicate_daily(delisted_df, FACILITY_COUNT_COLUMNS).withColumn(
        "direction", F.lit(None)
    )
    return _as_labels(deduplicated_df, F.lit(CLOSED), F.date_add(ds, 1))


def last_labels(labels: DataFrame) -> DataFrame:
    """Summarize each room's labels with its latest status, preferring closed on same-day ties."""
    status_summary = labels.groupBy("room_id", "status").agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count("*").alias("rows"),
    )
    return status_summary.groupBy("room_id").agg(
        F.max_by("status", F.struct("last_ds", -F.col("status").cast("int"))).alias(
            "status"
        ),
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
        F.sum("rows").alias("label_rows"),
        (F.count("*") > 1).alias("conflicting"),
    )


def drop_superseded_labels(labels: DataFrame) -> DataFrame:
    """Keep the latest label row for each room, breaking ties as ``last_labels`` does."""
    sort_order = [F.desc("ds"), "status", *ascending_nulls_last(LABEL_SCHEMA.names)]
    return first_per_key(labels, ["room_id"], sort_order)


def contradicted_labels(labels: DataFrame, adverts: DataFrame) -> DataFrame:
    """Return rooms whose latest label is closed but that appear in the current ``adverts``."""
    closed_labels = last_labels(labels).filter(F.col("status") == CLOSED)
    return (
        adverts.select("source", "room_id")
        .distinct()
        .join(closed_labels, "room_id")
        .select(
            "source", "room_id", F.col("last_ds").alias("labelled_on"), "label_rows"
        )
    )


def _as_labels(rooms: DataFrame, status: Column, label_date: Column) -> DataFrame:
    direction = F.when(status == UNCLOSED, F.col("direction"))
    return conform_to_schema(
        rooms.withColumns({"status": status, "direction": direction, "ds": label_date}),
        LABEL_SCHEMA,
    )
