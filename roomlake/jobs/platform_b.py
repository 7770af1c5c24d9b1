"""Ingest platform B's daily snapshots and derive labels, history and sketches from them.

Each derived table records the versions of the snapshot partitions it was built from, so they all
detect new, late or corrected snapshots the same way and recompute only the affected output.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.errors import MissingDataError
from roomlake.jobs.warehouse import LabelOrigin, Warehouse
from roomlake.operators.rows import conform_to_schema, create_empty_df
from roomlake.plans.feeds import platform_b as feed
from roomlake.plans.geo.surroundings import with_facilities
from roomlake.plans.history import changes, prices
from roomlake.plans.history.prices import PRICE_VERSION_SCHEMA
from roomlake.plans.history.snapshots import Calendar
from roomlake.plans.listings.labels import ONE_DAY, build_labels_b
from roomlake.plans.sketches import estimates
from roomlake.schemas import LABEL_SCHEMA, SNAPSHOT_B
from roomlake.session import materialize, run_concurrently
from roomlake.sources.inputs import filter_by_day, require_day
from roomlake.sources.tables import Table, read_tables, overwrite_by_day


def parse_rooms(
    warehouse: Warehouse, first_page: int = 1, last_page: int | None = None
) -> DataFrame:
    """Parse a range of landed pages into typed room records and quarantine rejected entries."""
    entries = feed.parse_page_entries(
        warehouse.input("b_page_responses"), first_page, last_page
    )
    entries = materialize(entries)
    warehouse.table("quarantine/b_entries").replace(
        feed.get_rejected_entries(entries), ["ds"]
    )
    return feed.get_valid_rooms(entries)


def ingest_snapshot(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Publish the run date's snapshot partition, updating ``b_latest`` if it is the most recent."""
    entries = materialize(
        feed.parse_page_entries(
            filter_by_day(warehouse.input("b_page_responses"), run_date)
        )
    )
    rooms = feed.get_valid_rooms(entries)
    if rooms.isEmpty():
        raise MissingDataError(f"platform B shows no rooms on {run_date}")
    warehouse.by_day("quarantine/b_snapshots")[run_date].replace(
        feed.get_rejected_entries(entries)
    )

    rooms = with_facilities(rooms, warehouse.input("places"))
    rooms = feed.with_lookups(
        rooms, filter_by_day(warehouse.input("b_room_responses"), run_date)
    )
    return store_snapshot(warehouse, rooms, run_date)


def store_snapshot(warehouse: Warehouse, rooms: DataFrame, day: date) -> DataFrame:
    """Overwrite one snapshot partition, and ``b_latest`` if no later snapshot exists."""
    snapshot = warehouse.by_day("b_snapshots")[day].replace(
        conform_to_schema(rooms, SNAPSHOT_B)
    )
    if warehouse.newest_day_b() == day:
        warehouse.table("b_latest").replace(snapshot)
    return snapshot


def backfill_late_snapshot(
    warehouse: Warehouse, rows: DataFrame, snapshot_date: date
) -> DataFrame:
    """Ingest a late-arriving snapshot and backfill the labels, change feed and price history.

    Returns every stored row that was inserted, deleted or updated. An empty snapshot is skipped.
    """
    downstream_jobs = {
        "backfill_closed_labels_b": backfill_labels,
        "snapshot_change_feed": update_change_feed,
        "price_history": update_price_history,
    }

    def refresh_downstream_tables() -> list[DataFrame]:
        jobs = [partial(job, warehouse) for job in downstream_jobs.values()]
        tables = run_concurrently(warehouse.spark, jobs)
        return [table.withColumnRenamed("valid_from", "ds") for table in tables]

    baseline_dfs = refresh_downstream_tables()
    rows = filter_by_day(rows, snapshot_date)
    if not rows.isEmpty():
        store_snapshot(warehouse, rows, snapshot_date)
    diffs = [
        changes.diff_snapshot_rows(before_df, after_df).select(
            F.lit(name).alias("output_name"), "*"
        )
        for name, before_df, after_df in zip(
            downstream_jobs, baseline_dfs, refresh_downstream_tables()
        )
    ]
    return warehouse.by_day("b_corrections")[snapshot_date].replace(
        reduce(DataFrame.union, diffs)
    )


def absorb_delivery(warehouse: Warehouse, run_date: date, delivery: str) -> DataFrame:
    """Ingest a late-arriving Parquet snapshot and return the corrections."""
    snapshot_df = warehouse.spark.read.schema(SNAPSHOT_B).parquet(delivery)
    return backfill_late_snapshot(warehouse, snapshot_df, run_date)


def label_closed(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Append and return closed labels for rooms delisted since the previous day."""
    previous_df, current_df = (
        _read_required_snapshot(warehouse, day)
        for day in (run_date - ONE_DAY, run_date)
    )
    labels = build_labels_b(previous_df.unionByName(current_df), [run_date])
    return warehouse.append_labels(labels, run_date, LabelOrigin.SNAPSHOT_B)


def backfill_labels(warehouse: Warehouse) -> DataFrame:
    """Backfill labels for each pair of snapshots on consecutive days and return all those labels.

    Dates where either snapshot is new or changed are recomputed in one pass and published one
    partition at a time. Dates missing either snapshot are reported as skipped.
    """

    def get_label_partition(day: date) -> Table:
        return warehouse.label_part(day, LabelOrigin.SNAPSHOT_B)

    lineage = _Lineage(warehouse, "b_labels")
    days = lineage.days
    run_dates = [day for prev_day, day in pairwise(days) if day - prev_day == ONE_DAY]
    date_range = (
        [days[0] + n * ONE_DAY for n in range((days[-1] - days[0]).days + 1)]
        if days
        else []
    )
    skipped_days = sorted(set(date_range) - set(run_dates))
    warehouse.report(
        "b_label_backfill", {"labelled": run_dates, "skipped": skipped_days}
    )

    affected_days = {
        day + offset * ONE_DAY for day in lineage.changed for offset in (0, 1)
    }
    if pending_days := [day for day in run_dates if day in affected_days]:
        overwrite_by_day(
            build_labels_b(warehouse.snapshots_b(), pending_days),
            warehouse.root,
            get_label_partition,
            pending_days,
        )
        lineage.record()
    return read_tables(
        warehouse.spark, map(get_label_partition, run_dates), LABEL_SCHEMA
    )


def update_change_feed(warehouse: Warehouse) -> DataFrame:
    """Write each day's inserts, updates and deletes relative to the previous snapshot."""
    partitions = warehouse.by_day("b_changes")
    lineage = _Lineage(warehouse, "b_changes")
    if lineage.changed:
        affected_pairs = [
            (prev_day, day)
            for prev_day, day in pairwise(lineage.days)
            if any(prev_day <= changed_day <= day for changed_day in lineage.changed)
        ]
        affected_days = [day for _, day in affected_pairs]
        snapshots = _read_snapshots(
            warehouse, {day for pair in affected_pairs for day in pair}
        )
        changes_df = changes.change_feed(snapshots, Calendar(lineage.days))
        changes_df = changes_df.filter(F.col("ds").isin(affected_days))
        overwrite_by_day(
            changes_df, warehouse.root, lambda day: partitions[day], affected_days
        )
        lineage.record()
    return partitions.read(changes.CHANGE_SCHEMA)


def update_price_history(
    warehouse: Warehouse, through: date | None = None
) -> DataFrame:
    """Update the price history to the latest snapshot, or at least to ``through``, and return it.

    New snapshots are merged incrementally with each room's latest version. After a late or
    corrected snapshot, the merge resumes from the last checkpoint before that date.
    """
    partitions = warehouse.by_day("b_price_history")
    lineage = _Lineage(warehouse, "b_price_history", through)
    checkpoints = lineage.notes.get("steps", {})

    def read_price_versions(keys: list[str], is_last: bool) -> DataFrame:
        paths = [(partitions[key].path / checkpoints[key]).uri for key in keys]
        if not paths:
            return create_empty_df(warehouse.spark, PRICE_VERSION_SCHEMA)
        versions_df = warehouse.spark.read.schema(PRICE_VERSION_SCHEMA).parquet(*paths)
        return versions_df.filter(F.col("is_last") == is_last)

    if lineage.changed:
        checkpoints = {
            key: version
            for key, version in checkpoints.items()
            if key < str(lineage.changed[0])
        }
        if days := [
            day for day in lineage.days if str(day) > max(checkpoints, default="")
        ]:
            base_df = read_price_versions(list(checkpoints)[-1:], True)
            partition = partitions[days[-1]]
            partition.replace(
                prices.build_price_versions(
                    base_df, _read_snapshots(warehouse, days), Calendar(days)
                )
            )
            checkpoints[str(days[-1])] = partition.version()
        lineage.record(steps=checkpoints)
    return (
        read_price_versions(list(checkpoints), False)
        .union(read_price_versions(list(checkpoints)[-1:], True))
        .drop("is_last")
    )


def count_distinct_rooms(warehouse: Warehouse) -> DataFrame:
    """Write sketches for new and changed dates, then merge all sketches into weekly estimates."""
    partitions = warehouse.by_day("b_sketches")
    lineage = _Lineage(warehouse, "b_sketches")
    sketches = estimates.daily_sketches(_read_snapshots(warehouse, lineage.changed))
    if lineage.changed:
        overwrite_by_day(
            sketches, warehouse.root, lambda day: partitions[day], lineage.changed
        )
        lineage.record()
    return estimates.weekly_distinct_counts(partitions.read(sketches.schema))


class _Lineage:
    """Tracks the available snapshot ``days`` and those ``changed`` since a table's last build.

    An expired snapshot does not count as a change, so data derived from it is retained.
    """

    def __init__(
        self, warehouse: Warehouse, table_name: str, through: date | None = None
    ):
        self._write = partial(warehouse.report, f"built_from/{table_name}")
        self.notes = warehouse.read_report(f"built_from/{table_name}") or {}
        processed_versions = self.notes.get("versions", {})
        cutoff = max([str(through or date.max), *processed_versions])
        current_versions = {
            day: version
            for day, version in warehouse.snapshot_versions_b().items()
            if str(day) <= cutoff
        }
        self.days = sorted(current_versions)
        self.changed = [
            day
            for day in self.days
            if processed_versions.get(str(day)) != current_versions[day]
        ]
        self._versions = processed_versions | {
            str(day): version for day, version in current_versions.items()
        }

    def record(self, **metadata: object) -> None:
        """Commit the processed versions. If a run fails first, its retry sees the same changes."""
        self._write({"versions": self._versions, **metadata})


def _read_snapshots(warehouse: Warehouse, days: Iterable[date]) -> DataFrame:
    return warehouse.snapshots_b().filter(F.col("ds").isin(list(days)))


def _read_required_snapshot(warehouse: Warehouse, day: date) -> DataFrame:
    return require_day(warehouse.snapshot_b(day), day, "snapshot of platform B")
