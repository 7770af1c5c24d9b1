"""Platform A's listing table: initial load, daily sync and catch-up after an outage.

The table is partitioned by run date. Each run starts from the latest partition before its own
date, which makes reruns idempotent.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roomlake.errors import MissingDataError
from roomlake.jobs.warehouse import LabelOrigin, Warehouse
from roomlake.operators.joins import broadcast_if_small
from roomlake.operators.rows import conform_to_schema, first_per_key
from roomlake.plans.feeds import platform_a as feed
from roomlake.plans.geo.surroundings import with_facilities
from roomlake.plans.listings import labels, sync
from roomlake.schemas import DATE, LISTING_A_SCHEMA
from roomlake.session import materialize, run_concurrently
from roomlake.sources.inputs import list_run_dates, filter_by_day
from roomlake.vocabulary import FACILITY_COLUMNS

_AGENT_SOURCES = "built_from/a_agents"
_ADDED_ROOM_SCHEMA = StructType([*LISTING_A_SCHEMA, StructField("ds", DATE)])


def parse_details(warehouse: Warehouse) -> DataFrame:
    """Publish open room details for all landed dates and report unknown service types."""
    agents_df = feed.build_agent_directory(warehouse.input("a_agent_responses"))
    details_df = feed.build_room_details(warehouse.input("a_item_responses"), agents_df)
    details_df = warehouse.table("a_details").replace(details_df)
    unknown_count = feed.count_unknown_service_types(details_df)
    warehouse.report("a_details", {"rows_with_unknown_service_type": unknown_count})
    return details_df


def initial_load(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Run a full load of all listed rooms whose details mark them as open.

    Rooms are written to staging files first. If a run fails after that step, the retry loads from
    staging without reparsing or recomputing facility distances. A date with no rooms never
    overwrites a non-empty table.
    """
    staging = warehouse.by_day("a_initial_load")[run_date]
    target = warehouse.by_day("a_listings")[run_date]
    if target.exists() or not staging.exists():
        listed_ids_df = _read_listed_ids(warehouse, run_date)
        rooms_df = sync.filter_listed_details(
            _read_open_rooms(warehouse, run_date), listed_ids_df
        )
        rooms_df = materialize(
            feed.with_agents(rooms_df, update_agent_directory(warehouse, run_date))
        )
        if rooms_df.isEmpty() and not warehouse.listings_a().isEmpty():
            raise MissingDataError(f"platform A has no open rooms on {run_date}")
        staging.replace(
            conform_to_schema(
                with_facilities(rooms_df, warehouse.input("places")), LISTING_A_SCHEMA
            )
        )
    return target.replace(staging.read(LISTING_A_SCHEMA))


class DailySync:
    """Sync one day's labels and listings, sharing the listed ids and the previous table state."""

    def __init__(self, warehouse: Warehouse, run_date: date):
        self._warehouse = warehouse
        self._day = run_date
        self._table = warehouse.by_day("a_listings")[run_date]
        self._listed = broadcast_if_small(_read_listed_ids(warehouse, run_date))
        if self._listed.isEmpty():
            raise MissingDataError(f"platform A lists no rooms on {run_date}")
        self._before = warehouse.listings_a(before=run_date)
        self._stored = sync.get_latest_stored_rooms(self._before, FACILITY_COLUMNS)

    def append_labels(self, origin: LabelOrigin = LabelOrigin.SYNC_A) -> DataFrame:
        """Label delisted and stale rooms, and return the appended rows."""
        previous_labels_df = self._warehouse.labels(
            before=(self._day, LabelOrigin.SYNC_A)
        )
        labels_df = labels.build_labels_a(
            self._stored, self._listed, previous_labels_df, self._day
        )
        return self._warehouse.append_labels(labels_df, self._day, origin)

    def update_listings(self) -> DataFrame:
        """Apply deletes, updates and inserts, and return the updated table."""
        return self._table.replace(self._next_listings())

    def run(self, origin: LabelOrigin = LabelOrigin.SYNC_A) -> DataFrame:
        """Compute labels and listings concurrently; commit listings only after the labels."""
        tasks = [partial(self.append_labels, origin), self._next_listings]
        _, listings_df = run_concurrently(self._warehouse.spark, tasks)
        return self._table.replace(listings_df)

    def _next_listings(self) -> DataFrame:
        warehouse, day = self._warehouse, self._day
        tasks = [self._fresh_rooms, partial(update_agent_directory, warehouse, day)]
        upserts_df, agents_df = run_concurrently(warehouse.spark, tasks)

        new_df = (
            upserts_df.filter("is_new")
            .drop(*FACILITY_COLUMNS)
            .withColumn("ds", F.lit(day))
        )
        new_df = feed.with_agents(
            with_facilities(new_df, warehouse.input("places")), agents_df
        )
        added_df = warehouse.by_day("a_added_rooms")[day].replace(
            conform_to_schema(new_df, _ADDED_ROOM_SCHEMA)
        )

        updated_df = feed.with_agents(upserts_df.filter("NOT is_new"), agents_df)
        retained_df = sync.get_retained_rooms(self._before, self._listed, updated_df)
        return conform_to_schema(retained_df, LISTING_A_SCHEMA).unionByName(
            added_df.drop("ds")
        )

    def _fresh_rooms(self) -> DataFrame:
        upserts_df = sync.select_rooms_to_sync(
            _read_open_rooms(self._warehouse, self._day), self._listed
        )
        return materialize(sync.with_stored_facilities(upserts_df, self._stored))


def sync_labels(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Append platform A's labels for the run date without modifying the listing table."""
    return DailySync(warehouse, run_date).append_labels()


def sync_listings(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Append the day's labels, then sync the listing table with the day's feed."""
    return DailySync(warehouse, run_date).run()


def reconcile(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Classify every stored or listed room by its daily sync outcome and report the totals."""
    listed_ids_df = materialize(_read_listed_ids(warehouse, run_date))
    details_df = _read_open_rooms(warehouse, run_date)
    listings_df = warehouse.listings_a(before=run_date)
    outcomes_df = sync.reconcile_rooms(
        listings_df, listed_ids_df, sync.select_rooms_to_sync(details_df, listed_ids_df)
    )
    warehouse.report(f"a_reconciliation/{run_date}", sync.count_outcomes(outcomes_df))
    return outcomes_df


def catch_up(warehouse: Warehouse) -> DataFrame:
    """Sync every landed date after the last completed one and return each room's outcome.

    A day's labels are committed atomically with its listing table by a single marker file.
    """
    last_key = warehouse.by_day("a_listings").last_key()
    last_synced_date = date.fromisoformat(last_key) if last_key else date.min
    input_versions = warehouse.input_versions("a_cell_responses")
    added_table = warehouse.by_day("a_added_rooms")
    synced_dates = [
        day
        for day in sorted(input_versions)
        if day <= last_synced_date and added_table[day].exists()
    ]
    is_pending = F.col("ds").isin(
        [day for day in input_versions if day > last_synced_date]
    )
    for run_date in list_run_dates(
        feed.list_entries(warehouse.input("a_cell_responses").filter(is_pending))
    ):
        DailySync(warehouse, run_date).run(LabelOrigin.CATCH_UP_A)
        synced_dates.append(run_date)
    return sync.summarize_sync_outcomes(
        start=warehouse.listings_a(before=min(synced_dates, default=None)),
        added=added_table.read(_ADDED_ROOM_SCHEMA, synced_dates),
        labels=warehouse.appended_labels_a(synced_dates),
        end=warehouse.listings_a(),
    )


def update_agent_directory(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write and return each agent's latest profile as of the run date.

    The update is incremental: only responses after the latest directory snapshot are parsed.
    Snapshots invalidated by late-arriving files are skipped.
    """
    partitions = warehouse.by_day("a_agents")
    input_versions = warehouse.input_versions("a_agent_responses")

    def get_versions_through(key: str) -> dict[str, str]:
        return {
            str(day): version
            for day, version in input_versions.items()
            if str(day) <= key
        }

    base_key = partitions.last_key(before=run_date)
    while base_key and warehouse.read_report(
        f"{_AGENT_SOURCES}/{base_key}"
    ) != get_versions_through(base_key):
        base_key = partitions.last_key(before=base_key)

    pending_dates = [
        day for day in input_versions if (base_key or "") < str(day) and day <= run_date
    ]
    responses_df = warehouse.input("a_agent_responses").filter(
        F.col("ds").isin(pending_dates)
    )
    profiles_df = feed.build_agent_directory(responses_df)
    if base_key:
        profiles_df = profiles_df.unionByName(
            partitions[base_key].read(profiles_df.schema)
        )
    agents_df = partitions[run_date].replace(
        first_per_key(profiles_df, ["agent_no"], [F.desc("ds")])
    )
    warehouse.report(
        f"{_AGENT_SOURCES}/{run_date}", get_versions_through(str(run_date))
    )
    return agents_df


def _read_listed_ids(warehouse: Warehouse, day: date) -> DataFrame:
    return feed.listed_ids(filter_by_day(warehouse.input("a_cell_responses"), day))


def _read_open_rooms(warehouse: Warehouse, day: date) -> DataFrame:
    return feed.parse_open_rooms(
        filter_by_day(warehouse.input("a_item_responses"), day)
    )
