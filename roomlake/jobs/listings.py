"""Jobs that build the merged listings, dashboard tables and serving table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from roomlake.jobs.registry import current_agents
from roomlake.jobs.warehouse import Warehouse
from roomlake.operators.joins import update_column
from roomlake.plans.dashboards import tables as dashboards
from roomlake.plans.listings import labels, merge
from roomlake.schemas import MERGED_LISTING_SCHEMA, SERVED_LISTING_SCHEMA
from roomlake.session import run_concurrently
from roomlake.sources.csv_files import read_export, write_export
from roomlake.sources.jdbc import Database

LATEST_SNAPSHOT_TABLE = "latest_snapshot_b"


def current_adverts(warehouse: Warehouse) -> DataFrame:
    return merge.union_adverts(warehouse.listings_a(), warehouse.latest_snapshot_b())


def merge_platforms(warehouse: Warehouse, run_date: date | None = None) -> DataFrame:
    """Rebuild the merged table from both platforms' listings as of a date (default: latest)."""
    listings_a_df = warehouse.listings_a(before=run_date and run_date + labels.ONE_DAY)
    snapshot_b_df = warehouse.latest_snapshot_b(run_date)
    adverts_df = merge.union_adverts(listings_a_df, snapshot_b_df)
    merged_df = warehouse.refresh("merged_listings", merge.merge_adverts(adverts_df))
    if run_date != get_last_merge_date(warehouse):
        warehouse.report("merge", {"run_date": run_date})
    warehouse.name(LATEST_SNAPSHOT_TABLE, snapshot_b_df)
    return merged_df


def get_last_merge_date(warehouse: Warehouse) -> date | None:
    """Return the run date passed to the last merge, if any."""
    run_date = (warehouse.read_report("merge") or {}).get("run_date")
    return run_date and date.fromisoformat(run_date)


def build_analytics(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the cleaned listings, then refresh the six dashboard tables concurrently."""
    merged_df = warehouse.table("merged_listings").read(MERGED_LISTING_SCHEMA)
    cleaned_df = warehouse.refresh(
        "cleaned_listings", dashboards.cleaned_listings(merged_df)
    )
    names = [*dashboards.LISTING_TABLES, *dashboards.AGENT_TABLES]
    tasks = [partial(refresh_dashboard, warehouse, name, cleaned_df) for name in names]
    return {
        "cleaned_listings": cleaned_df,
        **dict(zip(names, run_concurrently(warehouse.spark, tasks))),
    }


def refresh_dashboard(warehouse: Warehouse, name: str, cleaned: DataFrame) -> DataFrame:
    """Rebuild one dashboard table from the cleaned listings."""
    if name in dashboards.AGENT_TABLES:
        dashboard_df = dashboards.AGENT_TABLES[name](cleaned, current_agents(warehouse))
    else:
        dashboard_df = dashboards.LISTING_TABLES[name](cleaned)
    return warehouse.refresh(name, dashboard_df)


def publish_serving(warehouse: Warehouse, single_file: bool = False) -> DataFrame:
    """Export the merged table as CSV and reload the serving table from that export."""
    merged_df = warehouse.table("merged_listings").read(MERGED_LISTING_SCHEMA)
    write_csv = partial(write_export, merged_df, single_file=single_file)
    export_path = warehouse.output("merged_listings_csv").write(write_csv)
    return load_serving(
        warehouse, read_export(warehouse.spark, export_path, MERGED_LISTING_SCHEMA)
    )


def load_serving(warehouse: Warehouse, merged_df: DataFrame) -> DataFrame:
    """Overwrite the serving table with one row per room, without predictions."""
    rooms_df = merge.with_null_status(merge.deduplicate_rooms(merged_df))
    return warehouse.table("serving_listings").replace(rooms_df)


def serving_listings(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("serving_listings").read(SERVED_LISTING_SCHEMA)


def apply_statuses(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Update serving table statuses from a batch of ``room_id``, ``status`` and ``ds`` rows.

    The latest row per room is used. Rooms missing from the batch keep their status, and ids that
    aren't in the serving table are ignored.
    """
    statuses_df = labels.last_labels(batch_df)
    updated_df = update_column(
        serving_listings(warehouse), statuses_df, "room_id", "status"
    )
    return warehouse.table("serving_listings").replace(updated_df)


def copy_to_database(warehouse: Warehouse, database: Database) -> None:
    """Reload the web service's database tables from the corresponding serving tables."""
    for name in ("serving_listings", "serving_agents"):
        database.reload(warehouse.table(name).read(), name)
