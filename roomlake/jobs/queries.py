"""Dry runs: each function runs one job and its upstream dependencies, and returns the result.

Output goes to a new directory under ``spark.checkpoint.dir``, so no real warehouse is modified.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.jobs import (
    listings,
    named_tables,
    platform_a,
    platform_b,
    prediction,
    quality,
)
from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.agents.registry import AGENT_KEY
from roomlake.plans.dashboards.tables import filter_with_district
from roomlake.plans.listings.current import merged_listings
from roomlake.session import new_scratch_dir
from roomlake.sources.inputs import FIRST_LANDED_DAY, LAST_STORED_DAY
from roomlake.vocabulary import FACILITY_COUNT_COLUMNS


def parse_details_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse platform A's open rooms for all landed dates, including links and agent profiles."""
    return platform_a.parse_details(Warehouse(spark, data_dir))


def initial_load_a(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Return platform A's listing table after the initial load."""
    return platform_a.initial_load(Warehouse(spark, data_dir), run_date)


def sync_labels_a(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Return the labels appended for platform A's delisted and stale rooms."""
    return platform_a.sync_labels(Warehouse(spark, data_dir), run_date)


def sync_listings_a(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Return platform A's listing table after the daily sync."""
    return platform_a.sync_listings(Warehouse(spark, data_dir), run_date)


def sync_reconciliation_a(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Return the daily sync action for each stored or listed platform A room."""
    return platform_a.reconcile(Warehouse(spark, data_dir), run_date)


def catch_up_sync_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all landed dates in order and return the outcome for each platform A room."""
    return platform_a.catch_up(Warehouse(spark, data_dir))


def parse_rooms_b(
    spark: SparkSession,
    data_dir: str,
    first_page: int = 1,
    last_page: int | None = None,
) -> DataFrame:
    """Parse platform B's paginated responses into typed room records."""
    return platform_b.parse_rooms(Warehouse(spark, data_dir), first_page, last_page)


def ingest_snapshot_b(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Build platform B's daily snapshot from its landed pages and lookups."""
    return platform_b.ingest_snapshot(Warehouse(spark, data_dir), run_date)


def label_closed_b(
    spark: SparkSession, data_dir: str, run_date: date = LAST_STORED_DAY
) -> DataFrame:
    """Return the labels appended for rooms delisted from platform B since the previous day."""
    return platform_b.label_closed(Warehouse(spark, data_dir), run_date)


def backfill_closed_labels_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill platform B's closed labels for every date that has the required snapshots."""
    return platform_b.backfill_labels(Warehouse(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform B room's asking price versions with their validity dates."""
    return platform_b.update_price_history(Warehouse(spark, data_dir))


def approx_distinct_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rooms and agencies per district and week from stored daily sketches."""
    return platform_b.count_distinct_rooms(Warehouse(spark, data_dir))


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed response, its failure reason and whether another request recovered it."""
    failures = quality.quarantine_responses(Warehouse(spark, data_dir))
    return failures.select("source", "response_id", "ds", "reason", "recovered")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings that fail validation, per platform and rule."""
    return quality.validate_listings(Warehouse(spark, data_dir))


def merge_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both platforms' current listings, deduplicated to one row per offer."""
    return listings.merge_platforms(Warehouse(spark, data_dir))


def publish_serving_listings(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Return the serving table after reloading it from the CSV export."""
    warehouse = Warehouse(spark, data_dir)
    listings.merge_platforms(warehouse)
    return listings.publish_serving(warehouse, single_file)


def build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six dashboard tables and return the cleaned listings they are built from."""
    warehouse = Warehouse(spark, data_dir)
    listings.merge_platforms(warehouse)
    return listings.build_analytics(warehouse)["cleaned_listings"]


def publish_named_tables(
    spark: SparkSession, data_dir: str, run_date: date = LAST_STORED_DAY
) -> DataFrame:
    """Return what each SQL view exposes after the previous day's and the run date's refreshes."""
    warehouse = Warehouse(spark, data_dir, new_scratch_dir(spark))
    previous_df = named_tables.refresh_all(warehouse, run_date - timedelta(days=1))
    return previous_df.union(named_tables.refresh_all(warehouse, run_date))


def price_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's coordinates, deposit and monthly payment."""
    return _refresh_dashboard_table(
        spark, data_dir, "price_map_points", *COORDINATE_COLUMNS
    )


def all_facility_count_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with all six facility types nearby, per district."""
    return _refresh_dashboard_table(
        spark, data_dir, "all_facility_count_by_district", *FACILITY_COUNT_COLUMNS
    )


def listing_count_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings per agency name."""
    return _refresh_dashboard_table(
        spark, data_dir, "listing_count_by_agency", "agency_name"
    )


def listing_count_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned listings per floor."""
    return _refresh_dashboard_table(spark, data_dir, "listing_count_by_floor", "floor")


def listing_count_by_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by agent certification status."""
    return _refresh_dashboard_table(
        spark, data_dir, "listing_count_by_certificate", *AGENT_KEY
    )


def uncertified_agent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per uncertified agent."""
    return _refresh_dashboard_table(
        spark, data_dir, "uncertified_agent_listings", "agency_name", *AGENT_KEY
    )


def training_rows(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Build the training table for the listing status model."""
    return prediction.build_training_table(Warehouse(spark, data_dir), run_date)


def encode_learned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a one-hot encoding of floor level and district on the training data."""
    return prediction.fit_category_encoding(
        _prepare_training_warehouse(spark, data_dir)
    )


def train_status_forest(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Train and save a random forest, and return the split sizes and holdout accuracy."""
    return prediction.train_model(
        _prepare_training_warehouse(spark, data_dir, run_date), run_date
    )


def evaluate_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix from the offline model evaluation."""
    return prediction.evaluate_model(_prepare_training_warehouse(spark, data_dir))


def daily_status_prediction(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Return each serving listing's predicted status, or null if the model cannot score it."""
    warehouse = Warehouse(spark, data_dir)
    listings.load_serving(warehouse, merged_listings(spark, data_dir))
    prediction.predict_statuses(warehouse, run_date)
    is_scored = F.col("status").isNotNull().alias("scored")
    return listings.serving_listings(warehouse).select("room_id", is_scored, "status")


def _refresh_dashboard_table(
    spark: SparkSession, data_dir: str, table_name: str, *required_columns: str
) -> DataFrame:
    """Overwrite one dashboard table, reading only the required listing columns."""
    cleaned_df = filter_with_district(
        merged_listings(spark, data_dir, *required_columns)
    )
    return listings.refresh_dashboard(
        Warehouse(spark, data_dir), table_name, cleaned_df
    )


def _prepare_training_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> Warehouse:
    warehouse = Warehouse(spark, data_dir)
    prediction.build_training_table(warehouse, run_date)
    return warehouse
