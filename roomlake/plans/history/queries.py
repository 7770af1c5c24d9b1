"""Queries over the snapshot archive in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.history import changes, prices, stays
from roomlake.schemas import LABEL_SCHEMA, LISTING_B_SCHEMA
from roomlake.sources.inputs import LAST_STORED_DAY, read_input, require_day

_REPORTED_COLUMNS = [
    c for c in LISTING_B_SCHEMA.names if c in LABEL_SCHEMA.names and c != "direction"
]


def snapshot_unseen_values(
    spark: SparkSession, data_dir: str, run_date: date = LAST_STORED_DAY
) -> DataFrame:
    """Return the run date's rows with a value that wasn't in the same column the previous day."""
    current, previous = (
        require_day(_read_snapshots(spark, data_dir), day, "snapshot of platform B")
        for day in (run_date, run_date - timedelta(days=1))
    )
    flagged = changes.rows_with_unseen_values(current, previous)
    return flagged.select(*_REPORTED_COLUMNS, "unseen_columns")


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full snapshots into a CDC feed of inserted, updated and deleted rooms."""
    return changes.change_feed(_read_snapshots(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's continuous listing periods (spells) on platform B."""
    return stays.spells(_read_snapshots(spark, data_dir))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per district, the probability that a room is still listed after N days."""
    return stays.survival_curves(_read_snapshots(spark, data_dir))


def daily_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and delisted rooms per district and day."""
    return stays.market_flow(_read_snapshots(spark, data_dir))


def district_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's median monthly cost by day and over the trailing week."""
    return prices.rent_trend(_read_snapshots(spark, data_dir))


def relisted_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms that were delisted and then relisted under a new id."""
    return stays.relistings(_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "b_snapshots")
