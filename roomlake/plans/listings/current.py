"""Derive the current listings from a data directory, for queries that run without a warehouse.

Callers pass the columns they require so that others can be pruned from scans and shuffles.
"""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.listings import merge
from roomlake.sources.inputs import read_input, read_latest_day


def current_adverts(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Union platform A's stored rows with platform B's latest snapshot."""
    latest_snapshot = read_latest_day(spark, data_dir, "b_snapshots")
    return merge.union_adverts(
        read_input(spark, data_dir, "a_listings"), latest_snapshot, required_columns
    )


def merged_listings(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Return the current adverts deduplicated to one row per offer."""
    return merge.merge_adverts(current_adverts(spark, data_dir, *required_columns))


def served_listings(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Return one row per room, as served by the web service."""
    return merge.deduplicate_rooms(merged_listings(spark, data_dir, *required_columns))
