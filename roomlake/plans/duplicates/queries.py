"""Duplicate advert queries over the current listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.plans.duplicates import addresses, offers, same_room
from roomlake.plans.listings.current import current_adverts, served_listings


def merge_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate advert removed by the merge to the surviving listing."""
    return offers.lineage(current_adverts(spark, data_dir))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per district that are exclusive to each platform or listed on both."""
    return offers.overlap(current_adverts(spark, data_dir))


def agency_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of agencies that advertise the same rooms."""
    return offers.agency_networks(current_adverts(spark, data_dir))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of served listings that are likely to be the same room."""
    return same_room.look_alike_pairs(
        served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    )


def same_room_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each served listing to a cluster of adverts for the same physical room."""
    return same_room.clusters(
        served_listings(spark, data_dir, *COORDINATE_COLUMNS, "registration_number")
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both platforms' addresses into city, district, neighbourhood and lot."""
    return addresses.standard_addresses(current_adverts(spark, data_dir))
