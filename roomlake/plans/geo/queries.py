"""Geospatial queries over the current listings and places in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.plans.dashboards.tables import filter_with_district, price_map_points
from roomlake.plans.geo import comparables, maps, surroundings
from roomlake.plans.listings.current import merged_listings, served_listings
from roomlake.sources.inputs import read_input
from roomlake.vocabulary import FACILITY_COUNT_COLUMNS


def service_area_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served listings inside the service area, with their geohash cell."""
    return maps.in_service_area(served_listings(spark, data_dir, *COORDINATE_COLUMNS))


def nearby_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each listing's facility columns from the current places."""
    listings = served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    return surroundings.measured_facilities(
        listings, read_input(spark, data_dir, "places")
    )


def outdated_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale facility counts that would cause incorrect search results."""
    listings = served_listings(spark, data_dir, *FACILITY_COUNT_COLUMNS)
    return surroundings.outdated_facilities(
        listings, read_input(spark, data_dir, "places")
    )


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest places per category, for the map on a listing's page."""
    listings = served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    return surroundings.nearest_places(listings, read_input(spark, data_dir, "places"))


def facility_radius_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nearest-facility distances per district, to validate the search radii."""
    listings = served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    return surroundings.radius_coverage(listings, read_input(spark, data_dir, "places"))


def station_area_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and median monthly cost around each subway station."""
    listings = served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    return surroundings.station_areas(listings, read_input(spark, data_dir, "places"))


def price_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price map tiles at three zoom levels."""
    cleaned = filter_with_district(
        merged_listings(spark, data_dir, *COORDINATE_COLUMNS)
    )
    return maps.price_tiles(price_map_points(cleaned))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's monthly cost with its five nearest rooms of similar size."""
    return comparables.comparable_listings(
        served_listings(spark, data_dir, *COORDINATE_COLUMNS)
    )


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density."""
    return maps.hotspots(served_listings(spark, data_dir, *COORDINATE_COLUMNS))
