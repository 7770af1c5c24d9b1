"""Market summaries over the current listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.dashboards import market, tables
from roomlake.plans.learning.features import with_floor_level
from roomlake.plans.listings.current import merged_listings, served_listings


def district_agency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest agencies and the market concentration for each district."""
    listings = merged_listings(spark, data_dir, "registration_number")
    return market.agency_leaders(tables.filter_with_district(listings))


def rent_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposits and rents by district and floor level, with all subtotals."""
    rooms = tables.filter_with_district(served_listings(spark, data_dir, "address"))
    return market.rent_cube(with_floor_level(rooms, strict=False))
