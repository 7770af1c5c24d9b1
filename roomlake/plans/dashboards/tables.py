"""Cleaned listings and the six dashboard tables refreshed from them daily."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district
from roomlake.functions.floors import floor_label, is_floor_band
from roomlake.operators.joins import lookup_join
from roomlake.operators.rows import evaluate_once
from roomlake.plans.agents.registry import (
    AGENT_KEY,
    CERTIFIED,
    UNCERTIFIED,
    count_registry_entries,
)
from roomlake.vocabulary import FACILITY_COUNT_COLUMNS

CLEANED_COLUMNS = (
    "room_id",
    "floor",
    "area",
    "deposit",
    "rent",
    "maintenance_fee",
    "district",
    "latitude",
    "longitude",
    "registration_number",
    "agency_name",
    "agent_name",
    "subway_count",
    "store_count",
    "cafe_count",
    "market_count",
    "restaurant_count",
    "hospital_count",
)


def filter_with_district(listings: DataFrame) -> DataFrame:
    """Extract ``district`` from the address and drop listings without one."""
    with_district = evaluate_once(listings, district=extract_district("address"))
    return with_district.filter(F.col("district").isNotNull())


def cleaned_listings(merged: DataFrame) -> DataFrame:
    """Filter merged listings to Seoul's districts and select the dashboard columns."""
    return filter_with_district(merged).select(*CLEANED_COLUMNS)


def price_map_points(cleaned: DataFrame) -> DataFrame:
    """Return each listing's coordinates, deposit and monthly cost (rent plus maintenance fee)."""
    rent_fee = F.col("rent") + F.col("maintenance_fee").cast("double")
    return cleaned.select(
        "room_id",
        "district",
        "latitude",
        "longitude",
        "deposit",
        rent_fee.alias("rent_fee"),
    )


def count_with_all_facilities(cleaned: DataFrame) -> DataFrame:
    """Count listings per district that have every facility type nearby."""
    for column in FACILITY_COUNT_COLUMNS:
        cleaned = cleaned.filter(F.col(column) > 0)
    return cleaned.groupBy("district").agg(_property_count(F.count("*")))


def count_by_agency(cleaned: DataFrame) -> DataFrame:
    """Count listings per agency name; null names form their own group."""
    return cleaned.groupBy("agency_name").agg(_property_count(F.count("*")))


def count_by_floor(cleaned: DataFrame) -> DataFrame:
    """Count listings per floor, excluding those that only specify a floor band."""
    floor = F.col("floor")
    labels = cleaned.filter(~is_floor_band(floor)).select(
        floor_label(floor).alias("floor")
    )
    return labels.groupBy("floor").agg(_property_count(F.count("*")))


def count_by_certificate(cleaned: DataFrame, agents: DataFrame) -> DataFrame:
    """Count (listing, agent registry row) pairs by certificate status.

    The dashboard treats agents missing from the registry as certified;
    ``registry.with_certificate_status`` reports them separately.
    """
    uncertified_count = F.coalesce("uncertified_rows", F.lit(0))
    certified_count = F.coalesce("registry_rows", F.lit(1)) - uncertified_count
    counts_by_status = F.create_map(
        F.lit(CERTIFIED), certified_count, F.lit(UNCERTIFIED), uncertified_count
    )
    return (
        cleaned.groupBy(*AGENT_KEY)
        .agg(F.count("*").alias("listings"))
        .join(count_registry_entries(agents), list(AGENT_KEY), "left")
        .select(
            "listings", F.explode(counts_by_status).alias("certificate_status", "rows")
        )
        .filter("rows > 0")
        .groupBy("certificate_status")
        .agg(_property_count(F.sum(F.col("listings") * F.col("rows"))))
    )


def count_by_uncertified_agent(cleaned: DataFrame, agents: DataFrame) -> DataFrame:
    """Break down the uncertified count from ``count_by_certificate`` by agency and agent name."""
    uncertified_agents = count_registry_entries(agents).filter("uncertified_rows > 0")
    listing_counts = cleaned.groupBy("agency_name", *AGENT_KEY).agg(
        F.count("*").alias("listings")
    )
    return (
        lookup_join(listing_counts, uncertified_agents, AGENT_KEY, "inner")
        .groupBy("agency_name", "agent_name")
        .agg(_property_count(F.sum(F.col("listings") * F.col("uncertified_rows"))))
    )


def _property_count(count: Column) -> Column:
    return count.cast("int").alias("property_count")


# Builders for the six dashboard tables, keyed by published table name.
LISTING_TABLES = {
    "price_map_points": price_map_points,
    "all_facility_count_by_district": count_with_all_facilities,
    "listing_count_by_agency": count_by_agency,
    "listing_count_by_floor": count_by_floor,
}
AGENT_TABLES = {
    "listing_count_by_certificate": count_by_certificate,
    "uncertified_agent_listings": count_by_uncertified_agent,
}
