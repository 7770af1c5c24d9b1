"""Agency market share and price summaries by district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.operators.ranking import summarize
from roomlake.operators.rows import top_per_key, expand_for_subtotals
from roomlake.plans.agents.registry import has_registration_number
from roomlake.session import materialize


def agency_leaders(cleaned: DataFrame, leaders: int = 5) -> DataFrame:
    """Return each district's top agencies, their market shares and its Herfindahl index (HHI)."""
    listing_count = F.col("listing_count")
    agency_counts = materialize(
        cleaned.filter(has_registration_number())
        .groupBy("district", "registration_number")
        .agg(F.count("*").alias("listing_count"))
    )
    # Small enough to broadcast: one row for each of the 25 districts.
    district_stats = agency_counts.groupBy("district").agg(
        F.sum(listing_count).alias("listings"),
        (F.sum(F.pow(listing_count, 2)) / F.pow(F.sum(listing_count), 2)).alias(
            "concentration"
        ),
    )
    order_by = [listing_count.desc(), "registration_number"]
    return (
        top_per_key(agency_counts, ["district"], order_by, leaders, "agency_rank")
        .join(F.broadcast(district_stats), "district")
        .select(
            "district",
            "agency_rank",
            "registration_number",
            "listing_count",
            (listing_count / F.col("listings")).alias("share"),
            "concentration",
        )
    )


def rent_cube(rooms: DataFrame) -> DataFrame:
    """Build a cube of counts, median prices and rent per square metre by district and floor level."""
    dimensions = ["district", "floor_level"]
    has_rent_and_area = F.col("rent").isNotNull() & (F.col("area") > 0)
    # Pre-aggregate by price before the subtotal expansion quadruples the row count.
    prices = rooms.groupBy(*dimensions, "deposit", "rent").agg(
        F.count("*").alias("rooms"),
        F.sum(F.when(has_rent_and_area, F.col("rent").cast("double"))).alias(
            "rent_sum"
        ),
        F.sum(F.when(has_rent_and_area, F.col("area"))).alias("area_sum"),
    )
    summary = summarize(
        expand_for_subtotals(prices, dimensions),
        dimensions,
        [
            F.sum("rooms").alias("listing_count"),
            (F.sum("rent_sum") / F.sum("area_sum")).alias("rent_per_m2"),
        ],
        {"median_deposit": F.col("deposit"), "median_rent": F.col("rent")},
        weight="rooms",
    )
    return summary.select(
        *dimensions, "listing_count", "median_deposit", "median_rent", "rent_per_m2"
    )
