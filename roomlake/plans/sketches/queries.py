"""Approximate queries over all collected rows in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.listings.merge import union_adverts
from roomlake.plans.sketches import estimates
from roomlake.sources.inputs import read_input


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deposit and rent quantiles used to configure the search page's sliders."""
    archive = union_adverts(
        read_input(spark, data_dir, "a_listings"),
        read_input(spark, data_dir, "b_snapshots"),
    )
    return estimates.price_quantiles(archive)


def approx_heavy_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter agencies in platform B's snapshots."""
    return estimates.heavy_agencies(read_input(spark, data_dir, "b_snapshots"))
