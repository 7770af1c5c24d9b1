"""Queries over the listings and labels stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.listings import labels
from roomlake.plans.listings.current import current_adverts
from roomlake.sources.inputs import read_input


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's latest label and whether its history has conflicting statuses."""
    return labels.last_labels(read_input(spark, data_dir, "closed_status"))


def contradicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms that are labelled closed for training but have been relisted."""
    stored_labels = read_input(spark, data_dir, "closed_status")
    return labels.contradicted_labels(stored_labels, current_adverts(spark, data_dir))
