"""Queries over the landed API responses in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.feeds import map_service, platform_a, platform_b, quarantine
from roomlake.sources.inputs import FIRST_LANDED_DAY, filter_by_day, read_input


def feed_room_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rooms listed on platform A each day."""
    return platform_a.parse_listed_rooms(
        read_input(spark, data_dir, "a_cell_responses")
    )


def fetch_batches(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_LANDED_DAY
) -> DataFrame:
    """Assign each listed room a fetch date so that the initial load stays within the daily quota."""
    cell_responses = filter_by_day(
        read_input(spark, data_dir, "a_cell_responses"), run_date
    )
    return platform_a.build_fetch_plan(cell_responses, run_date)


def agent_directory_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform A's agent profiles by day."""
    return platform_a.build_agent_directory(
        read_input(spark, data_dir, "a_agent_responses")
    )


def parse_facility_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse map service responses into the twelve facility columns for each room."""
    return map_service.parse_facilities(read_input(spark, data_dir, "place_responses"))


def crawl_completeness_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each platform B crawl ended; rooms listed after a failed page would appear closed."""
    return platform_b.crawl_completeness(
        read_input(spark, data_dir, "b_page_responses")
    )


def calls_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collectors' retry list: unrecovered calls with their request parameters."""
    sources = {
        name: read_input(spark, data_dir, name) for name in quarantine.REQUIRED_FIELDS
    }
    return quarantine.get_unrecovered_calls(quarantine.failed_responses(sources))
