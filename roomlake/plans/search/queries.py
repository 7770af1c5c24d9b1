"""Scoring and search queries over the served listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.feeds import platform_a, platform_b
from roomlake.plans.listings.current import served_listings
from roomlake.plans.search import matching, outcomes, scores, sessions
from roomlake.sources.inputs import read_input
from roomlake.vocabulary import FACILITY_COUNT_COLUMNS


def facility_direction_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's points for nearby facilities and orientation."""
    rooms = scores.with_points(served_listings(spark, data_dir))
    return rooms.select("room_id", *scores.POINT_COLUMNS, "total_points")


def recommendation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing's price rank, facility rank and combined score."""
    return scores.scored_rooms(served_listings(spark, data_dir))


def district_top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 listings by score, per district and overall."""
    return scores.top_listings(served_listings(spark, data_dir))


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that match each search request."""
    listings = served_listings(spark, data_dir, *FACILITY_COUNT_COLUMNS)
    return matching.match_counts(
        read_input(spark, data_dir, "search_requests"), listings
    )


def search_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching listings by score for each search request."""
    listings = served_listings(spark, data_dir)
    return matching.recommendations(
        read_input(spark, data_dir, "search_requests"), listings
    )


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-result searches per neighbourhood by cause: supply, budget or other criteria."""
    listings = served_listings(spark, data_dir, *FACILITY_COUNT_COLUMNS)
    return matching.unmet_demand(
        read_input(spark, data_dir, "search_requests"), listings
    )


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search session with its outcome and whether the visitor raised their budget."""
    listings = served_listings(spark, data_dir, *FACILITY_COUNT_COLUMNS)
    return sessions.sessionize(read_input(spark, data_dir, "search_requests"), listings)


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well score, price rank and facility rank predict delisting."""
    cell_responses = read_input(spark, data_dir, "a_cell_responses")
    page_responses = read_input(spark, data_dir, "b_page_responses")
    active_ids = {
        platform_a.PLATFORM: outcomes.get_latest_listed_ids(
            cell_responses, platform_a.list_entries
        ),
        platform_b.PLATFORM: outcomes.get_latest_listed_ids(
            page_responses,
            lambda df: platform_b.get_valid_rooms(platform_b.parse_page_entries(df)),
        ),
    }
    return outcomes.departures_by_decile(served_listings(spark, data_dir), active_ids)
