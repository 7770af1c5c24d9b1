"""Queries that replay a data directory's tables through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.session import new_scratch_dir
from roomlake.sources.inputs import read_input
from roomlake.streaming.job import StreamJob
from roomlake.streaming.replay import replay
from roomlake.streaming.responses import CrawlHealth, CurrentDetails, DetailDelays
from roomlake.streaming.search_alerts import SearchAlerts
from roomlake.streaming.snapshots import ClosedRooms, PriceDrops


def stream_current_details_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and price for each platform A room."""
    return _run_replay(CurrentDetails, spark, data_dir)


def stream_detail_delays_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether details arrived in time for the sync, per day and listed platform A room."""
    return _run_replay(DetailDelays, spark, data_dir)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed and throttled room detail calls per platform and ten-minute window."""
    return _run_replay(CrawlHealth, spark, data_dir)


def stream_closed_rooms_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closure events for platform B rooms missing from two consecutive snapshots."""
    return _run_replay(ClosedRooms, spark, data_dir)


def stream_price_drops_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for platform B rooms whose monthly cost reached a new low."""
    return _run_replay(PriceDrops, spark, data_dir)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor alerts for new platform B rooms that match a recent search."""
    return _run_replay(SearchAlerts, spark, data_dir)


def _run_replay(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_dir(spark)
    tables = {name: read_input(spark, data_dir, name) for name in job_class.sources}
    return replay(
        job_class(spark, f"{scratch_dir}/job"), tables, f"{scratch_dir}/landing"
    )
