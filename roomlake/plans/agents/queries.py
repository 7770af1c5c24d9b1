"""Queries that validate the served listings in a data directory against its agent registry."""

from pyspark.sql import DataFrame, SparkSession

from roomlake.plans.agents import bait, registry
from roomlake.plans.agents.near_matches import near_matches
from roomlake.plans.agents.registry import AGENT_KEY
from roomlake.plans.listings.current import served_listings
from roomlake.plans.listings.merge import union_adverts
from roomlake.sources.inputs import read_input


def agent_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's agent as certified, uncertified or unregistered."""
    agents = registry.typed_agents(read_input(spark, data_dir, "agent_registry"))
    return registry.verdicts(served_listings(spark, data_dir, *AGENT_KEY), agents)


def registry_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy registry match for each agent without an exact match."""
    raw_registry = read_input(spark, data_dir, "agent_registry")
    return near_matches(served_listings(spark, data_dir, *AGENT_KEY), raw_registry)


def detect_bait_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each served listing's bait signals and flag those that reach the threshold."""
    archive = union_adverts(
        read_input(spark, data_dir, "a_listings"),
        read_input(spark, data_dir, "b_snapshots"),
    )
    agents = registry.typed_agents(read_input(spark, data_dir, "agent_registry"))
    return bait.bait_signs(
        served_listings(spark, data_dir, *AGENT_KEY), archive, agents
    )
