"""Agent registry parsing and certificate status lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.values import whole_number
from roomlake.operators.joins import lookup_join
from roomlake.schemas import AGENT_SCHEMA

AGENT_KEY = ("registration_number", "agent_name")

# Agent types permitted to act as brokers: licensed agent and corporation.
LICENSED_CODES = (2, 3)

# Certificate statuses: certified, not certified, and not found in the registry.
CERTIFIED = "인증"
UNCERTIFIED = "미인증"
UNREGISTERED = "미확인"


def typed_agents(raw_registry: DataFrame) -> DataFrame:
    """Parse raw registry rows, converting codes to integers or null and null strings to ''."""
    codes = {
        name: whole_number(F.col(name)) for name in ("agent_code", "position_code")
    }
    return raw_registry.withColumns(codes).select(AGENT_SCHEMA.names).fillna("")


def count_registry_entries(agents: DataFrame) -> DataFrame:
    """Count ``registry_rows`` and ``uncertified_rows`` per registration number and name.

    The registry contains duplicate agents. Joining these counts gives the same information as
    joining its rows, without fanning out the listings of a large agency.
    """
    is_uncertified = (F.col("certificate_number") == "") | ~F.col("agent_code").isin(
        *LICENSED_CODES
    )
    return agents.groupBy(*AGENT_KEY).agg(
        F.count("*").alias("registry_rows"),
        F.count_if(is_uncertified).alias("uncertified_rows"),
    )


def with_certificate_status(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``registry_rows`` and ``certificate_status``, which is certified if any matching row is."""
    valid_agents = agents.filter(
        has_registration_number() & (F.col("agent_name") != "")
    )
    entry_count = F.col("registry_rows")
    status = (
        F.when(entry_count.isNull(), UNREGISTERED)
        .when(F.col("uncertified_rows") == entry_count, UNCERTIFIED)
        .otherwise(CERTIFIED)
    )
    return (
        lookup_join(listings, count_registry_entries(valid_agents), AGENT_KEY)
        .withColumns(
            {
                "registry_rows": F.coalesce(entry_count, F.lit(0)),
                "certificate_status": status,
            }
        )
        .drop("uncertified_rows")
    )


def verdicts(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each listing's ID with its agent's registry row count and certificate status."""
    return with_certificate_status(listings, agents).select(
        "room_id", "registry_rows", "certificate_status"
    )


def has_registration_number() -> Column:
    """Return a predicate matching rows whose registration number is neither null nor empty."""
    return F.col("registration_number") != ""
