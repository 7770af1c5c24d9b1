"""Fuzzy matching of agent names and registration numbers against the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.values import sha256_fingerprint
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.operators.rows import repartition_for_compute
from roomlake.plans.agents.registry import AGENT_KEY
from roomlake.session import materialize


def near_matches(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the closest registry entry for each listing agent without an exact match.

    Registration numbers must have the same digits, and names must be within edit distance 1,
    ignoring spaces. To avoid pairwise comparison, both sides are joined on wildcard patterns and
    the registry is reduced to its best entry per pattern, so cost is linear in agency size.
    """
    entries = registry.select(*AGENT_KEY).distinct()
    unmatched = (
        listings.dropna(subset=list(AGENT_KEY))
        .groupBy(*AGENT_KEY)
        .agg(F.count("*").alias("listing_count"))
        .join(entries, list(AGENT_KEY), "left_anti")
    )
    entries = _normalize_agents(entries.filter(F.col("agent_name") != ""))
    unmatched = materialize(
        _filter_match_candidates(_normalize_agents(unmatched), entries)
    )
    entry = F.struct(
        F.col("registration_number").alias("registry_number"),
        F.col("agent_name").alias("registry_name"),
    )
    best_per_pattern = (
        _explode_name_patterns(_filter_match_candidates(entries, unmatched))
        .groupBy("pattern")
        .agg(F.min(entry).alias("entry"))
    )
    return (
        lookup_join(
            _explode_name_patterns(unmatched),
            never_broadcast(best_per_pattern),
            ["pattern"],
            "inner",
        )
        .groupBy(*AGENT_KEY, "listing_count")
        .agg(F.min(F.struct("name_edits", "entry")).alias("best"))
        .select(*AGENT_KEY, "best.entry.*", "best.name_edits", "listing_count")
    )


def _normalize_agents(agents: DataFrame) -> DataFrame:
    digits = F.regexp_replace("registration_number", "[^0-9]", "")
    name = F.replace("agent_name", F.lit(" "))
    columns = {"digits": digits, "name": name, "length": F.length(name)}
    return agents.withColumns(columns).filter(F.col("digits") != "")


def _filter_match_candidates(agents: DataFrame, other_agents: DataFrame) -> DataFrame:
    """Keep agents that match ``other_agents`` on digits, with a name length differing by at most 1.

    Pattern generation is quadratic in name length, so this filters out long outliers beforehand.
    """
    lengths = F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias(
        "length"
    )
    blocking_keys = never_broadcast(other_agents.select("digits", lengths).distinct())
    return lookup_join(agents, blocking_keys, ["digits", "length"], "left_semi")


def _explode_name_patterns(agents: DataFrame) -> DataFrame:
    """Emit one row per ``pattern``: the exact name and each wildcard insertion or substitution.

    Equal names share the exact pattern, and names within edit distance 1 share a wildcard pattern.
    """
    name, position = F.col("name"), F.col("place")

    def build_wildcard_spans(width: int) -> Column:
        positions = F.sequence(F.lit(0), "length")
        valid_positions = F.filter(
            positions, lambda start: start + width <= F.col("length")
        )
        return F.transform(valid_positions, lambda start: build_span(start, width))

    def build_span(start: Column, width: int) -> Column:
        return F.struct(start.alias("place"), F.lit(width).alias("width"))

    spans = F.concat(
        F.array(build_span(F.lit(None).cast("int"), 0)),
        build_wildcard_spans(0),
        build_wildcard_spans(1),
    )
    remaining_chars = F.coalesce(
        F.overlay(name, F.lit(""), position + 1, F.col("width")), name
    )
    return (
        repartition_for_compute(agents, F.xxhash64(*AGENT_KEY))
        .select("*", F.inline(spans))
        .select(
            *agents.columns,
            sha256_fingerprint("digits", "place", remaining_chars.alias("rest")).alias(
                "pattern"
            ),
            position.isNotNull().cast("int").alias("name_edits"),
        )
    )
