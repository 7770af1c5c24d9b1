"""Merge lineage, platform overlap and agency networks, derived from adverts sharing an offer key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district_or_other
from roomlake.functions.values import sha256_fingerprint
from roomlake.operators.graph import count_distinct_neighbours, with_component
from roomlake.operators.joins import lookup_join
from roomlake.plans.agents.registry import has_registration_number
from roomlake.plans.listings.merge import OFFER_KEY
from roomlake.session import materialize


def lineage(adverts: DataFrame) -> DataFrame:
    """Map each duplicate advert removed by the merge to the surviving room id."""
    rooms = materialize(adverts.groupBy(*OFFER_KEY, "source", "room_id").count())
    surviving_rooms = (
        rooms.groupBy(*OFFER_KEY)
        .agg(F.min("room_id").alias("kept_room_id"), F.count("*").alias("adverts"))
        .filter("adverts > 1")
    )
    return (
        lookup_join(rooms, surviving_rooms, OFFER_KEY, "inner")
        .filter(F.col("room_id") != F.col("kept_room_id"))
        .groupBy("source", "room_id", "kept_room_id")
        .agg(F.sum("count").alias("removed_rows"))
    )


def overlap(adverts: DataFrame) -> DataFrame:
    """Count offers per district listed only on platform A, only on platform B, and on both."""
    on_a, on_b = F.col("on_a"), F.col("on_b")
    return (
        adverts.groupBy(*OFFER_KEY)
        .agg(
            F.bool_or(F.col("source") == "A").alias("on_a"),
            F.bool_or(F.col("source") == "B").alias("on_b"),
            F.count("*").alias("rows"),
        )
        .groupBy(extract_district_or_other("address").alias("district"))
        .agg(
            F.count_if(~on_b).alias("only_a"),
            F.count_if(~on_a).alias("only_b"),
            F.count_if(on_a & on_b).alias("on_both"),
            F.sum("rows").alias("input_rows"),
        )
    )


def agency_networks(adverts: DataFrame) -> DataFrame:
    """Return each agency's partner count (agencies sharing an offer) and connected component."""
    adverts = adverts.filter(has_registration_number()).withColumnRenamed(
        "registration_number", "member"
    )
    memberships = materialize(
        adverts.filter(F.col("address") != "")
        .select(*OFFER_KEY, "member")
        .distinct()
        .select(sha256_fingerprint(*OFFER_KEY).alias("group"), "member")
    )
    shared_offers = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("group_size"), F.min("member").alias("first_member"))
        .filter("group_size > 1")
    )
    shared_memberships = materialize(
        lookup_join(memberships, shared_offers, ["group"], "inner")
    )

    # Linking each member to its offer's first member gives the same components as all pairwise edges.
    edges = shared_memberships.select("member", "first_member")
    agencies = materialize(
        with_component(
            adverts.select("member").distinct(), "member", edges, "network_id"
        )
    )
    network_sizes = agencies.groupBy("network_id").agg(
        F.count("*").alias("network_size")
    )
    return (
        lookup_join(agencies, network_sizes, ["network_id"])
        .join(count_distinct_neighbours(shared_memberships), "member", "left")
        .select(
            F.col("member").alias("registration_number"),
            F.coalesce("partner_count", F.lit(0)).alias("partner_count"),
            "network_id",
            "network_size",
        )
    )
