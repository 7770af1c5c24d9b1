"""Reconcile platform A's stored table with a daily feed.

Each sync has three inputs, all with one row per room: ``stored_rooms``, ``listed_ids``, and
``incoming_rooms`` (the details of listed rooms that are open and of an allowed type).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.operators.rows import first_per_key, leading_columns, ascending_nulls_last
from roomlake.schemas import LISTING_A_SCHEMA
from roomlake.session import materialize
from roomlake.vocabulary import CLOSED, FACILITY_COLUMNS, UNCLOSED

# The layouts that the service shows: studio (standard, divided, open-plan), two-room, and duplex.
ALLOWED_ROOM_TYPES = ("원룸", "분리형원룸", "오픈형원룸", "투룸", "복층형원룸")

OUTCOMES = ("gone", "refreshed", "dropped", "kept", "added", "skipped")


def get_latest_stored_rooms(
    listings: DataFrame, required_columns: Sequence[str] = tuple(LISTING_A_SCHEMA.names)
) -> DataFrame:
    """Return the most recently updated row per stored room, with at least ``required_columns``."""
    tiebreak_columns = [
        name
        for name in leading_columns(LISTING_A_SCHEMA, required_columns)
        if name != "update_at"
    ]
    sort_order = [
        F.desc_nulls_last("update_at"),
        *ascending_nulls_last(tiebreak_columns),
    ]
    return first_per_key(
        listings.select(*tiebreak_columns, "update_at"), ["room_id"], sort_order
    )


def filter_listed_details(details: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Filter one day's details to the rooms listed that day."""
    return details.drop("ds").join(listed_ids, "room_id", "left_semi")


def select_rooms_to_sync(details: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return the details of listed rooms with an allowed room type."""
    return filter_listed_details(
        details.filter(F.col("room_type").isin(*ALLOWED_ROOM_TYPES)), listed_ids
    )


def with_stored_facilities(
    incoming_rooms: DataFrame, stored_rooms: DataFrame
) -> DataFrame:
    """Add ``is_new`` and, for existing rooms, the facility columns computed at first ingestion."""
    stored_facilities = stored_rooms.select(
        "room_id", *FACILITY_COLUMNS, F.lit(False).alias("is_new")
    )
    return incoming_rooms.join(stored_facilities, "room_id", "left").fillna(
        True, ["is_new"]
    )


def get_retained_rooms(
    listings: DataFrame, listed_ids: DataFrame, refreshed_rooms: DataFrame
) -> DataFrame:
    """Return the stored rooms that remain in the table.

    These are normally the refreshed rooms. If there are none, the whole details feed probably
    failed, so the rooms that are still listed are kept unchanged to avoid emptying the table.
    """
    if refreshed_rooms.isEmpty():
        return get_latest_stored_rooms(listings).join(
            listed_ids, "room_id", "left_semi"
        )
    return refreshed_rooms


def reconcile_rooms(
    listings: DataFrame, listed_ids: DataFrame, incoming_rooms: DataFrame
) -> DataFrame:
    """Classify each stored or listed room by its sync outcome, one of ``OUTCOMES``."""

    def tag_with_role(df: DataFrame, role: str) -> DataFrame:
        return df.select("room_id", F.lit(role).alias("role"))

    def count_role(role: str) -> Column:
        return F.count_if(F.col("role") == role)

    is_stored, is_listed, is_incoming = (
        count_role(role) > 0 for role in ("stored", "listed", "fresh")
    )
    outcome = (
        F.when(~is_listed, "gone")
        .when(is_stored & is_incoming, "refreshed")
        .when(is_stored, "dropped")
        .when(is_incoming, "added")
        .otherwise("skipped")
    )
    tagged_df = (
        tag_with_role(listings, "stored")
        .union(tag_with_role(listed_ids, "listed"))
        .union(tag_with_role(incoming_rooms, "fresh"))
    )
    outcomes_df = materialize(
        tagged_df.groupBy("room_id").agg(
            outcome.alias("outcome"), count_role("stored").alias("stored_rows")
        )
    )
    if outcomes_df.filter(F.col("outcome") == "refreshed").isEmpty():
        return outcomes_df.replace("dropped", "kept", ["outcome"])
    return outcomes_df


def count_outcomes(outcomes_df: DataFrame) -> dict[str, int]:
    """Count stored IDs, listed IDs and rooms per outcome in the output of ``reconcile_rooms``."""
    outcome = F.col("outcome")
    totals = outcomes_df.agg(
        F.count_if(F.col("stored_rows") > 0).alias("stored_ids"),
        F.count_if(outcome != "gone").alias("listed_ids"),
        *[F.count_if(outcome == name).alias(name) for name in OUTCOMES],
    )
    return totals.first().asDict()


def summarize_sync_outcomes(
    start: DataFrame, added: DataFrame, labels: DataFrame, end: DataFrame
) -> DataFrame:
    """Summarize a series of syncs for each room that was in the table at any point.

    ``added`` and ``labels`` hold the rooms and labels those syncs wrote, each row with its ``ds``.
    """
    status = F.col("status")
    events = (
        start.select("room_id")
        .union(end.select("room_id"))
        .unionByName(
            added.selectExpr("room_id", "ds AS added_on"), allowMissingColumns=True
        )
        .unionByName(labels.select("room_id", "status", "ds"), allowMissingColumns=True)
    )
    room_histories = events.groupBy("room_id").agg(
        F.max("added_on").alias("added_on"),
        F.count_if(status == CLOSED).alias("closed_labels"),
        F.max(F.when(status == UNCLOSED, F.col("ds"))).alias("stale_on"),
    )
    final_state = get_latest_stored_rooms(end, ["rent", "cafe_count"]).withColumn(
        "in_table", F.lit(True)
    )
    return (
        room_histories.join(final_state, "room_id", "left")
        .fillna(False, ["in_table"])
        .select(
            "room_id",
            "in_table",
            "rent",
            "update_at",
            "cafe_count",
            *room_histories.columns[1:],
        )
    )
