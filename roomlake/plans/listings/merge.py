"""Merge both platforms' adverts into one table and prepare it for the web service.

Ties are broken by comparing values in platform B's column order, so results do not depend on
input order. Every function also works on a prefix of those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import replace_commas
from roomlake.functions.values import map_value
from roomlake.operators.rows import (
    first_per_key,
    leading_columns,
    nan_to_null,
    ascending_nulls_last,
)
from roomlake.schemas import LISTING_B_SCHEMA, MERGED_LISTING_SCHEMA
from roomlake.vocabulary import DIRECTION_WORDS

# Deduplication key: adverts that match on these columns are the same offer.
OFFER_KEY = ("address", "floor", "deposit", "rent", "maintenance_fee")


def union_adverts(
    listings_a: DataFrame, snapshot_b: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Union both platforms under one schema, adding ``source`` and decoding direction codes.

    Pass ``required_columns`` to prune columns that cannot affect them from scans and shuffles.
    """
    columns = (
        leading_columns(LISTING_B_SCHEMA, [*OFFER_KEY, *required_columns])
        if required_columns
        else LISTING_B_SCHEMA.names
    )
    decoded_a = listings_a.withColumn(
        "direction", map_value(F.col("direction"), DIRECTION_WORDS)
    )
    adverts_a = decoded_a.select(F.lit("A").alias("source"), *columns)
    adverts_b = snapshot_b.select(F.lit("B").alias("source"), *columns)
    return nan_to_null(adverts_a.unionByName(adverts_b))


def merge_adverts(adverts: DataFrame) -> DataFrame:
    """Deduplicate adverts by offer, keeping the smallest ID, and only then clean the text columns."""
    title = F.replace(F.translate("title", ",", "."), F.lit("\n"), F.lit(". "))
    direction = F.col("direction")
    cleaned_columns = {
        "title": title,
        "address": replace_commas(F.col("address")),
        "direction": F.when(~direction.isin(*DIRECTION_WORDS.values()), "").otherwise(
            direction
        ),
    }
    available_columns = set(adverts.columns)
    return first_per_key(adverts, OFFER_KEY, _tiebreak_order(adverts)).select(
        [
            cleaned_columns[c].alias(c) if c in cleaned_columns else c
            for c in MERGED_LISTING_SCHEMA.names
            if c in available_columns
        ]
    )


def deduplicate_rooms(merged_listings: DataFrame) -> DataFrame:
    """Deduplicate merged listings by ``room_id``, keeping one offer for rooms that have several."""
    return first_per_key(merged_listings, ["room_id"], _tiebreak_order(merged_listings))


def with_null_status(listings: DataFrame) -> DataFrame:
    """Add a null ``status`` column for the model to populate later."""
    return listings.withColumn("status", F.lit(None).cast("smallint"))


def _tiebreak_order(df: DataFrame) -> list[Column]:
    available_columns = set(df.columns)
    return ascending_nulls_last(
        name for name in LISTING_B_SCHEMA.names if name in available_columns
    )
