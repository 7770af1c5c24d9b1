"""Validate stored listings against warehouse column lengths and downstream requirements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district
from roomlake.functions.geo import has_valid_coordinates
from roomlake.operators.joins import broadcast_if_small, lookup_join
from roomlake.operators.rows import evaluate_once

# The declared lengths of the warehouse's text columns, in UTF-8 bytes.
BYTE_LIMITS = {
    "title": 4095,
    "description": 4095,
    "address": 255,
    "property_link": 255,
    "image_link": 255,
    "room_id": 100,
    "registration_number": 100,
    "agency_name": 100,
    "agent_name": 100,
}
DEFAULT_BYTE_LIMIT = 50

RULES = (
    "too_long",
    "repeated_key",
    "bad_price",
    "bad_area",
    "bad_position",
    "no_district",
)


def find_invalid_rows(listings: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return rows that fail validation, listing every failed rule in ``broken_rules``."""
    duplicate_keys = (
        listings.groupBy(*key_columns)
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    excess_bytes = [
        F.octet_length(name) - BYTE_LIMITS.get(name, DEFAULT_BYTE_LIMIT)
        for name, data_type in listings.dtypes
        if data_type == "string"
    ]
    prices = [
        _fill_missing_with_sentinel(name)
        for name in ("deposit", "rent", "maintenance_fee")
    ]
    failure_conditions = {
        "too_long": F.greatest(*excess_bytes) > 0,
        "repeated_key": F.col("key_rows").isNotNull(),
        "bad_price": F.least(*prices) < 0,
        "bad_area": _fill_missing_with_sentinel("area") <= 0,
        "bad_position": ~has_valid_coordinates(),
        "no_district": extract_district("address").isNull(),
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(failure_conditions[rule], rule) for rule in RULES])
    )
    checked = evaluate_once(
        lookup_join(listings, broadcast_if_small(duplicate_keys), key_columns),
        broken_rules=failed_rules,
    )
    return checked.filter(F.size("broken_rules") > 0).drop("key_rows")


def count_failures_by_rule(invalid_rows: DataFrame) -> dict[str, int]:
    """Count failures per rule in the output of ``find_invalid_rows``."""
    counts = [
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in RULES
    ]
    return invalid_rows.agg(*counts).first().asDict()


def _fill_missing_with_sentinel(column_name: str) -> Column:
    """Cast a column to double, replacing null and NaN with -1."""
    return F.coalesce(
        F.nanvl(F.col(column_name).cast("double"), F.lit(-1.0)), F.lit(-1.0)
    )
