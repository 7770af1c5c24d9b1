"""Encode search criteria and room traits for matching.

A search specifies an address word, two price limits and a set of ``needs``. A room has a set of
``traits``. Both sets are bitmasks: one bit per facility, one for non-rooftop rooms and one for
non-basement rooms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import tokenize_address
from roomlake.functions.floors import is_basement, is_rooftop
from roomlake.vocabulary import FACILITIES

# The maximum values of the search page's sliders, used when a visitor sets no limit.
DEFAULT_MAX_DEPOSIT = 30_000
DEFAULT_MAX_RENT = 200

CRITERIA_COLUMNS = ("word", "max_deposit", "max_rent", "needs")


def extract_search_criteria(requests: DataFrame, *keep: str) -> DataFrame:
    """Return ``request_id``, the ``CRITERIA_COLUMNS`` and the ``keep`` columns for each request."""
    requested_facilities = F.col("facilities")
    facility_names = [facility.name for facility in FACILITIES]
    has_unknown_facility = (
        F.size(F.array_except(requested_facilities, F.lit([*facility_names, None]))) > 0
    )
    required_traits = _bitmask(
        [
            *[F.array_contains(requested_facilities, name) for name in facility_names],
            F.col("exclude_rooftop"),
            F.col("exclude_basement"),
            # No room sets this bit, so a request for an unknown facility matches nothing.
            has_unknown_facility,
        ]
    )
    return requests.select(
        "request_id",
        F.trim("neighbourhood").alias("word"),
        F.coalesce("max_deposit", F.lit(DEFAULT_MAX_DEPOSIT)).alias("max_deposit"),
        F.coalesce("max_rent", F.lit(DEFAULT_MAX_RENT)).alias("max_rent"),
        required_traits.alias("needs"),
        *keep,
    )


def with_traits(listings: DataFrame) -> DataFrame:
    floor = F.coalesce("floor", F.lit(""))
    facility_flags = [F.col(facility.count_column) >= 1 for facility in FACILITIES]
    return listings.withColumn(
        "traits", _bitmask([*facility_flags, ~is_rooftop(floor), ~is_basement(floor)])
    )


def explode_address_words(rooms: DataFrame) -> DataFrame:
    """Explode each room into one row per distinct ``word`` in its address."""
    return rooms.withColumn("word", F.explode(tokenize_address(F.col("address"))))


def has_required_traits() -> Column:
    return F.col("traits").bitwiseAND(F.col("needs")) == F.col("needs")


def _bitmask(conditions: list[Column]) -> Column:
    return sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
