"""Parse raw floor values: '3', '3층', '반지층', '옥탑방', a band such as '고', or malformed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomlake.functions.values import regexp_extract_or_null
from roomlake.vocabulary import BASEMENT, HIGH, LOW, MIDDLE, ROOFTOP

FIRST_MIDDLE_STOREY = 3
FIRST_HIGH_STOREY = 15


def is_rooftop(floor: Column) -> Column:
    return floor.contains("옥탑")


def is_basement(floor: Column) -> Column:
    return floor.contains("반지")


def is_floor_band(floor: Column) -> Column:
    """Check whether the floor is given as low, middle or high, relative to the building."""
    return floor.contains(LOW) | floor.contains(MIDDLE) | floor.contains(HIGH)


def floor_label(floor: Column) -> Column:
    """Normalize floor labels across both platforms, leaving unrecognized values unchanged."""
    return (
        F.when(floor.contains("반지층"), BASEMENT)
        .when(floor.rlike(r"\A[0-9]+\z"), F.concat(floor, F.lit("층")))
        .when(floor == ROOFTOP, "옥탑방")
        .otherwise(floor)
    )


def floor_level(floor: Column, *, strict: bool) -> Column:
    """Return the models' floor category, or null for bands, storeys below 1 and unparseable text.

    Strict mode requires the storey to be just a number. Lenient mode uses the leading number, so
    '3/15' is parsed as the third storey.
    """
    storey = _parse_storey_strict(floor) if strict else _parse_leading_storey(floor)
    return (
        F.when(is_rooftop(floor), ROOFTOP)
        .when(is_basement(floor), BASEMENT)
        .when(is_floor_band(floor), None)
        .when(storey >= FIRST_HIGH_STOREY, HIGH)
        .when(storey >= FIRST_MIDDLE_STOREY, MIDDLE)
        .when(storey >= 1, LOW)
    )


def is_unreadable_floor(floor: Column) -> Column:
    """Check whether a non-null floor value has no known keyword and fails strict parsing."""
    has_keyword = is_rooftop(floor) | is_basement(floor) | is_floor_band(floor)
    return floor.isNotNull() & ~has_keyword & _parse_storey_strict(floor).isNull()


def _strip_floor_suffix(floor: Column) -> Column:
    return F.when(floor.endswith("층"), F.replace(floor, F.lit("층"))).otherwise(floor)


def _parse_storey_strict(floor: Column) -> Column:
    return regexp_extract_or_null(
        _strip_floor_suffix(floor), r"\A *([+-]?[0-9]{1,9}) *\z"
    ).cast("int")


def _parse_leading_storey(floor: Column) -> Column:
    # A double accepts any number of digits and is precise enough to determine the floor category.
    return regexp_extract_or_null(
        _strip_floor_suffix(floor), r"\A *([+-]?[0-9]+)"
    ).cast("double")
