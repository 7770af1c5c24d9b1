"""Coordinates, great-circle distances and geohashes.

Functions without a coordinate argument read the ``latitude`` and ``longitude`` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000

# Bounding box for South Korea. Coordinates outside it are treated as invalid.
LATITUDE_RANGE = (33, 39)
LONGITUDE_RANGE = (124, 132)

# Lower bounds on metres per degree, and an upper bound on distance, within the bounding box.
_MIN_METRES_PER_LATITUDE_DEGREE = 111_000
_MIN_METRES_PER_LONGITUDE_DEGREE = 86_000
MAX_DISTANCE_METRES = 1_000_000

COORDINATE_COLUMNS = ("latitude", "longitude")

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def has_valid_coordinates() -> Column:
    """Check coordinates against the bounding box; null, NaN, zero and swapped values fail."""
    latitude, longitude = _coordinates_as_double()
    in_bounds = latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)
    return latitude.isNotNull() & longitude.isNotNull() & in_bounds


def project_to_metres() -> tuple[Column, Column]:
    """Project to northing and easting, never overestimating distances between valid coordinates."""
    latitude, longitude = _coordinates_as_double()
    return (
        latitude * _MIN_METRES_PER_LATITUDE_DEGREE,
        longitude * _MIN_METRES_PER_LONGITUDE_DEGREE,
    )


def unit_vector(prefix: str = "") -> dict[str, Column]:
    """Convert the coordinates to ``x``, ``y`` and ``z`` columns on the unit sphere.

    Computing these once per row avoids trigonometry in pairwise comparisons.
    """
    latitude, longitude = (F.radians(degrees) for degrees in _coordinates_as_double())
    return {
        f"{prefix}x": F.cos(latitude) * F.cos(longitude),
        f"{prefix}y": F.cos(latitude) * F.sin(longitude),
        f"{prefix}z": F.sin(latitude),
    }


def squared_chord(other_prefix: str) -> Column:
    """Return the squared Euclidean distance between the row's unit vector and a prefixed one."""
    dx, dy, dz = (F.col(axis) - F.col(other_prefix + axis) for axis in "xyz")
    return dx * dx + dy * dy + dz * dz


def chord_to_metres(chord_squared: Column) -> Column:
    """Convert a ``squared_chord`` to a great-circle distance in metres, rounded down."""
    return F.floor(2 * EARTH_RADIUS * F.asin(F.sqrt(chord_squared) / 2))


def chord_limit(radius: Column) -> Column:
    """Return the ``squared_chord`` below which ``chord_to_metres`` is at most ``radius``."""
    return F.pow(2 * F.sin((radius + 1) / (2 * EARTH_RADIUS)), 2)


def z_order(high: Column, low: Column) -> Column:
    """Interleave the bits of two non-negative integers, taking the lowest bit from ``low``."""

    def spread_bits(number: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit before each digit.
        return F.conv(F.bin(number), 4, 10).cast("bigint")

    return spread_bits(high) * 2 + spread_bits(low)


def geohash(precision: int) -> Column:
    """Return the standard geohash, or null if out of range. Boundary points map north and east."""
    latitude, longitude = _coordinates_as_double()
    latitude_bits = 5 * precision // 2
    longitude_bits = 5 * precision - latitude_bits

    def quantize(degrees: Column, span: int, bits: int) -> Column:
        signed_index = F.floor(degrees * 2**bits / span)
        return F.least(signed_index + 2 ** (bits - 1), F.lit(2**bits - 1))

    row = quantize(latitude, 180, latitude_bits)
    column = quantize(longitude, 360, longitude_bits)
    morton_code = (
        z_order(column, row)
        if latitude_bits == longitude_bits
        else z_order(row, column)
    )
    digits = F.lpad(F.conv(morton_code.cast("string"), 10, 32), precision, "0")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(in_range, F.translate(digits, _BASE32_DIGITS, _GEOHASH_DIGITS))


def _coordinates_as_double() -> tuple[Column, Column]:
    return F.col("latitude").cast("double"), F.col("longitude").cast("double")
