"""Numeric parsing and small lookup tables. Unparseable text returns null instead of raising."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of ``pattern``, or null if it is empty or unmatched."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def whole_number(text: Column) -> Column:
    """Parse one to nine digits as an int, accepting spreadsheet formats: ' 2', '02' or '2.0'."""
    return regexp_extract_or_null(text, r"\A *([0-9]{1,9})(?:\.0)? *\z").cast("int")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint."""
    return regexp_extract_or_null(text, r"\A *([+-]?[0-9]+) *\z").try_cast("bigint")


def decimal_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a float; literals such as 'NaN' return null."""
    pattern = r"\A *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"
    return regexp_extract_or_null(text, pattern).cast("double").cast("float")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def map_value(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key) if entries else F.lit(None)


def sha256_fingerprint(*columns: Column | str) -> Column:
    """Compute a null-safe SHA-256 digest of the given columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
