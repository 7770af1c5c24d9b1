"""Strict parsing of JSON bodies.

``from_json`` returns partial results for malformed documents and ignores trailing text. Parsing
through the variant type rejects the whole body on a syntax error, while a type mismatch only
nulls the affected field. Duplicate keys require ``session.JOB_SETTINGS``.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

# Spark's parser rejects the whole body if any string exceeds this length.
PARSER_STRING_LIMIT = 20_000_000

# Matches each JSON string and captures a prefix that is guaranteed to fit within the limit.
_JSON_STRING_PATTERN = rf'("(?:[^"\\]|\\u.{{4}}|\\.){{0,{PARSER_STRING_LIMIT // 2}}}+)(?:[^"\\]++|\\.)*+("?)'

_SENTINEL_FIELD = f"end_{uuid.uuid4().hex}"


def parse_json_values(body: Column, schema: StructType) -> Column:
    """Parse the top-level values of ``body`` using ``schema``; return null on a syntax error.

    The body is wrapped in an object with a trailing sentinel field to verify it was fully parsed.
    In bodies over the parser's limit, long strings are truncated so the other fields still parse.
    """
    truncated = F.when(
        _exceeds_string_limit(body),
        F.regexp_replace(body, _JSON_STRING_PATTERN, "$1$2"),
    ).otherwise(body)
    wrapped = F.concat(
        F.lit('{"values":['), truncated, F.lit(f'],"{_SENTINEL_FIELD}":true}}')
    )
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add(_SENTINEL_FIELD, BooleanType())
    )
    return F.try_parse_json(wrapped).try_cast(wrapper_schema)


def extract_single_object(parsed: Column) -> Column:
    """Unwrap a ``parse_json_values`` result; return null unless the body is exactly one object."""
    return F.when(
        parsed[_SENTINEL_FIELD] & (F.size(parsed["values"]) == 1),
        F.get(parsed["values"], 0),
    )


def exceeds_parser_limit(body: Column, parsed: Column) -> Column:
    """Check if ``parse_json_values`` rejected an oversized body that a streaming parser accepts."""
    value_count = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return _exceeds_string_limit(body) & parsed.isNull() & (value_count == 2)


def extract_json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; '12' and 12.5 return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def has_value(value: Column) -> Column:
    """Check whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def _exceeds_string_limit(body: Column) -> Column:
    return F.octet_length(body) > PARSER_STRING_LIMIT
