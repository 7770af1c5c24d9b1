"""Shared handling of raw API responses, which have an HTTP status, a JSON body and a fetch time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomlake.functions.payloads import (
    exceeds_parser_limit,
    parse_json_values,
    extract_single_object,
)
from roomlake.operators.rows import evaluate_once, first_per_key, ensure_min_parallelism
from roomlake.session import apply_job_settings

HTTP_OK = 200
ARRIVAL_ORDER = ("fetched_at", "response_id")


def with_parsed_body(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add ``answer``: the body parsed with ``schema``, or null if it isn't a single JSON object."""
    return _parse_bodies(responses, schema).withColumn(
        "answer", extract_single_object(F.col("answer"))
    )


def parse_successful_responses(responses: DataFrame, schema: StructType) -> DataFrame:
    """Filter to HTTP 200 responses and parse each body into ``answer``.

    A well-formed body that exceeds the variant size limit fails the job. Skipping it would make
    the rooms that it lists appear closed.
    """
    parsed = F.col("answer")
    size_error = F.raise_error(
        F.format_string("response %d is too large to read", "response_id")
    )
    payload = F.when(exceeds_parser_limit(F.col("body"), parsed), size_error).otherwise(
        extract_single_object(parsed)
    )
    successful = responses.filter(F.col("http_status") == HTTP_OK)
    return _parse_bodies(successful, schema).withColumn("answer", payload)


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched row per key, which also deduplicates repeated deliveries."""
    return first_per_key(df, keys, [F.desc(name) for name in ARRIVAL_ORDER]).drop(
        *ARRIVAL_ORDER
    )


def _parse_bodies(responses: DataFrame, schema: StructType) -> DataFrame:
    apply_job_settings(responses.sparkSession)
    return evaluate_once(
        ensure_min_parallelism(responses),
        answer=parse_json_values(F.col("body"), schema),
    )
