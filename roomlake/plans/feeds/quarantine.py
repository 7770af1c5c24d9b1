"""Why landed responses are unusable, and whether another call made up for them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.payloads import has_value
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.plans.feeds.responses import ARRIVAL_ORDER, HTTP_OK, with_parsed_body
from roomlake.schemas import VARIANT, record
from roomlake.session import materialize

# The field without which a source's answer is of no use.
REQUIRED_FIELDS = {
    "a_cell_responses": "answer.items",
    "a_item_responses": "answer.item.itemId",
    "a_agent_responses": "answer.userNo",
    "b_page_responses": "answer.result.roomList",
    "b_room_responses": "IF(kind = 'near', answer.address, answer.room)",
    "place_responses": "answer.meta.total_count",
}
_REQUIRED_BODY_SCHEMA = record(
    items=VARIANT,
    item=record(itemId=VARIANT),
    userNo=VARIANT,
    result=record(roomList=VARIANT),
    address=VARIANT,
    room=VARIANT,
    meta=record(total_count=VARIANT),
)

_CALL_KEY = ("source", "ds", "request")


def failed_responses(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each failing response once, with its ``request``, ``body`` and ``reason``.

    ``recovered`` says whether the same call succeeded at some other time of that day; the calls
    where it didn't are the ones to repeat.
    """
    verdicts = materialize(
        reduce(
            DataFrame.unionByName,
            (_classify_responses(name, rows) for name, rows in sources.items()),
        )
    )
    failures = verdicts.filter(F.col("reason").isNotNull()).distinct()
    successes = verdicts.filter(F.col("reason").isNull()).select(*_CALL_KEY).distinct()
    # Nearly every call succeeds, but without their parsed bodies the rows are estimated to be tiny.
    recoveries = never_broadcast(successes.withColumn("recovered", F.lit(True)))
    return lookup_join(failures, recoveries, _CALL_KEY).fillna(False, ["recovered"])


def get_unrecovered_calls(failures: DataFrame) -> DataFrame:
    """The calls among ``failed_responses`` that never succeeded on their day, once each."""
    return (
        failures.filter(~F.col("recovered"))
        .groupBy(*_CALL_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_tried_at"),
            F.max_by("reason", F.struct(*ARRIVAL_ORDER)).alias("last_reason"),
        )
    )


def _classify_responses(source: str, responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(F.coalesce("body", F.lit("")) == "", "empty_body")
        .when(F.isnull("answer"), "malformed")
        .when(~has_value(F.expr(REQUIRED_FIELDS[source])), "missing_field")
    )
    return (
        with_parsed_body(responses, _REQUIRED_BODY_SCHEMA)
        .withColumn("reason", reason)
        .select(
            F.lit(source).alias("source"),
            "response_id",
            "ds",
            "reason",
            _request_json(responses).alias("request"),
            "fetched_at",
            "http_status",
            F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        )
    )


def _request_json(responses: DataFrame) -> Column:
    """What was asked, as JSON: the columns between ``ds`` and ``fetched_at``."""
    names = responses.columns
    return F.to_json(
        F.struct(*names[names.index("ds") + 1 : names.index("fetched_at")])
    )
