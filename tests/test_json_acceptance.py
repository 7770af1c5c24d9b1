"""Test JSON response body validation. The deliberately malformed bodies are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from roomlake.jobs import platform_a
from roomlake.jobs.queries import quarantine_responses
from roomlake.session import JOB_SETTINGS
from tests.support import (
    RUN_DATE,
    id_list_response,
    listing,
    response,
    collect_sorted_rows,
)

TRAILING_GARBAGE = ("]", "] <html>cut", "]}", " x")
VALID_BODIES = {
    "a_cell_responses": {"items": []},
    "a_item_responses": {"item": {"itemId": 1}},
    "a_agent_responses": {"userNo": 1},
    "b_page_responses": {"result": {"roomList": []}},
    "b_room_responses": {"address": "가람동 1"},
    "place_responses": {"meta": {"total_count": 0}},
}


def test_default_session_accepts_duplicate_keys_and_rejects_trailing_text(
    spark, data_of
):
    default_session = spark.newSession()
    for key in JOB_SETTINGS:
        default_session.conf.unset(key)
    tables, expected = {}, []
    for source, body in VALID_BODIES.items():
        duplicate_key_body = '{"note":1,"note":2,' + json.dumps(body)[1:]
        tables[source] = [
            response(duplicate_key_body + suffix) for suffix in ("", *TRAILING_GARBAGE)
        ]
        expected += [
            (source, row["response_id"], "malformed") for row in tables[source][1:]
        ]
    quarantined_df = quarantine_responses(default_session, data_of(**tables))
    assert collect_sorted_rows(
        quarantined_df, "source", "response_id", "reason"
    ) == sorted(expected)
    assert {key: default_session.conf.get(key) for key in JOB_SETTINGS} == JOB_SETTINGS


def test_duplicate_keys_and_large_strings_do_not_mark_rooms_closed(warehouse_of):
    large_body = json.dumps(
        {"banner": 'x"가' + "x" * 21_000_000, "items": [{"itemId": 1}]}
    )
    duplicate_key_body = '{"items":[{"itemId":2,"adType":"a","adType":"b"}]}'
    truncated_body = '{"items":[{"itemId":3}],"banner":"' + "x" * 21_000_000
    warehouse = warehouse_of(
        a_listings=[listing(room_id) for room_id in "123"],
        a_cell_responses=[
            response(body) for body in (large_body, duplicate_key_body, truncated_body)
        ],
    )
    labels_df = platform_a.sync_labels(warehouse, RUN_DATE)
    assert collect_sorted_rows(labels_df, "room_id") == ["3"]


def test_valid_body_exceeding_size_limit_fails_job(warehouse_of):
    body = '{"items":[{"itemId":1}],"numbers":[' + "1e0," * 12_000_000 + "1]}"
    warehouse = warehouse_of(
        a_listings=[listing("1")],
        a_cell_responses=[response(body), id_list_response(2)],
    )
    with pytest.raises(PySparkException, match="too large to read"):
        platform_a.sync_labels(warehouse, RUN_DATE)
