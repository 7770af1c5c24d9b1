from datetime import datetime

import pytest

from roomlake.errors import MissingDataError
from roomlake.jobs import platform_a
from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.feeds.platform_a import build_fetch_plan
from roomlake.sources.tables import Table
from tests.support import (
    SQL_DEFINITIONS,
    RUN_DATE,
    assert_same_rows,
    database,
    day,
    detail,
    inject_failure,
    create_dataframe,
    id_list_response,
    listing,
    place,
    collect_sorted_rows,
)

STALE_TIMESTAMP = datetime(2024, 7, 19, 23, 59, 59)
EARLIEST_FRESH_TIMESTAMP = datetime(2024, 7, 20)


@pytest.fixture
def every_state(warehouse_of):
    """Build a warehouse with a room in each sync state.

    Rooms are retained (1), delisted (2), stale (3), stale and already labelled (4),
    closed (5), new (6) or excluded by room type (7).
    """
    return warehouse_of(
        a_listings=[
            listing("1", update_at=EARLIEST_FRESH_TIMESTAMP, cafe_count=9),
            listing("1", update_at=STALE_TIMESTAMP, cafe_count=1),
            listing("2", direction="S"),
            listing("3", update_at=STALE_TIMESTAMP, direction="S"),
            listing("4", update_at=STALE_TIMESTAMP),
            listing("5"),
        ],
        closed_status=[listing("2", status=1), listing("4", status=1)],
        a_cell_responses=[
            id_list_response(1, 3, 4, 5),
            id_list_response(1, 6, 7, cell="wydm1"),
        ],
        a_item_responses=[
            detail(1, rent=55),
            *[detail(room_id) for room_id in (3, 4, 5, 8)],
            detail(5, minute=1, status="close"),
            detail(6, serviceType="아파트"),
            detail(7, roomType="쓰리룸"),
        ],
        places=[place(1, "CE7", 987.9), place(2, "CE7", 988.1)],
    )


def collect_new_labels(warehouse):
    new_labels_df = warehouse.labels().filter("ds >= '2024-08-20'")
    return collect_sorted_rows(new_labels_df, "room_id", "status", "direction")


def is_listing_table(table, *_):
    return "/a_listings/" in table.path.uri


def test_sync_is_idempotent_after_interruption(every_state, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(patch, Table, "replace", is_listing_table)
        platform_a.sync_listings(every_state, RUN_DATE)
    assert every_state.listings_a().count() == 6

    for _ in range(2):
        platform_a.sync_listings(every_state, RUN_DATE)
        listings_df = every_state.listings_a()
        assert collect_sorted_rows(
            listings_df, "room_id", "rent", "cafe_count", "nearest_cafe_distance"
        ) == [
            ("1", 55, 9, None),
            ("3", 50, None, None),
            ("4", 50, None, None),
            ("6", 50, 1, 987),
        ]
        assert collect_new_labels(every_state) == [("2", 0, None), ("3", 1, "S")]
    assert every_state.labels().count() == 4
    assert collect_sorted_rows(
        every_state.by_day("a_added_rooms")[RUN_DATE].read(), "room_id"
    ) == ["6"]


def test_reconciliation_accounts_for_every_room(every_state):
    assert collect_sorted_rows(platform_a.reconcile(every_state, RUN_DATE)) == [
        ("1", "refreshed", 2),
        ("2", "gone", 1),
        ("3", "refreshed", 1),
        ("4", "refreshed", 1),
        ("5", "dropped", 1),
        ("6", "added", 0),
        ("7", "skipped", 0),
    ]
    assert every_state.read_report(f"a_reconciliation/{RUN_DATE}") == dict(
        stored_ids=5,
        listed_ids=6,
        gone=1,
        refreshed=3,
        dropped=1,
        kept=0,
        added=1,
        skipped=1,
    )


def test_unknown_service_types_are_reported(every_state):
    platform_a.parse_details(every_state)
    assert every_state.read_report("a_details") == {"rows_with_unknown_service_type": 1}


def test_sync_retains_listed_rooms_when_none_are_refreshed(warehouse_of):
    warehouse = warehouse_of(
        a_listings=[listing("1"), listing("1"), listing("2")],
        a_cell_responses=[id_list_response(1, 3)],
        a_item_responses=[detail(3)],
    )
    assert collect_sorted_rows(
        platform_a.sync_listings(warehouse, RUN_DATE), "room_id"
    ) == ["1", "3"]
    outcomes = collect_sorted_rows(
        platform_a.reconcile(warehouse, RUN_DATE), "room_id", "outcome"
    )
    assert outcomes == [("1", "kept"), ("2", "gone"), ("3", "added")]


def test_sync_without_listed_ids_fails_and_writes_nothing(warehouse_of):
    responses = [id_list_response(1, http_status=500), id_list_response(1, ds=day(21))]
    warehouse = warehouse_of(a_listings=[listing("1")], a_cell_responses=responses)
    with pytest.raises(MissingDataError):
        platform_a.sync_listings(warehouse, RUN_DATE)
    assert not warehouse.root.exists()


def test_sync_labels_writes_nothing_without_new_labels(warehouse_of):
    warehouse = warehouse_of(
        a_listings=[listing("1")], a_cell_responses=[id_list_response(1)]
    )
    assert platform_a.sync_labels(warehouse, RUN_DATE).count() == 0
    assert not warehouse.root.exists()


def test_initial_load_includes_all_room_types_and_resumes_from_staged_files(
    every_state, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(patch, Table, "replace", is_listing_table)
        platform_a.initial_load(every_state, RUN_DATE)
    inject_failure(monkeypatch, platform_a, "with_facilities")
    loaded_df = platform_a.initial_load(every_state, RUN_DATE)
    assert collect_sorted_rows(loaded_df, "room_id") == ["1", "3", "4", "6", "7"]


def test_fetch_plan_fills_each_day_up_to_the_quota(spark):
    responses = [
        id_list_response(9, 10, 3, cell="wydm1"),
        id_list_response(3, 7, 8, cell="wydm0"),
    ]
    plan_df = build_fetch_plan(
        create_dataframe(spark, responses, "a_cell_responses"), RUN_DATE, quota=2
    )
    assert collect_sorted_rows(plan_df, "fetch_no", "room_id", "fetch_date") == [
        (1, "3", day(20)),
        (2, "7", day(20)),
        (3, "8", day(21)),
        (4, "10", day(21)),
        (5, "9", day(22)),
    ]


def test_resumed_catch_up_matches_daily_syncs(spark, awkward_dir, monkeypatch):
    warehouse = Warehouse(spark, awkward_dir)
    second_day_uri = warehouse.by_day("a_listings")[day(21)].path.uri
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(
            patch, Table, "replace", lambda table, *_: table.path.uri == second_day_uri
        )
        platform_a.catch_up(warehouse)
    assert max(collect_sorted_rows(warehouse.labels(), "ds")) == day(20)
    outcomes_df = platform_a.catch_up(warehouse)

    with database(awkward_dir) as conn:
        conn.sql(
            "CREATE TABLE arrivals AS SELECT room_id, NULL::DATE AS ds FROM a_listings"
        )
        for day_number in (20, 21, 23):
            for query_name in ("sync_labels_a", "sync_listings_a"):
                statement = SQL_DEFINITIONS.statement(query_name).replace(
                    str(RUN_DATE), str(day(day_number))
                )
                conn.sql(f"CREATE TABLE {query_name}_{day_number} AS {statement}")
            conn.sql(
                f"""INSERT INTO arrivals SELECT room_id, '{day(day_number)}'
                    FROM sync_listings_a_{day_number} ANTI JOIN a_listings USING (room_id);
                CREATE TABLE labels_{day_number} AS
                    FROM closed_status UNION ALL FROM sync_labels_a_{day_number};
                CREATE OR REPLACE VIEW closed_status AS FROM labels_{day_number};
                CREATE OR REPLACE VIEW a_listings AS FROM sync_listings_a_{day_number}"""
            )
        expected = conn.sql(
            """SELECT room_id, platform IS NOT NULL, rent, update_at, cafe_count, added_on,
                      count(*) FILTER (status = 0), max(ds) FILTER (status = 1)
               FROM (SELECT room_id, max(ds) AS added_on FROM arrivals GROUP BY ALL)
               LEFT JOIN a_listings USING (room_id)
               LEFT JOIN (SELECT room_id, status, ds FROM closed_status WHERE ds >= '2024-08-20')
                   USING (room_id)
               GROUP BY ALL"""
        )
        assert_same_rows(outcomes_df.collect(), expected.fetchall())
        assert_same_rows(
            warehouse.listings_a().collect(), conn.sql("FROM a_listings").fetchall()
        )
        assert_same_rows(
            warehouse.labels().collect(), conn.sql("FROM closed_status").fetchall()
        )
