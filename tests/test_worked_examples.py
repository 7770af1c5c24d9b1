"""Check hand-computed results to catch bugs shared by a query and its SQL definition."""

import math
from datetime import datetime, timedelta

import pytest

from roomlake.catalog import discover_queries
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    day,
    id_list_response,
    listing,
    place,
    response,
    search,
)

MAPO, JUNG = "마포구", "중구"


@pytest.fixture
def expect(spark, data_of):
    def assert_query_result(query_name, columns, expected, **tables):
        result_df = discover_queries()[query_name](spark, data_of(**tables))
        assert_same_rows(result_df.selectExpr(*columns.split()).collect(), expected)

    return assert_query_result


def make_daily_listings(room_id, *days, **overrides):
    return [listing(room_id, ds=day(day_number), **overrides) for day_number in days]


# There is no snapshot on the 3rd. Room c is absent on the 4th, and room d changes district.
TURNOVER_LISTINGS = [
    *make_daily_listings("a", 1, 2, 4, 5),
    *make_daily_listings("b", 2, 2, 4),
    *make_daily_listings("c", 2, 5),
    *make_daily_listings("d", 4),
    *make_daily_listings("d", 5, address="서울시 중구 나루동 1"),
]


def test_listing_spells(expect):
    expected = [
        ("a", day(1), day(5), 5, None, False, MAPO),
        ("b", day(2), day(4), 3, day(5), True, MAPO),
        ("c", day(2), day(2), 1, day(4), True, MAPO),
        ("c", day(5), day(5), 1, None, True, MAPO),
        ("d", day(4), day(5), 2, None, True, MAPO),
    ]
    expect("listing_spells", "*", expected, b_snapshots=TURNOVER_LISTINGS)


def test_time_on_market(expect):
    expected = [
        (MAPO, 1, 4, 1, 1, 0.75),
        (MAPO, 2, 2, 0, 1, 0.75),
        (MAPO, 3, 1, 1, 0, 0.0),
    ]
    expect("time_on_market_curve", "*", expected, b_snapshots=TURNOVER_LISTINGS)


def test_market_flow(expect):
    mapo_counts = {1: (1, None, None), 2: (3, 2, 0), 4: (3, 1, 1), 5: (2, 1, 1)}
    jung_counts = {1: (0, None, None), 2: (0, 0, 0), 4: (0, 0, 0), 5: (1, 0, 0)}
    expected = [
        (day(day_number), MAPO, *counts) for day_number, counts in mapo_counts.items()
    ]
    expected += [
        (day(day_number), JUNG, *counts) for day_number, counts in jung_counts.items()
    ]
    expect("daily_market_flow", "*", expected, b_snapshots=TURNOVER_LISTINGS)


def test_change_feed(expect):
    expected = [
        (day(2), "b", "insert", None),
        (day(2), "c", "insert", None),
        (day(4), "c", "delete", None),
        (day(4), "d", "insert", None),
        (day(5), "b", "delete", None),
        (day(5), "c", "insert", None),
        (day(5), "d", "update", "address"),
    ]
    expect("snapshot_change_feed", "*", expected, b_snapshots=TURNOVER_LISTINGS)


def test_rent_trend(expect):
    rents = [
        ("a", 1, 10),
        ("b", 1, 20),
        ("a", 7, 90),
        ("a", 8, 30),
        ("b", 8, 40),
        ("c", 8, 1000),
    ]
    rooms = [
        listing(room_id, ds=day(n), deposit=240, rent=rent)
        for room_id, n, rent in rents
    ]
    expected = [
        (MAPO, day(1), 2, 16.0, 16.0, None),
        (MAPO, day(7), 1, 91.0, 21.0, None),
        (MAPO, day(8), 3, 41.0, 66.0, 16.0),
    ]
    expect("district_rent_trend", "*", expected, b_snapshots=rooms)


def test_relisted_rooms(expect):
    observations = [
        ("older", 1, 50),
        ("old", 2, 50),
        ("back", 9, 45),
        ("too late", 17, 45),
    ]
    rooms = [
        listing(room_id, ds=day(n), rent=rent, address="가람동 1")
        for room_id, n, rent in observations
    ]
    expected = [("old", "older", day(2), 1, 0), ("back", "old", day(9), 7, -5)]
    expect("relisted_rooms", "*", expected, b_snapshots=rooms)


def test_unseen_values(expect):
    previous_rows = make_daily_listings(
        "a", 18, rent=40, area=None
    ) + make_daily_listings("b", 18, rent=60)
    current_rows = make_daily_listings(
        "a", 19, rent=60, area=math.nan
    ) + make_daily_listings("b", 19, 19, rent=61, floor="4")
    expected = [("b", "floor,rent")] * 2
    expect(
        "snapshot_unseen_values",
        "room_id unseen_columns",
        expected,
        b_snapshots=previous_rows + current_rows,
    )


def test_facility_direction_points(expect):
    upper = dict(
        restaurant_count=15,
        hospital_count=7,
        nearest_store_distance=300,
        direction="남서",
    )
    lower = dict(
        restaurant_count=16,
        hospital_count=8,
        nearest_cafe_distance=301,
        direction="북동",
    )
    rooms = [
        listing("upper", market_count=1, **upper),
        listing("lower", subway_count=2, **lower),
    ]
    expected = [("upper", 3, 2, 0, 2, 0, 1, 3, 11), ("lower", 0, 0, 3, 3, 1, 2, -3, 6)]
    expect("facility_direction_points", "*", expected, b_snapshots=rooms)


SCORING_LISTINGS = [
    listing("1", deposit=2400, rent=40, market_count=1),
    listing("2", deposit=0, rent=50),
    listing("3", deposit=0, rent=60),
    listing("4", deposit=0, rent=10, direction="N"),
    listing("5", rent=None),
]


def test_recommendation_scores(expect):
    expected = [
        ("1", 50.0, 3, 2, 4, 14),
        ("2", 50.0, 0, 2, 2, 10),
        ("3", 60.0, 0, 1, 2, 7),
        ("4", 10.0, -3, 4, 1, 14),
    ]
    expect("recommendation_scores", "*", expected, a_listings=SCORING_LISTINGS)


def test_recommendation_outcomes(expect):
    cell_responses = [
        id_list_response(1, 2, 3, 4),
        id_list_response(1, 3, ds=day(21)),
        id_list_response(2, ds=day(22), http_status=500),
    ]
    deciles = {
        ("score", 2.5 / 4): [(1, 1, 0), (3, 1, 1), (6, 2, 1)],
        ("price_rank", 3.5 / 4): [(1, 1, 0), (3, 2, 1), (8, 1, 1)],
        ("facility_rank", 0.5 / 4): [(1, 1, 1), (3, 2, 1), (8, 1, 0)],
    }
    expected = [
        ("A", name, *row, auc) for (name, auc), rows in deciles.items() for row in rows
    ]
    expect(
        "recommendation_outcomes",
        "*",
        expected,
        a_listings=SCORING_LISTINGS,
        a_cell_responses=cell_responses,
    )


def test_search_sessions(expect):
    def make_request(request_id, minutes, micros=0, **overrides):
        requested_at = datetime(2024, 8, 19, 23, 50) + timedelta(
            minutes=minutes, microseconds=micros
        )
        return search(request_id, requested_at=requested_at, **overrides)

    requests = [
        make_request(9, 0, 1, max_rent=10),
        make_request(1, 30),
        make_request(1, 30),
        make_request(2, 60),
        make_request(3, 60, max_rent=10),
    ]
    requests += [make_request(4, 0, visitor_id=2), make_request(5, 0, visitor_id=None)]
    columns = "session_id visitor_id request_count empty_count outcome budget_raised"
    expected = [
        (9, 1, 2, 1, "recovered", True),
        (2, 1, 2, 1, "gave_up", False),
        (4, 2, 1, 0, "found", False),
    ]
    expect(
        "search_sessions",
        columns,
        expected,
        a_listings=[listing("1")],
        search_requests=requests,
    )


def test_feature_drift(expect):
    labels = [listing(str(rent), rent=rent) for rent in (10, 20)]
    unchanged_features = [
        "floor_level",
        "district",
        "direction",
        "facility_count",
        "area",
        "deposit",
    ]
    # The rents fall into three buckets, with proportions 2/5, 2/5, 1/5 and 1/4, 1/4, 2/4.
    psi = 2 * (0.25 - 0.4) * math.log(0.25 / 0.4) + (0.5 - 0.2) * math.log(0.5 / 0.2)
    expected = [
        ("rent", 3, psi),
        *[(name, 1, 0.0) for name in [*unchanged_features, "maintenance_fee"]],
    ]
    expect(
        "feature_drift",
        "*",
        expected,
        closed_status=labels,
        a_listings=[listing("1", rent=30)],
    )


def test_certificate_counts(expect):
    def make_agent(name, **fields):
        return {"registration_number": "1", "agent_name": name, **fields}

    registry = [
        make_agent("twice", certificate_number="7", agent_code="2"),
        make_agent("twice", certificate_number=None, agent_code="2"),
        make_agent("assistant", certificate_number="7", agent_code="4"),
        make_agent("uncoded", certificate_number=" ", agent_code="미상"),
    ]
    rooms = [
        listing(name, **make_agent(name))
        for name in ("twice", "assistant", "uncoded", "stranger")
    ]
    expected = [("인증", 3), ("미인증", 2)]
    expect(
        "listing_count_by_certificate",
        "*",
        expected,
        a_listings=rooms,
        agent_registry=registry,
    )


def test_near_matches(expect):
    def make_agent(registration_number, name):
        return {"registration_number": registration_number, "agent_name": name}

    listing_agents = [
        ("제11-2호", "가 나다"),
        ("112", "가나"),
        ("112", "다라가"),
        ("113", "가나다"),
        ("11-2", "가나다"),
    ]
    rooms = [
        listing(str(n), **make_agent(*pair)) for n, pair in enumerate(listing_agents)
    ]
    registry = [make_agent("11-2", "가나다"), make_agent("11-2", "가나가")]
    expected = [
        ("제11-2호", "가 나다", "11-2", "가나다", 0, 1),
        ("112", "가나", "11-2", "가나가", 1, 1),
    ]
    expect(
        "registry_near_matches",
        "*",
        expected,
        a_listings=rooms,
        agent_registry=registry,
    )


def test_calls_to_repeat(expect):
    cell_responses = [
        id_list_response(1, http_status=500),
        id_list_response(1, minute=1),
    ]
    cell_responses += [
        id_list_response(2, cell="wydm1", http_status=429),
        response("", cell="wydm1", minute=5),
    ]
    expected = [(RUN_DATE, '{"cell":"wydm1"}', 2, "empty_body")]
    expect(
        "calls_to_repeat",
        "ds request attempts last_reason",
        expected,
        a_cell_responses=cell_responses,
    )


def test_outdated_facilities(expect):
    room = listing("1", subway_count=2, store_count=5)
    places = [place(1, "CE7", 50.5), place(2, "CS2", 9)]
    expected = [("1", "subway", 2, 0, None), ("1", "cafe", None, 1, 50)]
    expect("outdated_facilities", "*", expected, a_listings=[room], places=places)


def test_contradicted_labels(expect):
    labels = [listing("back", ds=day(3)), listing("gone"), listing("stale", ds=day(1))]
    labels += [
        listing("back", ds=day(1), status=1),
        listing("stale", ds=day(2), status=1),
    ]
    rooms = [listing("back"), listing("stale")]
    expected = [("A", "back", day(3), 2)]
    expect("contradicted_labels", "*", expected, a_listings=rooms, closed_status=labels)
