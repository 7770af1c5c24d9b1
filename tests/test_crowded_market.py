"""Check optimizations that only apply to dense or skewed data against brute-force results."""

import random

import pytest

from roomlake.catalog import discover_queries
from roomlake.operators import joins, ranking
from tests.brute_force import expected_rows
from tests.support import (
    METRES_PER_DEGREE,
    assert_same_rows,
    listing,
    place,
    search,
    override_spark_conf,
    write_tables,
)


def room(room_id, metres_north, metres_east=0.0, **overrides):
    return listing(
        room_id,
        latitude=37.5 + metres_north / METRES_PER_DEGREE,
        longitude=127.0 + metres_east / (0.8 * METRES_PER_DEGREE),
        **overrides,
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(11)
    uniform = rng.uniform
    ids = iter(map(str, rng.sample(range(10**6), 2000)))

    def sample_price():
        return {"deposit": rng.randrange(3000), "rent": rng.randrange(100, 300)}

    colocated_rooms = [
        room(next(ids), 0, area=round(uniform(10, 40), 1), **sample_price())
        for _ in range(500)
    ]
    street_rooms = [
        room(
            next(ids),
            uniform(-400, 400),
            uniform(-40, 40),
            area=uniform(10, 60),
            **sample_price(),
        )
        for _ in range(400)
    ]
    # Duplicate clusters are about 100 m apart, so only rooms at their edges match across clusters.
    clustered_rooms = [
        room(
            next(ids),
            1000 + 126 * i + uniform(0, 30),
            uniform(0, 8),
            area=uniform(20, 21.4),
        )
        for i in range(16)
        for _ in range(30)
    ]
    multi_agent_rooms = [
        room(
            next(ids),
            9000,
            address=f"마포구 {lot}",
            registration_number=str(rng.randrange(150)),
        )
        for lot, num_copies in enumerate([60, 50, 20, *[2] * 40])
        for _ in range(num_copies)
    ]
    requests = [
        search(i, max_deposit=rng.randrange(3000), max_rent=rng.randrange(300))
        for i in range(300)
    ]
    category_codes = ["FD6", "FD6", "CE7", "SW8"]
    places = [
        place(i, rng.choice(category_codes), uniform(-900, 900)) for i in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        a_listings=colocated_rooms + street_rooms + clustered_rooms + multi_agent_rooms,
        search_requests=requests,
        places=[*places, place(200, "MT1", -400_000)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "comparable_listings",
        "near_duplicate_listings",
        "same_room_clusters",
        "agency_networks",
        "nearby_facilities",
        "nearest_places",
        "facility_radius_coverage",
        "price_map_tiles",
        "search_match_counts",
        "search_recommendations",
    ],
)
def test_large_data_code_paths_match_brute_force(spark, crowded_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ranking, "TASK_VALUES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, large_data_conf):
        rows = discover_queries()[name](spark, crowded_dir).collect()
    assert_same_rows(rows, expected_rows(crowded_dir, name))
