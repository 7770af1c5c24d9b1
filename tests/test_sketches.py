"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from roomlake.jobs import platform_b
from roomlake.jobs.queries import approx_distinct_rooms
from roomlake.plans.sketches import estimates, queries
from roomlake.vocabulary import DISTRICTS
from tests.support import (
    database,
    day,
    entry,
    listing,
    make_page_response,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql(data_dir, query):
    with database(data_dir) as connection:
        return connection.sql(query).fetchall()


def get_district_groups(address):
    return next((name for name in DISTRICTS if name in (address or "")), "기타"), "all"


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    select_prices = "SELECT address, deposit, rent FROM "
    prices_by_group = defaultdict(list)
    for address, *amounts in run_sql(
        data_dir, f"{select_prices} a_listings UNION ALL {select_prices} b_snapshots"
    ):
        for district, (measure, amount) in product(
            get_district_groups(address), zip("dr", amounts)
        ):
            if amount is not None:
                prices_by_group[district, measure].append(amount)

    actual = collect_sorted_rows(queries.approx_price_quantiles(spark, data_dir))
    assert len(actual) == len(prices_by_group) * len(estimates.PERCENTILES)
    for district, measure, percentile, count, estimate in actual:
        sorted_prices = sorted(prices_by_group[district, measure[0]])
        min_rank = bisect_left(sorted_prices, estimate) + 1
        max_rank = bisect_right(sorted_prices, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_prices) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    query = "SELECT address, ds, room_id, registration_number FROM b_snapshots"
    for address, ds, *ids in run_sql(data_dir, query):
        for key in product(
            get_district_groups(address), (str(ds - timedelta(ds.weekday())), "all")
        ):
            groups[key].append(ids)

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_distinct_rooms(spark, data_dir))
    }
    assert set(actual) == set(groups)
    for key, rows in groups.items():
        rooms, agencies = map(set, zip(*rows))
        exact_counts = len(rooms), len(agencies - {None, ""})
        assert actual[key][0] == len(rows)
        assert actual[key][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_incremental_run_builds_sketches_only_for_new_days(warehouse_of):
    warehouse = warehouse_of(
        b_snapshots=[listing("a", ds=day(18)), listing("a", ds=day(19))],
        b_page_responses=[make_page_response(1, entry("a"), entry("b"))],
    )
    platform_b.count_distinct_rooms(warehouse)
    original_location = warehouse.by_day("b_sketches")[day(18)].location()
    platform_b.ingest_snapshot(warehouse, day(20))
    assert ("all", "all", 4, 2, 0) in collect_sorted_rows(
        platform_b.count_distinct_rooms(warehouse)
    )
    assert warehouse.by_day("b_sketches")[day(18)].location() == original_location


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        agency for agency, count in exact_counts.items() if count >= 0.01 * total
    } <= {agency for agency, _, _ in actual}
    for agency, estimate, total_rows in actual:
        assert exact_counts[agency] >= 0.005 * total and total_rows == total
        assert abs(estimate - exact_counts[agency]) <= 0.005 * total


def test_heavy_hitter_agencies_are_within_tolerance(spark, data_dir):
    query = "SELECT registration_number n, count(*) FROM b_snapshots WHERE n <> '' GROUP BY n"
    actual = collect_sorted_rows(queries.approx_heavy_agencies(spark, data_dir))
    assert_heavy_hitters(actual, Counter(dict(run_sql(data_dir, query))))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    registration_expr = (
        "IF(id % 3 = 0, 'hot', IF(id % 300 IN (1, 2, 4), 'edge', '' || id))"
    )
    df = spark.range(0, 150_000, 1, 5).selectExpr(
        f"{registration_expr} AS registration_number"
    )
    exact_counts = Counter(collect_sorted_rows(df, "registration_number"))
    assert_heavy_hitters(
        collect_sorted_rows(estimates.heavy_agencies(df)), exact_counts
    )


def test_quantiles_preserve_prices_beyond_double_precision(spark, data_of):
    input_dir = data_of(a_listings=[listing("1", deposit=2**53 + 1, rent=None)])
    assert set(
        collect_sorted_rows(
            queries.approx_price_quantiles(spark, input_dir), "estimate"
        )
    ) == {2**53 + 1}
