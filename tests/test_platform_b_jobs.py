import pytest

from roomlake.errors import MissingDataError
from roomlake.jobs import platform_b
from roomlake.sources import tables
from tests.support import (
    RUN_DATE,
    day,
    entry,
    inject_failure,
    listing,
    make_page_response,
    response,
    collect_sorted_rows,
)


def make_daily_listings(room_id, *day_numbers, **overrides):
    return [
        listing(room_id, ds=day(day_number), **overrides) for day_number in day_numbers
    ]


def test_reingest_overwrites_own_partition_and_preserves_latest_snapshot(warehouse_of):
    warehouse = warehouse_of(
        b_snapshots=make_daily_listings("stored", 19),
        b_page_responses=[
            make_page_response(
                1,
                entry("a", priceTitle="1억2000/70"),
                entry("b"),
                entry("c", priceTitle="5/협의"),
            ),
            make_page_response(2),
            make_page_response(3, entry("behind the end")),
            make_page_response(1, entry("b"), ds=day(21)),
        ],
        b_room_responses=[
            response({"address": "가람동 1"}, room_id="a"),
            response({"address": None}, room_id="a", minute=5),
            response({"address": "가람동 2"}, room_id="b", ds=day(21)),
        ],
    )
    for run_date in (day(20), day(21), day(20)):
        platform_b.ingest_snapshot(warehouse, run_date)

    assert collect_sorted_rows(
        warehouse.snapshots_b(), "ds", "room_id", "deposit", "address"
    )[1:] == [
        (day(20), "a", 12_000, "가람동 1"),
        (day(20), "b", 1_000, None),
        (day(21), "b", 1_000, "가람동 2"),
    ]
    assert collect_sorted_rows(warehouse.latest_snapshot_b(), "address") == ["가람동 2"]
    quarantined_df = warehouse.by_day("quarantine/b_snapshots")[RUN_DATE].read()
    assert collect_sorted_rows(quarantined_df, "room_id", "reason") == [
        ("c", "unreadable_price")
    ]


def test_ingest_without_rooms_fails_and_writes_nothing(warehouse_of):
    warehouse = warehouse_of(
        b_page_responses=[
            make_page_response(1, entry(None)),
            make_page_response(3, entry("a")),
        ]
    )
    with pytest.raises(MissingDataError):
        platform_b.ingest_snapshot(warehouse, RUN_DATE)
    assert not warehouse.root.exists()


def test_parse_rooms_reads_only_requested_page_range(warehouse_of):
    warehouse = warehouse_of(
        b_page_responses=[make_page_response(n, entry(str(n))) for n in (2, 3, 4, 6)]
    )
    assert collect_sorted_rows(platform_b.parse_rooms(warehouse, 2, 3), "room_id") == [
        "2",
        "3",
    ]
    assert collect_sorted_rows(platform_b.parse_rooms(warehouse, 3), "room_id") == [
        "3",
        "4",
    ]


def test_label_closed_is_idempotent_and_labels_only_delisted_rooms(warehouse_of):
    changed_listings = make_daily_listings("changed", 18) + make_daily_listings(
        "changed", 19, rent=99
    )
    warehouse = warehouse_of(
        b_snapshots=make_daily_listings("gone", 18, 18)
        + make_daily_listings("new", 19)
        + changed_listings,
        closed_status=[listing("earlier", ds=day(1))],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            platform_b.label_closed(warehouse, day(19)), "room_id"
        ) == ["gone"]
    assert collect_sorted_rows(warehouse.labels(), "room_id", "ds") == [
        ("earlier", day(1)),
        ("gone", day(19)),
    ]


@pytest.mark.parametrize("only_day", [18, 19])
def test_label_closed_with_missing_snapshot_fails_and_writes_nothing(
    warehouse_of, only_day
):
    warehouse = warehouse_of(b_snapshots=make_daily_listings("a", only_day))
    with pytest.raises(MissingDataError):
        platform_b.label_closed(warehouse, day(19))
    assert not warehouse.root.exists()


def test_backfill_skips_gaps_and_resumes(warehouse_of, monkeypatch):
    snapshots = make_daily_listings("stays", 1, 2, 3, 5, 6) + make_daily_listings(
        "flits", 1, 3, 5
    )
    warehouse = warehouse_of(b_snapshots=snapshots)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(
            patch,
            tables,
            "publish",
            lambda version_path: "2024-08-06" in version_path.uri,
        )
        platform_b.backfill_labels(warehouse)
    assert collect_sorted_rows(warehouse.labels(), "ds") == [day(2)]

    assert collect_sorted_rows(platform_b.backfill_labels(warehouse), "ds") == [
        day(2),
        day(6),
    ]
    platform_b.label_closed(warehouse, day(6))
    assert collect_sorted_rows(warehouse.labels(), "ds") == [day(2), day(6)]
    skipped_dates = warehouse.read_report("b_label_backfill")["skipped"]
    assert skipped_dates == ["2024-08-01", "2024-08-04", "2024-08-05"]


@pytest.mark.parametrize("merged_days", [(), (1, 2), (1, 2, 2, 4, 1, 5, 6, 6)])
def test_incremental_price_history_matches_full_build(warehouse_of, merged_days):
    snapshots = (
        make_daily_listings("a", 1, 2, 4, 5, 6)
        + make_daily_listings("a", 4, rent=45)
        + make_daily_listings("b", 1, 4, 5)
    )
    warehouse = warehouse_of(b_snapshots=snapshots)
    for day_number in merged_days:
        platform_b.update_price_history(warehouse, through=day(day_number))
    assert collect_sorted_rows(
        platform_b.update_price_history(warehouse).drop("deposit")
    ) == [
        ("a", 1, day(1), day(4), 50),
        ("a", 2, day(4), day(5), 45),
        ("a", 3, day(5), None, 50),
        ("b", 1, day(1), day(2), 50),
        ("b", 2, day(4), day(6), 50),
    ]
