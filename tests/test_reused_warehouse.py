"""Check that a reused warehouse matches a fresh one after late data, corrections and reloads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roomlake.errors import MissingDataError
from roomlake.jobs import (
    daily,
    listings,
    named_tables,
    platform_a,
    platform_b,
    prediction,
)
from roomlake.jobs.warehouse import Warehouse
from roomlake.schemas import INPUT_SCHEMAS
from roomlake.sources import tables
from roomlake.sources.tables import Table
from tests.support import (
    RUN_DATE,
    create_arrow_table,
    assert_same_rows,
    before_each_action,
    day,
    detail,
    entry,
    inject_failure,
    create_dataframe,
    id_list_response,
    listing,
    make_page_response,
    response,
    collect_sorted_rows,
    fetch_sql_rows,
)

DERIVED_TABLE_JOBS = {
    "backfill_closed_labels_b": platform_b.backfill_labels,
    "snapshot_change_feed": platform_b.update_change_feed,
    "price_history": platform_b.update_price_history,
}


def make_daily_listings(room_id, *days, **overrides):
    return [listing(room_id, ds=day(day_number), **overrides) for day_number in days]


def land(data_dir, table_name, rows):
    """Append one Parquet file to a date-partitioned table."""
    partition_dir = Path(data_dir, f"{table_name}.parquet", f"ds={rows[0]['ds']}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    file_path = partition_dir / f"{len(list(partition_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(INPUT_SCHEMAS[table_name], rows).drop(["ds"]), file_path
    )


def test_late_snapshot_does_not_replace_current_snapshot(warehouse_of):
    warehouse = warehouse_of(
        b_snapshots=make_daily_listings("current", 19),
        b_page_responses=[make_page_response(1, entry("late"), ds=day(11))],
    )
    platform_b.ingest_snapshot(warehouse, day(11))
    assert not warehouse.table("b_latest").exists()
    for run_date, expected_ids in (
        (None, ["current"]),
        (day(18), ["late"]),
        (day(10), []),
    ):
        assert (
            collect_sorted_rows(
                listings.merge_platforms(warehouse, run_date), "room_id"
            )
            == expected_ids
        )


def test_derived_tables_reflect_late_and_corrected_snapshots(
    spark, warehouse_of, data_of, monkeypatch
):
    existing_rows = (
        make_daily_listings("stays", 1, 2, 4, 5)
        + make_daily_listings("leaves", 1, 2)
        + make_daily_listings("comes", 4, 5)
    )
    warehouse = warehouse_of(b_snapshots=existing_rows)
    platform_b.update_price_history(warehouse, through=day(2))
    platform_b.count_distinct_rooms(warehouse)

    def backfill(rows):
        return platform_b.backfill_late_snapshot(
            warehouse, create_dataframe(spark, rows, "b_snapshots"), day(3)
        )

    late_rows = make_daily_listings("stays", 3, rent=45) + make_daily_listings(
        "comes", 3
    )
    assert collect_sorted_rows(backfill(late_rows)) == [
        ("backfill_closed_labels_b", "leaves", day(3), "added"),
        ("price_history", "comes", day(3), "added"),
        ("price_history", "comes", day(4), "removed"),
        ("price_history", "leaves", day(1), "changed"),
        ("price_history", "stays", day(1), "changed"),
        ("price_history", "stays", day(3), "added"),
        ("price_history", "stays", day(4), "added"),
        ("snapshot_change_feed", "comes", day(3), "added"),
        ("snapshot_change_feed", "comes", day(4), "removed"),
        ("snapshot_change_feed", "leaves", day(3), "added"),
        ("snapshot_change_feed", "leaves", day(4), "removed"),
        ("snapshot_change_feed", "stays", day(3), "added"),
        ("snapshot_change_feed", "stays", day(4), "added"),
    ]

    corrected_rows = make_daily_listings("stays", 3, 3) + make_daily_listings(
        "leaves", 3
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(
            patch, tables, "publish", lambda version: "2024-08-04" in version.uri
        )
        backfill(corrected_rows)
    backfill(corrected_rows)
    full_data_dir = data_of(b_snapshots=existing_rows + corrected_rows)
    for name, job in DERIVED_TABLE_JOBS.items():
        assert_same_rows(job(warehouse).collect(), fetch_sql_rows(full_data_dir, name))
    totals_df = platform_b.count_distinct_rooms(warehouse).filter(
        "district = 'all' AND week = 'all'"
    )
    assert collect_sorted_rows(totals_df, "row_count") == [11]


def test_labels_are_retained_after_source_snapshots_expire(warehouse_of):
    retained_rows = make_daily_listings("stays", 2, 3)
    platform_b.label_closed(
        warehouse_of(b_snapshots=make_daily_listings("gone", 1) + retained_rows), day(2)
    )
    warehouse_after_expiry = warehouse_of(b_snapshots=retained_rows)
    platform_b.backfill_labels(warehouse_after_expiry)
    assert collect_sorted_rows(warehouse_after_expiry.labels(), "room_id") == ["gone"]


def test_price_history_update_reads_only_previous_partition(warehouse_of):
    snapshots = [
        listing("a", ds=day(day_number), rent=day_number) for day_number in (1, 2, 3)
    ]
    warehouse = warehouse_of(b_snapshots=snapshots)
    input_files = []
    for day_number in (1, 2, 3):
        input_files.clear()
        with before_each_action(lambda df: input_files.extend(df.inputFiles())):
            platform_b.update_price_history(warehouse, through=day(day_number))
    partitions_read = {
        path.split("/")[-3] for path in input_files if "b_price_history" in path
    }
    assert partitions_read == {"ds=2024-08-02"}


def test_agent_directory_updates_incrementally_unless_files_arrive_late(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def land_profile(day_number, agent_no, name, minute=0):
        body = {"userNo": agent_no, "userName": name}
        land(tmp_path, "a_agent_responses", [response(body, day(day_number), minute)])

    def update_directory(day_number):
        input_files = []
        with before_each_action(lambda df: input_files.extend(df.inputFiles())):
            agents_df = platform_a.update_agent_directory(warehouse, day(day_number))
        return collect_sorted_rows(agents_df, "agent_name"), any(
            "/a_agents/" in path for path in input_files
        )

    land_profile(20, 1, "one")
    land_profile(21, 2, "two")
    assert update_directory(20) == (["one"], False)
    assert update_directory(21) == (["one", "two"], True)
    land_profile(20, 1, "one, renamed", minute=9)
    assert update_directory(22) == (["one, renamed", "two"], False)


def test_daily_rerun_ingests_late_responses(spark, tmp_path, monkeypatch):
    initial_tables = {
        "a_listings": [listing("1"), listing("2")],
        "closed_status": [],
        "places": [],
    }
    for name, rows in initial_tables.items():
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    for name in ("a_agent_responses", "b_page_responses", "b_room_responses"):
        land(tmp_path, name, [response(None, http_status=500)])
    land(tmp_path, "a_item_responses", [detail(1), detail(2)])
    warehouse = Warehouse(spark, str(tmp_path))
    ingested_dates = []

    def fake_ingest(_, run_date):
        ingested_dates.append(run_date)
        return spark.range(1)

    monkeypatch.setattr(daily.registry, "refresh_agents", lambda *_: spark.range(1))
    monkeypatch.setattr(platform_b, "ingest_snapshot", fake_ingest)
    inject_failure(monkeypatch, listings, "merge_platforms")

    def land_and_run(cell_response):
        land(tmp_path, "a_cell_responses", [cell_response])
        with pytest.raises(InterruptedError):
            daily.run_day(warehouse, RUN_DATE, "unused")
        return collect_sorted_rows(
            warehouse.listings_a(), "room_id"
        ), collect_sorted_rows(warehouse.labels(), "room_id")

    assert land_and_run(id_list_response(1)) == (["1"], ["2"])
    assert land_and_run(id_list_response(2)) == (["1", "2"], [])
    version = warehouse.by_day("a_listings")[RUN_DATE].version()
    land_and_run(id_list_response(3, ds=day(21)))
    assert warehouse.by_day("a_listings")[RUN_DATE].version() == version
    assert ingested_dates == [RUN_DATE]


def test_catch_up_skips_processed_days(warehouse_of):
    def run_catch_up(first_response):
        cell_responses = [first_response, id_list_response(1, 2, ds=day(21))]
        item_responses = [detail(1), detail(1, day(21)), detail(2, day(21))]
        lifecycle_df = platform_a.catch_up(
            warehouse_of(
                a_cell_responses=cell_responses, a_item_responses=item_responses
            )
        )
        return collect_sorted_rows(lifecycle_df, "room_id", "added_on")

    assert (
        run_catch_up(id_list_response(1))
        == [("1", day(20)), ("2", day(21))]
        == run_catch_up(response("gone"))
    )


def test_empty_initial_load_leaves_table_unchanged(warehouse_of):
    warehouse = warehouse_of(a_listings=[listing("1")])
    with pytest.raises(MissingDataError):
        platform_a.initial_load(warehouse, RUN_DATE)
    assert collect_sorted_rows(warehouse.listings_a(), "room_id") == ["1"]


def test_reloaded_serving_table_is_rescored_without_retraining(
    spark, warehouse_of, monkeypatch
):
    labels = [listing(str(n), rent=30 + n, status=int(n >= 40)) for n in range(80)]
    warehouse = warehouse_of(closed_status=labels)

    def load_and_score(*rooms):
        listings.load_serving(warehouse, create_dataframe(spark, rooms))
        prediction.predict_statuses(warehouse, RUN_DATE)
        return dict(
            collect_sorted_rows(
                listings.serving_listings(warehouse), "room_id", "status"
            )
        )

    assert load_and_score(listing("repriced", rent=35)) == {"repriced": 0}
    inject_failure(monkeypatch, prediction, "train_model")
    rescored_statuses = load_and_score(
        listing("repriced", rent=100), listing("new", rent=35)
    )
    assert rescored_statuses == {"repriced": 1, "new": 0}


def test_named_tables_reflect_successful_refreshes_across_sessions(
    spark, warehouse_of, monkeypatch
):
    snapshots = make_daily_listings("old", 18, 18, floor="1") + make_daily_listings(
        "new", 19, floor="2"
    )
    warehouse = warehouse_of(b_snapshots=snapshots)

    def query_floor_counts(session):
        return collect_sorted_rows(session.sql("SELECT * FROM listing_count_by_floor"))

    table_stats = {
        row[1]: row[2:]
        for row in named_tables.refresh_all(warehouse, day(18)).collect()
    }
    assert len(table_stats) == 9 and table_stats["latest_snapshot_b"][1:] == (
        2,
        1,
        None,
    )
    assert table_stats["listing_count_by_floor"] == ("floor,property_count", 1, None, 1)
    assert table_stats["uncertified_agent_listings"][1:] == (0, None, 0)

    new_session = spark.newSession()
    named_tables.register_published_tables(
        Warehouse(new_session, warehouse.data_dir, warehouse.root.uri)
    )
    assert query_floor_counts(new_session) == [("1층", 1)]
    assert collect_sorted_rows(new_session.table("latest_snapshot_b"), "room_id") == [
        "old",
        "old",
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure(
            patch, Table, "stage", lambda table, *_: "by_floor" in table.path.uri
        )
        named_tables.refresh_all(warehouse, day(19))
    assert query_floor_counts(spark) == [("1층", 1)]
    listings.build_analytics(warehouse)
    assert query_floor_counts(spark) == [("2층", 1)]
