"""Check that tables that grow with the market are not broadcast based on a size estimate."""

from pathlib import Path

from roomlake.jobs import platform_a, quality
from roomlake.operators import joins
from roomlake.plans.feeds.platform_b import with_lookups
from roomlake.plans.feeds.queries import calls_to_repeat
from tests.support import (
    RUN_DATE,
    before_each_action,
    id_list_response,
    listing,
    get_executed_plan,
    response,
    collect_sorted_rows,
    override_spark_conf,
)


def run_and_capture_plans(job):
    plans = []
    with before_each_action(lambda df: plans.append(get_executed_plan(df))):
        result = job()
    return result, "".join(plans)


def test_successful_calls_are_not_broadcast(spark, data_of):
    responses = [id_list_response(1, cell=str(n)) for n in range(50)]
    responses += [response(None, http_status=500, cell=cell) for cell in ("7", "lost")]
    retries_df = calls_to_repeat(spark, data_of(a_cell_responses=responses))
    assert "Broadcast" not in get_executed_plan(retries_df)
    assert collect_sorted_rows(retries_df, "request", "attempts") == [
        ('{"cell":"lost"}', 1)
    ]


def test_quarantine_write_avoids_broadcast_and_small_files(spark, warehouse_of):
    responses = [response(None, http_status=500, cell=str(n)) for n in range(40)]
    warehouse = warehouse_of(
        a_cell_responses=[*responses, id_list_response(1, cell="7")]
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        failures, plans = run_and_capture_plans(
            lambda: quality.quarantine_responses(warehouse)
        )
    assert "Broadcast" not in plans
    assert collect_sorted_rows(failures, "recovered") == [False] * 39 + [True]
    table_path = Path(warehouse.table("quarantine/responses").location())
    assert len(list(table_path.rglob("*.parquet"))) == 1


def test_large_id_lists_and_existing_labels_are_not_broadcast(
    warehouse_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    warehouse = warehouse_of(
        a_listings=[listing("1"), listing("99")],
        a_cell_responses=[id_list_response(*range(50))],
        closed_status=[listing("98")],
    )
    labels, plans = run_and_capture_plans(
        lambda: platform_a.sync_labels(warehouse, RUN_DATE)
    )
    assert "Broadcast" not in plans
    assert collect_sorted_rows(labels, "room_id", "status") == [("99", 0)]


def test_room_lookups_are_not_broadcast(warehouse_of):
    warehouse = warehouse_of(
        b_snapshots=[listing("1", ds=RUN_DATE), listing("2", ds=RUN_DATE)],
        b_room_responses=[response({"address": "가람동"})],
    )
    rooms = warehouse.input("b_snapshots").select("ds", "room_id")
    enriched_df = with_lookups(rooms, warehouse.input("b_room_responses"))
    assert "Broadcast" not in get_executed_plan(enriched_df)
    assert collect_sorted_rows(enriched_df, "room_id", "address") == [
        ("1", "가람동"),
        ("2", None),
    ]
