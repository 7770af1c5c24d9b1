from pathlib import Path

from roomlake.jobs import listings, quality
from tests.support import (
    day,
    create_dataframe,
    id_list_response,
    listing,
    response,
    collect_sorted_rows,
)


def test_merge_keeps_lexicographically_smallest_id_then_normalizes(warehouse_of):
    warehouse = warehouse_of(
        a_listings=[
            listing("9", address="마포구 1,2"),
            listing("10", address="마포구 1,2", title="밝은,\n방", direction="SE"),
        ],
        b_snapshots=[
            listing("b1", address="마포구 1,2"),
            listing("b2", address="마포구 1 2", direction="서향"),
            listing("b3", ds=day(18)),
        ],
    )
    merged_df = listings.merge_platforms(warehouse)
    assert collect_sorted_rows(
        merged_df, "room_id", "address", "title", "direction"
    ) == [
        ("10", "마포구 1 2", "밝은.. 방", "남동"),
        ("b2", "마포구 1 2", None, ""),
    ]


def test_status_batches_update_only_matching_rooms_and_reset_on_reload(
    spark, warehouse_of
):
    warehouse = warehouse_of(a_listings=[listing("1"), listing("2"), listing("3")])
    listings.merge_platforms(warehouse)
    original_rows = collect_sorted_rows(
        listings.publish_serving(warehouse).drop("status")
    )

    first_batch = [
        listing("1", status=1),
        listing("2", status=1),
        listing("unserved", status=1),
    ]
    second_batch = [
        listing("2", status=1, ds=day(1)),
        listing("2", status=1),
        listing("2", status=0),
    ]
    for batch in (first_batch, second_batch, second_batch):
        serving_df = listings.apply_statuses(
            warehouse, create_dataframe(spark, batch, "closed_status")
        )
    assert collect_sorted_rows(serving_df, "room_id", "status") == [
        ("1", 1),
        ("2", 0),
        ("3", None),
    ]
    assert collect_sorted_rows(serving_df.drop("status")) == original_rows

    warehouse = warehouse_of(a_listings=[listing("2")])
    listings.merge_platforms(warehouse)
    assert collect_sorted_rows(
        listings.publish_serving(warehouse), "room_id", "status"
    ) == [("2", None)]


def test_quarantine_keeps_response_body_and_partitions_by_source_and_date(warehouse_of):
    # Synthetic response with a truncated JSON body.
    truncated_response = response('{"items":[{"itemId":1}')
    warehouse = warehouse_of(
        a_cell_responses=[truncated_response, truncated_response, id_list_response()],
        place_responses=[response(None, http_status=None)],
    )
    quarantined_df = quality.quarantine_responses(warehouse)
    assert collect_sorted_rows(quarantined_df, "reason", "body", "recovered") == [
        ("malformed", truncated_response["body"], True),
        ("no_answer", None, False),
    ]
    quarantine_dir = Path(warehouse.table("quarantine/responses").location())
    assert (quarantine_dir / "source=a_cell_responses" / "ds=2024-08-20").is_dir()


def test_invalid_listings_are_stored_with_rule_violations(warehouse_of):
    rooms = [
        listing("1"),
        listing("2", area=float("nan"), floor="층" * 17),
        listing("3", rent=-1),
    ]
    warehouse = warehouse_of(a_listings=rooms)
    assert quality.validate_listings(warehouse).count() == 12
    invalid_df = warehouse.table("invalid_rows/a_listings").read()
    assert collect_sorted_rows(invalid_df, "room_id", "broken_rules") == [
        ("2", ["too_long", "bad_area"]),
        ("3", ["bad_price"]),
    ]
