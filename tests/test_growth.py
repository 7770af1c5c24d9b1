"""Check that joined row counts scale roughly linearly and wide tables are shuffled once."""

import pytest
from pyspark.sql import functions as F

from roomlake.operators.graph import count_distinct_neighbours
from roomlake.plans.agents.near_matches import near_matches
from roomlake.plans.duplicates import same_room
from roomlake.plans.history import changes, snapshots
from roomlake.plans.search.matching import matching_pairs
from roomlake.sources.inputs import read_input
from tests.support import (
    METRES_PER_DEGREE,
    assert_same_rows,
    create_dataframe,
    count_join_and_generator_rows,
    listing,
    get_executed_plan,
    override_spark_conf,
    fetch_sql_rows,
)


def one_hot_offer_among_overlapping_ones(spark, size):
    group_sizes_expr = (
        f"map(0, {size}, 1 + 2 * (id DIV 20), 20, 2 + 2 * (id % {size // 20}), 20)"
    )
    memberships_df = spark.range(size).selectExpr(
        "id AS member", f"explode({group_sizes_expr}) AS (group, group_size)"
    )
    return count_distinct_neighbours(memberships_df)


def searches_that_nothing_fits(spark, size):
    common_columns = ["'가람동' AS word", "DATE '2024-08-20' AS ds"]
    requests_df = spark.range(size).selectExpr(
        *common_columns,
        "id AS request_id",
        "9000L AS max_deposit",
        "id % 50 AS max_rent",
        "0 AS needs",
    )
    rooms_df = spark.range(size).selectExpr(
        *common_columns,
        "id AS room_id",
        "id AS deposit",
        "50 + id AS rent",
        "0 AS traits",
    )
    return matching_pairs(requests_df, rooms_df, "ds")


def crowds_whose_boxes_touch(spark, size):
    """Cluster two room groups whose cross-group pairs can match on distance or area, never both."""
    north_offset_expr = f"id % 2 * 104 + 20 * id / {size}"
    area_expr = f"20.9 + id % 2 * 1.08 - 0.8 * id / {size}"
    return same_room.clusters(
        spark.range(size).selectExpr(
            "CAST(id AS string) AS room_id",
            "'1' AS registration_number",
            "'3' AS floor",
            "1000L AS deposit",
            "50L AS rent",
            f"CAST({area_expr} AS float) AS area",
            f"CAST(37.5002 + ({north_offset_expr}) / {METRES_PER_DEGREE} AS float) AS latitude",
            "127F AS longitude",
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        one_hot_offer_among_overlapping_ones,
        searches_that_nothing_fits,
        crowds_whose_boxes_touch,
    ],
)
def test_joined_row_count_scales_linearly_with_input_size(spark, query):
    # Keep filters out of the joins and empty stages in the plan so rejected pairs are counted too.
    pushdown_rule = "org.apache.spark.sql.catalyst.optimizer.PushDownPredicates"
    spark.conf.set("spark.sql.optimizer.excludedRules", pushdown_rule)
    try:
        with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
            small_count, large_count = (
                count_join_and_generator_rows(lambda: query(spark, size))
                for size in (1_000, 2_000)
            )
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert large_count < 2.4 * small_count


def test_near_matches_skips_pattern_expansion_for_oversized_names(spark):
    agent_fields = {"registration_number": "1-1", "agent_name": "가" * 10_000}
    registry_df = create_dataframe(
        spark, [{"registration_number": "11", "agent_name": "가나"}], "agent_registry"
    )
    assert (
        count_join_and_generator_rows(
            lambda: near_matches(
                create_dataframe(spark, [listing("1", **agent_fields)]), registry_df
            )
        )
        < 100
    )


def test_change_feed_shuffles_snapshots_once(spark, awkward_dir):
    snapshots_df = read_input(spark, awkward_dir, "b_snapshots")
    assert get_executed_plan(changes.change_feed(snapshots_df)).count("Exchange") == 1


def test_preaggregating_hot_keys_preserves_change_feed(spark, awkward_dir, monkeypatch):
    snapshots_df = read_input(spark, awkward_dir, "b_snapshots")
    median_row_count = (
        snapshots_df.groupBy("room_id").count().agg(F.median("count")).first()[0]
    )
    monkeypatch.setattr(snapshots, "HOT_ROOM_ROWS", median_row_count)
    expected = fetch_sql_rows(awkward_dir, "snapshot_change_feed")
    assert_same_rows(changes.change_feed(snapshots_df).collect(), expected)
