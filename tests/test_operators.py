"""Test generic operators against brute-force results, with hot keys spanning many partitions."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomlake.errors import MissingDataError
from roomlake.operators import graph, joins, ranking, sampling
from roomlake.schemas import BIGINT, DATE, STRING, record
from tests.support import (
    day,
    create_dataframe,
    collect_sorted_rows,
    override_spark_conf,
)

KEY_VALUE_SCHEMA = record(key=STRING, value=BIGINT)


@pytest.fixture
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, no_coalesce_conf):
        yield


def create_key_value_df(spark, pairs):
    return create_dataframe(
        spark, [{"key": key, "value": value} for key, value in pairs], KEY_VALUE_SCHEMA
    )


@pytest.mark.parametrize("task_values", [100, 10_000])
def test_quantiles_for_groups_above_and_below_task_limit(
    spark, many_partitions, monkeypatch, task_values
):
    monkeypatch.setattr(ranking, "TASK_VALUES", task_values)
    rng = random.Random(1)
    keys = ["hot"] * 900 + [None] * 200 + [str(rng.randrange(40)) for _ in range(300)]
    pairs = [(key, rng.randrange(-50, 400)) for key in keys]
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)

    df = create_key_value_df(spark, [*pairs, ("hot", None)])
    ranked_df = ranking.rank_distinct_values(df, ["key"], {"v": F.col("value")})
    quantiles_df = ranked_df.groupBy("key").agg(
        ranking.median("v"), ranking.quantile(9, 10)
    )
    assert {key: (median, p90) for key, median, p90 in quantiles_df.collect()} == {
        key: (statistics.median(values), sorted(values)[(9 * len(values) - 1) // 10])
        for key, values in groups.items()
    }
    counts_df = df.groupBy("key", "value").count()
    summary_df = ranking.summarize(
        counts_df, ["key"], [F.max("value")], {"v": F.col("value")}, "count"
    )
    assert {
        key: (maximum, median) for key, maximum, median in summary_df.collect()
    } == {
        key: (max(values), statistics.median(values)) for key, values in groups.items()
    }


def test_running_total_numbers_all_rows_in_order(spark, many_partitions):
    values = random.Random(2).sample(range(10_000), 700)
    df = create_key_value_df(spark, [("", value) for value in values])
    numbered_df = ranking.with_running_total(df, [F.desc("value")])
    assert collect_sorted_rows(numbered_df, "preceding", "value", "total") == [
        (index, value, 700) for index, value in enumerate(sorted(values, reverse=True))
    ]


def test_lookup_join_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_spark_conf(spark, skew_join_conf):
        skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, NULL, id) key", "hash(id) v"
        )
        joined_df = joins.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        result_df = joined_df.agg(F.max("count"), F.count("count"), F.max("v"))
        assert result_df.collect()[0][:2] == (30_000, 90_000)
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_each_pair_once_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    pairs = [("hot", n // 2) for n in range(200)] + [
        ("cold", 1),
        ("cold", 2),
        (None, 3),
    ]
    df = create_key_value_df(spark, pairs)
    joined_df = joins.salted_join(df, df.toDF("key", "other"), ["key"])
    assert collect_sorted_rows(joined_df) == sorted(
        (key, value, right_value)
        for key, value in pairs
        for right_key, right_value in pairs
        if key and key == right_key
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_broadcast_hint_requires_measured_size_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert (
        joins.choose_join_hint(create_key_value_df(spark, [("a", 1), (None, 2)]))
        == "broadcast"
    )
    assert (
        joins.choose_join_hint(create_key_value_df(spark, [("a", 1)] * 100)) == "merge"
    )
    assert (
        joins.choose_join_hint(create_key_value_df(spark, [("a" * 2_000, 1)]))
        == "merge"
    )
    with pytest.raises(TypeError):
        joins.choose_join_hint(spark.range(1).select(F.array("id")))


def test_as_of_join_ignores_future_versions(spark):
    schema = record(key=STRING, ds=DATE, name=STRING)
    versions = [
        {"key": "a", "ds": day(n), "name": name} for n, name in [(2, "old"), (5, "new")]
    ]
    df = create_dataframe(
        spark, [{"key": "a", "ds": day(n)} for n in (1, 2, 4, 5, 9)], schema
    ).drop("name")
    joined_df = joins.as_of_join(
        df, create_dataframe(spark, versions, schema), ["key"], "ds"
    )
    assert [name for _, name in collect_sorted_rows(joined_df, "ds", "name")] == [
        None,
        "old",
        "old",
        "new",
        "new",
    ]


def test_connected_components_handles_long_chain_star_and_cycle(spark, many_partitions):
    chain = random.Random(3).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *[(2000, n) for n in range(1000, 1500)]]
    edges += [(3001, 3002), (3002, 3003), (3003, 3001), (3002, 3001), (4000, 4000)]
    edges_df = create_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], record(a=BIGINT, b=BIGINT)
    )
    assert dict(graph.connected_components(edges_df).collect()) == (
        dict.fromkeys(range(1, 400), 0)
        | dict.fromkeys([*range(1001, 1500), 2000], 1000)
        | {3002: 3001, 3003: 3001}
    )


def test_distinct_neighbour_counts_with_overlapping_large_groups(spark):
    rng = random.Random(4)
    groups = [
        set(rng.sample(range(300), size)) for size in [120, 100, 40, 17, 16, *[3] * 150]
    ]
    memberships = [
        {"group": group_id, "member": member, "group_size": len(members)}
        for group_id, members in enumerate(groups)
        for member in members
    ]
    schema = record(group=BIGINT, member=BIGINT, group_size=BIGINT)
    assert dict(
        graph.count_distinct_neighbours(
            create_dataframe(spark, memberships, schema)
        ).collect()
    ) == {
        member: len(set().union(*[members for members in groups if member in members]))
        - 1
        for member in set().union(*groups)
    }


def test_undersampling_is_exact_unbiased_for_duplicates_and_order_independent(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 64)
    pairs = [("many", n) for n in range(2000)] + [("many", None)] * 1000
    pairs += [("few", n // 2) for n in range(900)]

    def collect_sample(pairs, seed):
        randomized_df = sampling.with_random_draws(
            create_key_value_df(spark, pairs), seed
        )
        return collect_sorted_rows(
            sampling.undersample(randomized_df, "key", ["many", "few"]), "key", "value"
        )

    rows = collect_sample(pairs, 42)
    assert Counter(key for key, _ in rows) == {"many": 900, "few": 900}
    assert not Counter(rows) - Counter(pairs)
    assert rows.count(("many", None)) / 900 == pytest.approx(
        1 / 3, abs=2 / math.sqrt(900)
    )
    assert rows == collect_sample(pairs[::-1], 42) != collect_sample(pairs, 43)


def test_undersampling_requires_every_class(spark):
    randomized_df = sampling.with_random_draws(
        create_key_value_df(spark, [("many", 1)]), 42
    )
    with pytest.raises(MissingDataError, match="few"):
        sampling.undersample(randomized_df, "key", ["many", "few"])


@pytest.mark.parametrize(
    ("size", "tested"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (4001, 801)]
)
def test_split_holds_out_twenty_percent_rounded_up(spark, size, tested):
    randomized_df = sampling.with_random_draws(
        create_key_value_df(spark, [("same", 1)] * size), 42
    )
    split_labels = collect_sorted_rows(sampling.split_rows(randomized_df, 20), "split")
    assert split_labels == ["test"] * tested + ["train"] * (size - tested)


def test_split_after_undersampling_preserves_class_balance(spark):
    pairs = [("many", n) for n in range(5000)] + [("few", n) for n in range(1000)]
    randomized_df = sampling.with_random_draws(create_key_value_df(spark, pairs), 42)
    split_df = sampling.split_rows(
        sampling.undersample(randomized_df, "key", ["many", "few"]), 20
    )
    test_labels = collect_sorted_rows(split_df.filter("split = 'test'"), "key")
    assert test_labels.count("few") / 400 == pytest.approx(0.5, abs=2 / math.sqrt(400))
