"""Connected components and distinct neighbour counts."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.operators.joins import lookup_join, salted_join
from roomlake.operators.rows import first_per_key
from roomlake.session import materialize

# Groups are self-joined up to this size or the square root of the membership count, if larger.
MAX_SMALL_GROUP_SIZE = 16

# Number of Arrow batches a task contracts at a time: one million edges by default.
BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Map every ``node`` of a two-column edge list to its ``component``'s smallest node.

    The smallest node itself is omitted. This is the alternating star contraction of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge list never grows, long
    paths halve in every iteration, and a node's neighbours are only aggregated to their minimum.
    Edges are also contracted within each partition to reduce the number of iterations. A caller
    that knows the edge count can pass ``tasks`` to coalesce to that many partitions.
    """
    left, right = edges.columns
    contracted_edges = _contract_in_tasks(
        edges.filter(F.col(left) != F.col(right))
        .select(
            F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
        )
        .distinct(),
        tasks,
    )
    while not _is_star_forest(contracted_edges):
        contracted_edges = _contract_in_tasks(
            _small_star(_large_star(contracted_edges)), tasks
        )
    return contracted_edges.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node in each row's connected component."""
    components = connected_components(edges).toDF(node_col, "_component")
    labelled = lookup_join(df, components, [node_col])
    return labelled.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def count_distinct_neighbours(memberships: DataFrame) -> DataFrame:
    """For each ``member``, count the distinct other members that share a ``group`` with it.

    ``memberships`` has distinct rows of ``group``, ``member`` and ``group_size``. Members without
    neighbours are omitted. Members of exactly the same large groups form an equivalence class and
    share their neighbours in those groups. A class's largest group is counted by its size, and
    only classes outside it are enumerated, so a group's cost is linear rather than quadratic.
    """
    is_small = F.col("group_size") <= max(
        MAX_SMALL_GROUP_SIZE, math.isqrt(memberships.count())
    )
    small_groups = memberships.filter(is_small)
    large_groups = memberships.filter(~is_small)
    member_pairs = _join_on_group(
        small_groups, small_groups, "member", "partner"
    ).filter("member != partner")
    if large_groups.isEmpty():
        return member_pairs.groupBy("member").agg(F.count("*").alias("partner_count"))

    classes = materialize(_hash_group_sets(large_groups))
    class_groups = lookup_join(large_groups, classes, ["member"]).select(
        "class", "group", "group_size"
    )
    class_groups = materialize(class_groups.distinct())
    largest_groups = materialize(
        first_per_key(class_groups, ["class"], [F.desc("group_size"), "group"])
    )

    def exclude_largest_group(pairs: DataFrame) -> DataFrame:
        partner_groups = class_groups.selectExpr("group", "class AS partner_class")
        return lookup_join(
            lookup_join(pairs, largest_groups, ["class"]),
            partner_groups,
            partner_groups.columns,
            "left_anti",
        )

    remaining_groups = lookup_join(
        class_groups, largest_groups, ["class", "group"], "left_anti"
    )
    class_pairs = exclude_largest_group(
        _join_on_group(remaining_groups, class_groups, "class", "partner_class")
    )
    class_pairs = materialize(class_pairs.select("class", "partner_class"))
    class_sizes = classes.groupBy(F.col("class").alias("partner_class")).count()
    counts_by_class = (
        largest_groups.selectExpr("class", "group_size - 1 AS count")
        .union(
            lookup_join(class_pairs, class_sizes, ["partner_class"]).select(
                "class", "count"
            )
        )
        .groupBy("class")
        .agg(F.sum("count").alias("partners"))
    )
    large_group_counts = lookup_join(classes, counts_by_class, ["class"]).select(
        "member", "partners"
    )

    member_pairs = lookup_join(member_pairs, classes, ["member"])
    member_pairs = lookup_join(
        member_pairs, classes.toDF("partner", "partner_class"), ["partner"]
    )
    uncounted_pairs = lookup_join(
        exclude_largest_group(member_pairs),
        class_pairs,
        class_pairs.columns,
        "left_anti",
    )
    return (
        uncounted_pairs.select("member", F.lit(1).alias("partners"))
        .unionByName(large_group_counts)
        .groupBy("member")
        .agg(F.sum("partners").alias("partner_count"))
    )


def _join_on_group(
    left: DataFrame, right: DataFrame, key: str, right_alias: str
) -> DataFrame:
    right = right.select("group", F.col(key).alias(right_alias))
    return (
        salted_join(left.select("group", key), right, ["group"])
        .drop("group")
        .distinct()
    )


def _hash_group_sets(memberships: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each member's set of groups without collecting them into a list."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "group")).alias(salt) for salt in ("a", "b")
    ]
    return memberships.groupBy("member").agg(F.struct(*hashes).alias("class"))


def _contract_in_tasks(edges: DataFrame, tasks: int | None) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity."""
    chunk_size = BATCHES_IN_MEMORY

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_size)):
            endpoints = pa.chunked_array(
                [batch[column] for column in ("high", "low") for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            high, low = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                roots = root[high], root[low]
                np.minimum.at(root, np.maximum(*roots), np.minimum(*roots))
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
            )

    edges = edges.coalesce(tasks) if tasks else edges
    return materialize(edges.mapInArrow(contract_batches, edges.schema.toNullable()))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
