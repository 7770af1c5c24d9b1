"""Cluster candidate buckets without materializing pairs or loading a large bucket in one task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.operators.graph import connected_components
from roomlake.operators.joins import lookup_join, never_broadcast

TILE_KEYS = ("bucket", "low_slice", "high_slice")

_LINKS_PER_TASK = 500_000


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign bucket members to bounded-size tiles that cover each pair in the bucket once.

    Each member has a ``bucket``, a ``node``, a ``load`` (its fraction of a slice's capacity) and a
    ``settled`` flag. Pairs of settled members are skipped. Members are hash-partitioned into
    slices. A tile, keyed by ``TILE_KEYS``, pairs one slice with another or with itself.
    """
    is_open = ~F.col("settled")
    bucket_sizes = members.groupBy("bucket").agg(
        F.count_if(is_open).alias("open_members"),
        F.expr(
            "ceil(sum(CAST(if(settled, 0, load) AS decimal(18, 6)))) AS open_slices"
        ),
        F.expr(
            "ceil(sum(CAST(if(settled, load, 0) AS decimal(18, 6)))) AS settled_slices"
        ),
    )
    n_open = F.col("open_slices").cast("long")
    n_settled = F.col("settled_slices").cast("long")
    node_hash = F.xxhash64("node")
    slice_id = F.col("slice")
    partner_slices = F.sequence(
        F.lit(0), F.when(is_open, n_open + n_settled).otherwise(n_open) - 1
    )
    return never_broadcast(
        lookup_join(
            members, bucket_sizes.filter("open_members > 0"), ["bucket"], "inner"
        )
        .withColumn(
            "slice",
            F.when(is_open, F.pmod(node_hash, n_open)).otherwise(
                n_open + F.pmod(node_hash, n_settled)
            ),
        )
        .withColumn("partner", F.explode(partner_slices))
        .filter("partner != slice OR open_members > 1")
        .select(
            "bucket",
            F.least(slice_id, "partner").alias("low_slice"),
            F.greatest(slice_id, "partner").alias("high_slice"),
            "slice",
            "node",
        )
    )


def get_tile_slice_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two slices (equal if a slice is paired with itself)."""
    slice_ids = tile["slice"].to_numpy()
    low, high = (
        np.flatnonzero(slice_ids == tile[key][0].as_py()) for key in TILE_KEYS[1:]
    )
    return low, high


def find_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-root ``node`` in a materialized edge list."""
    return connected_components(
        edges, tasks=max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    )


def join_components(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Join each row to its ``component`` on ``node_col``, defaulting to the node itself."""
    joined = lookup_join(df, components.toDF(node_col, "component"), [node_col])
    return joined.withColumn("component", F.coalesce("component", node_col))
