"""Evaluate multiple tree depths from a single fitted forest.

Trees are built level by level, so truncating a deep forest gives the shallower forest for the same
data and seed. One traversal of the deep trees therefore yields a row's prediction at every depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.session import new_scratch_dir
from roomlake.sources.paths import StoragePath
from roomlake.vocabulary import CLOSED, UNCLOSED


@dataclass(frozen=True)
class _Tree:
    """A tree as arrays indexed by node ID. The root is 0, and a leaf has itself as both children."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_counts: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The IDs of the internal nodes, grouped by depth."""
        levels, nodes = [], np.array([0])
        while len(nodes := nodes[self.children[nodes, 0] != nodes]):
            levels.append(nodes)
            nodes = self.children[nodes].ravel()
        return levels

    def votes(self, depth: int) -> np.ndarray:
        """Return the class probabilities for each leaf's rows with the tree truncated at ``depth``.

        As in Spark's post-fit pruning, sibling leaves predicting the same class are merged into
        their parent.
        """
        majority_class = self.class_counts.argmax(axis=1)
        is_split = np.zeros(len(majority_class), bool)
        for nodes in reversed(self.levels[:depth]):
            left, right = self.children[nodes].T
            is_split[nodes] = (
                is_split[left]
                | is_split[right]
                | (majority_class[left] != majority_class[right])
            )

        probabilities = self.class_counts / np.maximum(
            self.class_counts.sum(axis=1, keepdims=True), 1
        )
        for nodes in self.levels:
            pruned_nodes = nodes[~is_split[nodes]]
            probabilities[self.children[pruned_nodes]] = probabilities[
                pruned_nodes, None
            ]
        return probabilities


def count_correct_by_depth(
    model: RandomForestClassificationModel,
    features_df: DataFrame,
    depths: Sequence[int],
) -> dict[int, int]:
    """Count the correct predictions of a ``forest.fit`` model truncated at each depth."""
    spark = features_df.sparkSession
    tree_arrays = []
    for tree in _extract_trees(spark, model):
        votes = np.stack([tree.votes(depth) for depth in depths], axis=1)
        tree_arrays.append(
            (len(tree.levels), tree.feature, tree.threshold, tree.children, votes)
        )
    broadcast_trees = spark.sparkContext.broadcast(tree_arrays)

    # The closure references only plain arrays, so executors don't need this package installed.
    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = batch["inputs"].flatten().to_numpy()
            row_offsets = np.arange(0, len(inputs), len(inputs) // len(batch))
            vote_totals = 0
            for height, feature, threshold, children, votes in broadcast_trees.value:
                nodes = np.zeros_like(row_offsets)
                for _ in range(height):
                    goes_right = inputs.take(
                        row_offsets + feature.take(nodes)
                    ) > threshold.take(nodes)
                    nodes = children.take(2 * nodes + goes_right)
                vote_totals += votes.take(nodes, axis=0)
            predicted = np.where(
                vote_totals[..., CLOSED] / vote_totals.sum(axis=2) >= 0.5,
                CLOSED,
                UNCLOSED,
            )
            correct_counts = (predicted == batch["status"].to_numpy()[:, None]).sum(
                axis=0
            )
            yield pa.record_batch({"depth": list(depths), "correct": correct_counts})

    input_df = features_df.select(
        vector_to_array(F.col("features")).alias("inputs"), "status"
    )
    counts_df = input_df.mapInArrow(count_correct, "depth bigint, correct bigint")
    try:
        return dict.fromkeys(depths, 0) | dict(
            counts_df.groupBy("depth").sum("correct").collect()
        )
    finally:
        broadcast_trees.destroy()


def _extract_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[_Tree]:
    """Extract the trees from a model trained on numeric features.

    The model is saved first because only its persisted format exposes the nodes as a table.
    """
    with StoragePath(spark, new_scratch_dir(spark)).staging() as staging:
        model_path = staging / "forest"
        model.save(model_path.uri)
        nodes = (
            spark.read.parquet((model_path / "data").uri)
            .select("treeID", "nodeData.*")
            .selectExpr(
                "treeID",
                "id",
                "bigint(greatest(split.featureIndex, 0)) AS feature",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
                "bigint(greatest(leftChild, id)) AS left_child",
                "bigint(greatest(rightChild, id)) AS right_child",
                "impurityStats[0] AS first_class",
                "impurityStats[1] AS second_class",
            )
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
        )
    _, node_ids, feature, threshold, left, right, *class_counts = (
        c.to_numpy() for c in nodes.columns
    )
    arrays = (
        feature,
        threshold,
        np.column_stack([left, right]),
        np.column_stack(class_counts),
    )
    tree_boundaries = np.flatnonzero(node_ids == 0)[1:]
    return [
        _Tree(*parts)
        for parts in zip(*(np.split(array, tree_boundaries) for array in arrays))
    ]
