"""Weighted source mixing with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a tree, usually domain > language > source. The token budget is
allocated top-down by weight. A branch's shortfall is redistributed to its siblings first, and only
the remainder goes to the parent's siblings. Each leaf then samples its documents over successive
epochs, each with its own seeded order, until it reaches its quota.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlake.llm.frames import stored
from roomlake.operators.joins import broadcast_if_small, lookup_join

WILDCARD = "*"

# Each pass of the cutoff search splits a leaf's sampling hashes into 2^12 buckets.
_CELL_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a training mixture from a corpus.

    ``weights`` maps a node's path, such as ``("web", "en")``, to its weight among its siblings.
    ``WILDCARD`` matches any name, and the path with the fewest wildcards takes precedence.
    Unmatched nodes, including those with null names, have weight 1; weight 0 excludes a branch.
    ``budget`` is in tokens and defaults to the corpus size. No leaf is read more than
    ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    budget: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if min(self.budget or 0, self.max_epochs, *self.weights.values()) < 0:
            raise ValueError("weights, budget and max_epochs must not be negative")

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node given by the first ``depth`` names in column ``path``."""
        weight = F.when(F.lit(False), 1.0)
        paths = [path for path in self.weights if len(path) == depth]
        for path in sorted(paths, key=lambda path: path.count(WILDCARD)):
            is_match = F.lit(True)
            for level, name in enumerate(path):
                is_match &= (
                    F.lit(True) if name == WILDCARD else F.col("path")[level] == name
                )
            weight = weight.when(is_match, float(self.weights[path]))
        return weight.otherwise(1.0)


def count_word_tokens(text: Column | str = "text") -> Column:
    """Count the words in a text, plus one end token. Null and empty texts have one token."""
    word_count = F.regexp_count(text, F.lit(r"\S+"))
    return F.coalesce(word_count, F.lit(0)).cast("long") + 1


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Column | str],
    tokens: Column,
    mixture: Mixture,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per sampled ``document`` (as a struct) and ``epoch``, with the leaf ``quota``.

    ``levels`` define a document's path from the root, and ``keys`` are hashed to order it within
    each epoch. Documents are never truncated: the one that reaches the quota is the last sampled.
    Rows with equal keys, including nulls, are sampled together. Null or negative ``tokens`` count
    as 0, and empty input returns no rows. The documents themselves aren't shuffled unless there
    are too many leaves to broadcast, and no task sorts a whole leaf.
    """
    path = F.array(*levels).cast("array<string>")
    key_cols = [F.to_json(path).alias("leaf"), F.xxhash64(*keys).alias("identity")]
    token_counts = stored(
        docs.select(
            *key_cols, F.greatest(tokens, F.lit(0)).cast("long").alias("tokens")
        )
    )
    leaves = stored(
        token_counts.groupBy("leaf")
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
        .withColumn("path", F.from_json("leaf", "array<string>"))
    )
    quotas = broadcast_if_small(
        allocate_leaf_quotas(leaves, len(levels), mixture)
        .filter("quota > 0")
        .selectExpr(
            "to_json(path) AS leaf",
            "quota",
            "(quota - 1) DIV tokens AS last_epoch",
            "(quota - 1) % tokens + 1 AS wanted",
        )
    )
    sample_hash = F.xxhash64(F.lit(mixture.seed), "last_epoch", "identity")
    cutoffs = _find_last_epoch_cutoffs(
        token_counts,
        quotas,
        sample_hash,
        leaves.agg(F.max("documents")).first()[0] or 1,
    )
    num_epochs = F.col("last_epoch") + (sample_hash <= F.col("cell")).cast("long")
    return (
        lookup_join(
            docs.select(F.struct("*").alias("document"), *key_cols),
            cutoffs,
            ["leaf"],
            "inner",
        )
        .filter(num_epochs > 0)
        .select(
            "document",
            F.explode(F.sequence(F.lit(0), num_epochs - 1)).alias("epoch"),
            "quota",
        )
    )


def allocate_leaf_quotas(leaves: DataFrame, depth: int, mixture: Mixture) -> DataFrame:
    """Allocate a token ``quota`` to each leaf, given as a distinct ``path`` with its ``tokens``.

    Quotas are integers that sum to the budget or the leaves' total capacity, whichever is smaller.
    """
    weights = F.array(*[mixture.weight_at(level + 1) for level in range(depth)])
    capacity = F.floor(F.col("tokens") * mixture.max_epochs)
    leaves = leaves.withColumn(
        "supply", F.when(F.array_min(weights) > 0, capacity).otherwise(0)
    )
    budget = F.sum("tokens") if mixture.budget is None else F.lit(mixture.budget)
    total_quota = leaves.agg(F.least(budget, F.sum("supply"))).first()[0] or 0

    def aggregate_to_level(level: int) -> DataFrame:
        return (
            leaves.filter("supply > 0")
            .groupBy(F.slice("path", 1, level).alias("path"))
            .agg(F.sum("supply").alias("supply"), F.sum("tokens").alias("tokens"))
            .withColumn("weight", mixture.weight_at(level))
            .withColumn("parent", F.slice("path", 1, level - 1))
        )

    nodes = _allocate_sibling_quotas(
        aggregate_to_level(1).withColumn("budget", F.lit(total_quota))
    )
    for level in range(2, depth + 1):
        parent_budgets = nodes.selectExpr("path AS parent", "quota AS budget")
        nodes = _allocate_sibling_quotas(
            aggregate_to_level(level).join(parent_budgets, "parent")
        )
    return nodes.select("path", "tokens", "quota")


def _allocate_sibling_quotas(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at ``supply``."""
    sibling_window = Window.partitionBy("parent")
    capacity_asc_window = sibling_window.orderBy(
        F.col("supply") / F.col("weight"), "path"
    )
    preceding_capacity = F.sum("supply").over(capacity_asc_window) - F.col("supply")
    capacity_desc_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    rate = (F.col("budget") - preceding_capacity) / F.sum("weight").over(
        capacity_desc_window
    )
    share = F.least("supply", F.max("rate").over(sibling_window) * F.col("weight"))

    base_quota = F.floor("share")
    unallocated = F.col("budget") - F.sum(base_quota).over(sibling_window)
    remainder_window = sibling_window.orderBy(
        base_quota >= F.col("supply"), base_quota - F.col("share"), "path"
    )
    quota = base_quota + (F.row_number().over(remainder_window) <= unallocated).cast(
        "long"
    )
    return (
        children.withColumn("rate", rate)
        .withColumn("share", share)
        .withColumn("quota", quota)
    )


def _find_last_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, sample_hash: Column, max_leaf_docs: int
) -> DataFrame:
    """Find the hash cutoff (``cell``) at which each leaf's last epoch reaches ``wanted`` tokens.

    Each pass sums tokens by a longer hash prefix, within the bucket selected by the previous pass.
    """
    num_passes = math.ceil(max_leaf_docs.bit_length() / _CELL_BITS)
    cutoffs, in_bucket = quotas, F.lit(True)
    for shift in [*(64 - _CELL_BITS * i for i in range(1, num_passes)), 0]:
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("cell")
        ) - F.col("tokens")
        cutoffs = broadcast_if_small(
            lookup_join(token_counts, cutoffs, ["leaf"], "inner")
            .filter(in_bucket)
            .groupBy(*quotas.columns, F.shiftright(sample_hash, shift).alias("cell"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .filter("wanted BETWEEN 1 AND tokens")
            .drop("tokens")
        )
        in_bucket = F.shiftright(sample_hash, shift) == F.col("cell")
    return cutoffs
