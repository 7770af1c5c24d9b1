"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Signatures use Ioffe's improved consistent weighted sampling (2010), where the probability that two
samples match equals the weighted Jaccard similarity of the texts. Texts that match in an LSH band
become candidate pairs, which are verified by exact similarity.

Common shingles are down-weighted, subject to an IDF floor. Without the floor, a large cluster of
near-duplicates would lower the weight of its shared shingles relative to its edits, so the most
heavily duplicated texts would go undetected.

Each bucket's members are first compared with a pivot, its most representative member, which
resolves large duplicate clusters in linear time. Members left outside the pivot's cluster are then
compared with the rest of the bucket in tiles, so no edge that could change a cluster is skipped.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    row_sums,
    mix64,
)
from roomlake.llm.buckets import (
    TILE_KEYS,
    find_components,
    join_components,
    assign_tiles,
    get_tile_slice_indices,
)
from roomlake.llm.frames import fingerprint, ship_library, stored, sanitize_text
from roomlake.llm.shingle_weights import ShingleConfig, build_candidate_vectors
from roomlake.operators.joins import broadcast_if_small, lookup_join, never_broadcast

# Allow for floating-point error in weight sums, so a similarity equal to the threshold passes.
_ROUNDING_TOLERANCE = 1e-12
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for weighted MinHash deduplication.

    The default bands miss 1 in 14,000 pairs at similarity 0.8, and almost none at 0.9.
    Regardless of document frequencies, the default ``idf_floor`` accepts pairs with an unweighted
    similarity of 0.85 and rejects those below 0.75. A floor of 0 gives the standard smoothed IDF.
    Each bucket slice is limited to roughly ``slice_texts`` texts or ``slice_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_floor: float = 0.75
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    slice_texts: int = 512
    slice_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept``.

    Texts are lowercased and split on ASCII whitespace; a text shorter than the shingle size forms
    a single shingle. Null, empty and blank texts are duplicates of each other. Exact duplicates
    count once toward document frequencies. Duplicate rows are preserved, and ``class_id`` is null
    only if all ids in the cluster are null. Other columns are ignored, and empty input produces
    no rows.
    """
    return _assign_clusters(docs, config).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the smallest id, with ties broken by hash."""
    is_first = F.expr("doc_id <=> first.doc_id AND node = first.node")
    duplicates = broadcast_if_small(
        _assign_clusters(docs, config)
        .filter("class_size > 1")
        .groupBy("doc_id", "node", is_first.alias("tied"))
        .count()
        .filter("NOT tied OR count > 1")
    )
    node = fingerprint(sanitize_text()).alias("node")
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", node)
    keyed_docs = lookup_join(keyed_docs, duplicates, ["doc_id", "node"])
    deduplicated = keyed_docs.filter("tied IS NULL").select("row")
    if not duplicates.filter("tied").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            keyed_docs.filter("tied").groupBy("node").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def draw_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Draw consistent weighted samples, each a hash of a shingle and its quantized log weight."""
    sample_seeds = mix64(
        np.arange(seed * num_samples + 1, (seed + 1) * num_samples + 1, dtype=np.uint64)
    )
    min_rank = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    sample_indices = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        keys = shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64)
        log_weights = np.log(weights[start : start + _SHINGLE_BATCH_SIZE]).astype(
            np.float32
        )
        u = _generate_uniforms(sample_seeds[:, None] ^ keys)
        step = -np.log(u[0] * u[1])
        scale = -np.log(u[2] * u[3])
        shift = u[4]
        level = np.floor(log_weights / step + shift)
        rank = np.log(scale) - step * (level - shift + 1)
        argmin = rank.argmin(axis=1)
        batch_samples = (
            keys[argmin]
            + level[sample_indices, argmin].astype(np.int64).view(np.uint64)
            * GOLDEN_GAMMA
        )
        samples = np.where(
            rank[sample_indices, argmin] < min_rank, batch_samples, samples
        )
        min_rank = np.minimum(min_rank, rank[sample_indices, argmin])
    return mix64(samples + sample_seeds)


def _generate_uniforms(seeds: np.ndarray) -> list[np.ndarray]:
    """Generate five uniform values in the open interval (0, 1) per seed, from 21 hash bits each."""
    hash1 = mix64(seeds)
    hash2 = mix64(hash1)
    bit_fields = (hash1, hash1 >> 21, hash1 >> 42, hash2, hash2 >> 21)
    return [
        ((f.astype(np.int32) & 2**21 - 1).astype(np.float32) + 0.5) / 2**21
        for f in bit_fields
    ]


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``doc_id`` and ``node`` for each row and its cluster's canonical row (``first``)."""
    ship_library(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    byte_length = F.octet_length("text").alias("bytes")
    doc_nodes = stored(
        texts.select("doc_id", fingerprint("text").alias("node"), byte_length)
    )
    num_texts, total_bytes = (
        doc_nodes.drop("doc_id").distinct().agg(F.count("*"), F.sum("bytes")).first()
    )

    shingle_config = ShingleConfig(config.shingle_words, num_texts, config.idf_floor)
    min_shared_ratio = config.threshold - _ROUNDING_TOLERANCE
    vectors = stored(
        build_candidate_vectors(
            texts.select("text"), shingle_config, total_bytes or 0, min_shared_ratio
        )
    )
    assignments = join_components(
        doc_nodes,
        _find_verified_components(stored(_with_band_keys(vectors, config)), config),
    )
    clusters = assignments.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "node")).alias("first"),
        F.count("*").alias("class_size"),
    )
    return lookup_join(assignments, clusters, ["component"])


def _with_band_keys(vectors: DataFrame, config: MinHashConfig) -> DataFrame:
    """Add one key per LSH band.

    Shingles unique to a text are sampled as a single shingle with their combined weight.
    """

    @F.arrow_udf("array<long>")
    def band_keys(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        (flat_shingles, offsets), (flat_weights, _) = flatten_lists(
            shingles
        ), flatten_lists(weights)
        num_samples = config.bands * config.band_samples
        samples = [
            draw_weighted_samples(
                flat_shingles[start:end],
                flat_weights[start:end],
                num_samples,
                config.seed,
            )
            for start, end in pairwise(offsets)
        ]
        bands = (
            np.reshape(samples, (-1, config.band_samples)).sum(axis=1).view(np.int64)
        )
        return list_array(bands, np.arange(len(offsets)) * config.bands)

    unique_weight = F.greatest(
        F.col("total") - F.col("shared"), F.lit(_ROUNDING_TOLERANCE)
    )
    shingles = F.array_append("shingles", F.xxhash64("node"))
    return vectors.withColumn(
        "bands", band_keys(shingles, F.array_append("weights", unique_weight))
    )


def _find_verified_components(vectors: DataFrame, config: MinHashConfig) -> DataFrame:
    """Find the connected components of verified pairs, merging buckets that share a pivot."""
    load = F.greatest(
        F.size("shingles") / config.slice_shingles, F.lit(1 / config.slice_texts)
    )
    pivot_score = F.struct(
        (F.col("shared") / F.col("total")).alias("share"), "node"
    ).alias("typical")
    banded = never_broadcast(
        vectors.select(
            "node", load.alias("load"), pivot_score, F.explode("bands").alias("band")
        )
    )
    pivots = (
        banded.groupBy("band")
        .agg(F.max("typical")["node"].alias("bucket"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = lookup_join(banded, pivots, ["band"], "inner").select(
        "bucket", "node", "load"
    )
    members = stored(members.distinct())

    def find_edges(candidates: DataFrame) -> DataFrame:
        tiles = lookup_join(
            assign_tiles(candidates), never_broadcast(vectors), ["node"]
        ).groupBy(*TILE_KEYS)
        threshold = config.threshold - _ROUNDING_TOLERANCE
        return stored(
            tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, threshold),
                "one binary, other binary",
            )
        )

    components = find_components(
        find_edges(members.withColumn("settled", F.col("node") != F.col("bucket")))
    )
    non_pivots = join_components(members.filter("node != bucket"), components, "bucket")
    non_pivots = join_components(
        non_pivots.withColumnRenamed("component", "of_pivot"), components
    )
    extra_edges = find_edges(
        stored(
            non_pivots.withColumn("settled", F.col("component") == F.col("of_pivot"))
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else find_components(components.union(extra_edges))
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of a tile's similar candidates: at most n - 1 edges for n texts."""
    (shingles, offsets), (weights, _) = flatten_lists(tile["shingles"]), flatten_lists(
        tile["weights"]
    )
    bands = flatten_lists(tile["bands"])[0].reshape(len(tile), -1)
    shared_weight = tile["shared"].to_numpy()
    total_weight = tile["total"].to_numpy()
    lengths = np.diff(offsets)
    labels = np.arange(len(tile))
    edges = []

    left, right = get_tile_slice_indices(tile)
    for i in left:
        right = right[right != i]
        candidates = right[labels[right] != labels[i]]
        # Weighted Jaccard similarity is overlap / (total_a + total_b - overlap).
        min_overlap = (
            (total_weight[i] + total_weight[candidates]) * threshold / (1 + threshold)
        )
        can_match = (
            np.minimum(shared_weight[i], shared_weight[candidates]) >= min_overlap
        )
        can_match &= (bands[candidates] == bands[i]).any(axis=1)
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        if not len(candidates):
            continue
        right_pos = concat_ranges(offsets[candidates], lengths[candidates])
        first, last = offsets[i], offsets[i + 1] - 1
        left_pos = first + shingles[first:last].searchsorted(shingles[right_pos])
        overlap = np.minimum(weights[left_pos], weights[right_pos]) * (
            shingles[left_pos] == shingles[right_pos]
        )
        matches = candidates[
            row_sums(overlap, lengths_to_offsets(lengths[candidates])) >= min_overlap
        ]
        matched_labels = np.unique(labels[matches])
        edges.extend((labels[i], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[i]

    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": tile["node"].take(src), "other": tile["node"].take(dst)})
