"""Near-duplicate embedding detection with spherical-cap filters.

Based on Becker, Ducas, Gama and Laarhoven (2016). A filter is a direction, and a vector passes it
if their inner product exceeds a threshold. Similar vectors share many filters, while unrelated
ones share almost none. The directions are codewords of random product codes, with one subvector
per block of coordinates, so a few hundred inner products find a vector's filters among millions.
Vectors that share a filter are then compared exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import (
    list_array,
    flatten_lists,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
)
from roomlake.llm.buckets import (
    TILE_KEYS,
    find_components,
    join_components,
    assign_tiles,
    get_tile_slice_indices,
)
from roomlake.llm.frames import fingerprint, ship_library, stored
from roomlake.operators.joins import lookup_join, never_broadcast

# Lower-dimensional vectors are projected up to this size, so that caps are wide enough for
# similar vectors to collide.
_MIN_DIMENSIONS = 64
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CapFilters:
    """``codes`` independent product codes of ``block_words ** blocks`` directions each.

    A random vector passes ``passed_per_code`` filters per code on average. At a billion vectors
    per label, the defaults put a few hundred unrelated vectors in each filter. Add a block for
    larger datasets.
    """

    codes: int = 20
    blocks: int = 3
    block_words: int = 256
    passed_per_code: float = 2.0
    seed: int = 0

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter IDs) for every filter that a vector passes, sorted by row.

        A vector that passes no filter in a code is assigned that code's nearest direction.
        """
        codebooks, threshold = self.structure(unit_vectors.shape[1])
        matches = []
        for code, codebook in enumerate(codebooks):
            scores = unit_vectors @ codebook
            upper_bounds = np.cumsum(scores.max(axis=2)[::-1], axis=0)[::-1]
            required = np.minimum(threshold, upper_bounds[0] - 1e-9)
            rows = np.arange(len(unit_vectors))
            codewords = np.full(len(unit_vectors), code)
            for block in range(self.blocks):
                max_remaining = (
                    upper_bounds[block + 1, rows] if block + 1 < self.blocks else 0
                )
                viable, word_ids = np.nonzero(
                    scores[block, rows] >= (required - max_remaining)[:, None]
                )
                rows = rows[viable]
                codewords = codewords[viable] * self.block_words + word_ids
                required = required[viable] - scores[block, rows, word_ids]
            matches.append((rows, codewords))
        rows, codewords = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], codewords[order]

    def structure(self, dimensions: int) -> tuple[np.ndarray, float]:
        """Return the rotated codebooks, shaped (code, block, coordinate, word), and threshold."""
        return _build_codebooks(self, dimensions)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    filters: CapFilters = CapFilters(),
    slice_size: int = 512,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the
    smallest ID in its connected component) and ``kept`` (whether that ID is its own). Similarity
    is computed in double precision, with no false positives. At cosine 0.98 the default filters
    miss about one link in 100,000. Lower thresholds need more codes.

    Rows are never linked if the label is null, or the vector is null, empty, zero or contains null
    or non-finite values. Vectors of different lengths are not linked to each other. Duplicate rows
    are linked like any identical vectors. Rows with null IDs are linked, but non-null IDs take
    precedence as ``component_id``. Other columns are ignored, and empty input returns no rows.
    Identical vectors are deduplicated before comparison, and large buckets are split into tiles
    of about ``slice_size`` squared comparisons.
    """
    ship_library(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
        & F.exists(vector, lambda x: x != 0)
    )
    keyed_df = embeddings.select(
        "vec_id",
        F.when(is_valid, fingerprint("label", "embedding")).alias("node"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    nodes = stored(_assign_filters(keyed_df.filter("node IS NOT NULL"), filters))
    members = _build_candidate_buckets(nodes).withColumn("load", F.lit(1 / slice_size))
    tiles = lookup_join(
        assign_tiles(members.withColumn("settled", F.lit(False))), nodes, ["node"]
    )
    matches = stored(
        tiles.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _compare_tile_vectors(tile, threshold),
            "node binary, root binary, links long",
        )
    )
    link_counts = (
        matches.select("node", "links")
        .unionByName(
            nodes.filter("copies > 1").selectExpr("node", "copies - 1 AS links")
        )
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    components = find_components(matches.select("node", "root"))
    clustered = stored(join_components(keyed_df.select("vec_id", "node"), components))
    min_ids = (
        clustered.dropna().groupBy("component").agg(F.min("vec_id").alias("smallest"))
    )
    component_id = F.coalesce("smallest", "vec_id").cast("long")
    return lookup_join(
        lookup_join(clustered, link_counts, ["node"]), min_ids, ["component"]
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@lru_cache(maxsize=2)
def _build_codebooks(filters: CapFilters, dimensions: int) -> tuple[np.ndarray, float]:
    rng = np.random.default_rng([filters.seed, dimensions])
    block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / filters.blocks)
    total_dim = block_dim * filters.blocks
    codewords = rng.normal(
        size=(filters.codes, filters.blocks, block_dim, filters.block_words)
    )
    codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
        filters.blocks
    )
    rotations = np.linalg.qr(rng.normal(size=(filters.codes, total_dim, dimensions))).Q
    rotations = rotations.reshape(filters.codes, filters.blocks, block_dim, dimensions)

    cosines = np.linspace(1, -1, 20_001)
    cap_areas = np.cumsum((1 - cosines**2) ** ((total_dim - 3) / 2))
    pass_rate = filters.passed_per_code / filters.block_words**filters.blocks
    return rotations.swapaxes(2, 3) @ codewords, np.interp(
        pass_rate, cap_areas / cap_areas[-1], cosines
    )


def _normalize_vectors(values: np.ndarray, n_vectors: int) -> np.ndarray:
    vectors = values.astype(np.float64).reshape(n_vectors, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_filters(df: DataFrame, filters: CapFilters) -> DataFrame:
    """Deduplicate by vector and label, adding the ``copies`` count and matching ``filters``."""
    deduplicated = df.groupBy("node", "space", "embedding").agg(
        F.count("*").alias("copies")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["embedding"])
            lengths = np.diff(offsets)
            for length in np.unique(lengths):
                indices = np.flatnonzero(lengths == length)
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
                ):
                    unit_vectors = _normalize_vectors(
                        values[concat_ranges(offsets[chunk], lengths[chunk])],
                        len(chunk),
                    )
                    rows, codewords = filters.decode(unit_vectors)
                    space_hashes = batch["space"].to_numpy()[chunk][rows]
                    keys = mix64((space_hashes ^ codewords).view(np.uint64)).view(
                        np.int64
                    )
                    key_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
                    yield batch.take(chunk).append_column(
                        "filters", list_array(keys, key_offsets)
                    )

    schema = deduplicated.withColumn("filters", F.lit(None).cast("array<long>")).schema
    return deduplicated.mapInArrow(decode_batches, schema).drop("space")


def _build_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of filter buckets that contain more than one vector.

    Buckets with identical members are deduplicated, keeping the smallest bucket key.
    """
    members = never_broadcast(
        nodes.select("node", F.explode("filters").alias("bucket"))
    )
    set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "node")).alias(salt) for salt in ("a", "b")
    ]
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), *set_hashes)
        .filter("size > 1")
        .groupBy("a", "b")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stored(lookup_join(members, buckets, ["bucket"], "left_semi"))


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component ``root`` of each linked vector in a tile.

    To avoid double counting, a pair is counted only in the first filter that both vectors pass.
    """
    left, right = get_tile_slice_indices(tile)
    unit_vectors = _normalize_vectors(flatten_lists(tile["embedding"])[0], len(tile))
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    np.fill_diagonal(adjacency, False)
    adjacency |= adjacency.T

    filters, offsets = flatten_lists(tile["filters"])
    rows = offsets_to_row_indices(offsets)
    is_earlier = (filters < tile["bucket"][0].as_py()) & adjacency.any(axis=1)[rows]
    earlier_filters, columns = np.unique(filters[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_filters)), np.float32)
    membership[rows[is_earlier], columns] = 1
    adjacency &= membership @ membership.T == 0

    roots = np.arange(len(tile))
    while (
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ).sum() < roots.sum():
        roots = min_roots[min_roots]
    linked = np.flatnonzero(adjacency.any(axis=1))
    nodes = tile["node"]
    link_counts = adjacency[linked] @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts,
        }
    )
