import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from roomlake.llm.cap_filters import CapFilters, find_near_duplicate_vectors
from tests.llm.corpus import equivalence_classes, with_colliding_columns
from tests.support import collect_sorted_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return with_colliding_columns(spark, table)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_list_decoding_returns_all_codewords_above_threshold():
    filters = CapFilters(codes=2, block_words=12, passed_per_code=5)
    vectors = unit(np.random.default_rng(0).normal(size=(40, 72)))
    directions, threshold = filters.structure(72)
    expected = set()
    for code, blocks in enumerate(directions):
        codewords = np.array(
            [sum(choice) for choice in itertools.product(*blocks.swapaxes(1, 2))]
        )
        assert np.linalg.norm(codewords, axis=1) == pytest.approx(1)
        similarities = vectors @ codewords.T
        mask = (similarities >= threshold) | (
            similarities == similarities.max(axis=1, keepdims=True)
        )
        expected |= {
            (row, code * len(codewords) + col) for row, col in zip(*np.nonzero(mask))
        }
    assert set(zip(*filters.decode(vectors))) == expected


@pytest.mark.parametrize("dimensions", [2, 64, 300])
def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_do_not(dimensions):
    rng, count = np.random.default_rng(1), 2_000
    vectors, orthogonal = map(unit, rng.normal(size=(2, count, dimensions)))
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    assignments = [
        set(zip(*CapFilters().decode(batch)))
        for batch in (
            vectors,
            0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal,
            orthogonal,
        )
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 0.999 * count
    assert len(assignments[0] & assignments[2]) <= 0.001 * count


@pytest.mark.parametrize("slice_size", [16, 512])
def test_neighbour_counts_and_components_match_brute_force(spark, slice_size):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 32))
    cluster = centres[0] + rng.normal(scale=0.14, size=(70, 32))
    chain = centres[1] + np.cumsum(rng.normal(scale=0.15, size=(20, 32)), axis=0)
    vectors = np.vstack(
        [centres, cluster, chain, cluster[:5], cluster[:5], 3 * chain[:2]]
    ).astype("f4")
    labels = rng.choice([0, 0, 0, 1], len(vectors))

    unit_vectors = unit(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = equivalence_classes(len(vectors), lambda i, j: adjacency[i, j])
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows), slice_size=slice_size)
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, component, component == vec_id)
        for vec_id, component in enumerate(components)
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (None, [1e-40, 2e-40], 1),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows + duplicates))
    ) == [
        *[(row[0], 0, row[0], True) for row in rows],
        *[(row[0], 3, 30, row[0] == 30) for row in duplicates],
    ]
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
