import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomlake.llm import shingle_weights
from roomlake.llm.buckets import assign_tiles
from roomlake.llm.weighted_minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    draw_weighted_samples,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    equivalence_classes,
    documents,
    make_text,
    words,
)
from tests.support import collect_sorted_rows


def tf_idf_vectors(texts, idf_floor=0.0):
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    doc_freq = Counter(
        shingle for text in set(texts) for shingle in count_shingles(text)
    )
    idf = {
        shingle: 1 + math.log((1 + len(set(texts))) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    max_idf = 1 + math.log((1 + len(set(texts))) / 2)
    idf = {
        shingle: weight + idf_floor * (max_idf - weight)
        for shingle, weight in idf.items()
    }
    return [
        Counter({s: n * idf[s] for s, n in count_shingles(text).items()})
        for text in texts
    ]


def tf_idf_classes(texts, idf_floor):
    vectors = tf_idf_vectors(texts, idf_floor)

    def is_similar(i, j):
        left, right = vectors[i], vectors[j]
        return (left & right).total() >= 0.8 * (left | right).total()

    return equivalence_classes(len(texts), is_similar)


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**56, size=size)
    weights = rng.exponential(5, size)
    scaled_weights = weights * rng.choice([0.3, 1, 2.5], size)
    similarity = (
        np.minimum(weights, scaled_weights).sum()
        / np.maximum(weights, scaled_weights).sum()
    )
    reversed_input_samples = draw_weighted_samples(
        shingles[::-1].copy(), scaled_weights[::-1], 4000
    )
    collisions = (
        draw_weighted_samples(shingles, weights, 4000) == reversed_input_samples
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("most_parcels", [4, 8_192], ids=["relayed", "direct"])
def test_weights_use_exact_frequencies_on_relayed_and_direct_paths(
    spark, monkeypatch, most_parcels
):
    monkeypatch.setattr(shingle_weights, "MOST_PARCELS", most_parcels)
    texts = [
        f"{make_text(20, n % 3)} {make_text(20, -(n % 7))} {make_text(9, f'own {n}')}"
        for n in range(60)
    ]
    texts_df = documents(spark, enumerate(texts * 2)).select("text")
    vectors_df = shingle_weights.build_candidate_vectors(
        texts_df, shingle_weights.ShingleConfig(5, 60), 0, 0
    )
    expected = sorted(vector.total() for vector in tf_idf_vectors(texts))
    assert collect_sorted_rows(vectors_df, "total") == pytest.approx(expected)


def test_tiles_cover_each_unresolved_pair_once_with_bounded_size(spark):
    members = spark.range(90).selectExpr(
        "id % 2 AS bucket", "id AS node", "0.1D AS load", "id >= 50 AS settled"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members).collect():
        tiles[row.bucket, row.low_slice, row.high_slice].append(row)
    pairs = [
        tuple(sorted((left.node, right.node)))
        for (_, low, high), rows in tiles.items()
        for left, right in itertools.combinations(rows, 2)
        if {left.slice, right.slice} == {low, high}
    ]
    assert sorted(pairs) == [
        (left, right) for left in range(50) for right in range(left + 2, 90, 2)
    ]
    assert max(map(len, tiles.values())) < 30


@pytest.mark.parametrize("floor", [0.0, MinHashConfig.idf_floor])
@pytest.mark.parametrize("slice_texts", [6, 512])
def test_clusters_match_all_pairs_comparison(spark, slice_texts, floor):
    rng = random.Random(3)

    def mutate(original, num_edits):
        mutated = list(original)
        for word in words(num_edits, rng.random()):
            mutated[rng.randrange(len(mutated))] = word
        return mutated

    variants = [words(200, "family")]
    for _ in range(60):
        variants.append(mutate(rng.choice(variants), rng.randint(1, 5)))
    texts = [" ".join(variant) for variant in variants]
    texts += [
        f"{make_text(60, 'boilerplate')} {make_text(rng.randrange(25), n)}"
        for n in range(30)
    ]
    texts += [
        texts[5],
        texts[5].upper(),
        "la " * 100,
        "la " * 90,
        "la " * 50,
        "a b",
        "A  b",
        "a b c",
    ]
    rng.shuffle(texts)

    class_ids = tf_idf_classes(texts, floor)
    assert (
        3
        < len([size for size in Counter(class_ids).values() if size > 1])
        < len(set(class_ids))
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)),
        MinHashConfig(idf_floor=floor, slice_texts=slice_texts),
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, class_id, class_ids.count(class_id), n == class_id)
        for n, class_id in enumerate(class_ids)
    ]


def test_detects_large_near_duplicate_cluster_despite_low_idf(spark):
    original = make_text(204, "original")
    near_duplicates = [f"{original} {make_text(17, f'own {n}')}" for n in range(300)]
    quoting_texts = [f"{original} {make_text(70, f'comment {n}')}" for n in range(20)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(near_duplicates + quoting_texts))
    )
    assert collect_sorted_rows(clusters_df, "class_id") == [0] * 300 + list(
        range(300, 320)
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = EDGE_CASE_ROWS[3][1]
    duplicates = [
        (950, long_text + " more"),
        (None, long_text),
        (951, EDGE_CASE_ROWS[5][1].lower()),
    ]
    different_suffix = (952, f"{long_text[:100_000]} {make_text(15_000, 'end')}")
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates, different_suffix])
    )
    expected = [row for n, row in enumerate(EDGE_CASE_ROWS) if n not in (1, 2, 6)] + [
        different_suffix
    ]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
