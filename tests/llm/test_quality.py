import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomlake.llm import quality
from roomlake.llm.quality import (
    TrainingConfig,
    filter_by_quality_score,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text, words
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def example(number):
    """Return a (text, label) pair. Every third text is deliberately corrupted."""
    tokens = words(60, number)
    corrupted = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:5] + [tokens[5]] * 50),
    ]
    return (
        (" ".join(tokens), 1)
        if number % 3
        else (random.Random(number).choice(corrupted), 0)
    )


def test_weights_match_reference_ftrl_update(spark):
    texts, targets = zip(*map(example, range(12)))
    config = TrainingConfig(
        epochs=2, feature_bits=10, l1=0.05, l2=0.3, alpha=0.5, beta=1.0
    )
    docs = documents(spark, enumerate(texts))
    model = train_quality_model(
        docs, labels(spark, enumerate(targets)), training=config
    )

    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        if abs(z[i]) <= 0.05:
            return 0.0
        return -(z[i] - math.copysign(0.05, z[i])) / (
            (1.0 + math.sqrt(n[i])) / 0.5 + 0.3
        )

    for epoch in range(2):
        for row in docs.orderBy(F.xxhash64(F.lit(0), F.lit(epoch), "doc_id")).collect():
            indices, values, _ = config.features(pa.array([row.text]))
            x = dict(zip(indices, values)) | {1024: 1.0}
            error = (
                1 / (1 + math.exp(-sum(weight(i) * x[i] for i in x)))
                - targets[row.doc_id]
            )
            for i in x:
                g = error * x[i]
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.5 * weight(
                    i
                )
                n[i] += g * g
    assert model.weights == pytest.approx([weight(i) for i in range(1025)], abs=1e-5)
    assert 0 < np.count_nonzero(model.weights) < 1025


def test_averaged_model_classifies_unseen_texts_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_LEARNER", 50)
    texts, targets = zip(*map(example, range(400)))
    train_labels = labels(spark, enumerate(targets[:300]))
    config = TrainingConfig(max_examples=150)
    model, repartitioned_model = (
        train_quality_model(
            documents(spark, enumerate(texts), partitions),
            train_labels,
            training=config,
        )
        for partitions in (1, 5)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    filtered_df = filter_by_quality_score(
        documents(spark, list(enumerate(texts))[300:]), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        doc_id for doc_id in range(300, 400) if targets[doc_id]
    ]

    prefix = make_text(300, "start")
    clean_score, spam_score = model.predict(
        pa.array([prefix, prefix + " spam" * 5_000])
    )
    assert clean_score > 0.5 > spam_score


def test_scoring_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    label_rows = [
        (901, 0),
        (904, 1),
        (906, 1),
        (906, 0),
        (907, 1),
        (902, None),
        (None, 1),
        (5, 1),
        (903, 7),
    ]
    model = train_quality_model(docs, labels(spark, label_rows))
    scores = docs.select("doc_id", model.score(spark)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert (
        dict(scores)[901]
        == dict(scores)[902]
        == dict(scores)[903]
        < 0.5
        < dict(scores)[904]
    )


def test_keeps_all_documents_without_training_examples(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        filter_by_quality_score(docs, train_quality_model(docs, labels(spark, [])))
    ) == collect_sorted_rows(docs)
    assert (
        filter_by_quality_score(
            empty_df, train_quality_model(empty_df, labels(spark, [(1, 1)]))
        ).count()
        == 0
    )
