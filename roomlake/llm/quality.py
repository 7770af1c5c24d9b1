"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Each task trains on one partition of the examples, and the optimiser states are averaged after every
epoch. Scoring is a sparse dot product with a fixed-size weight vector and needs no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.llm.arrays import (
    Words,
    ngram_hashes,
    offsets_to_row_indices,
    row_sums,
    mix64,
    iter_text_slices,
)
from roomlake.llm.frames import bounded_sample, ship_library, stored, sanitize_text

_SLICE_BYTES = 2**19
_EXAMPLES_PER_LEARNER = 2_000

# Byte classes for word-shape features. Punctuation maps to itself; non-ASCII counts as lowercase.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[0x80:] = _BYTE_CLASS[list(string.ascii_lowercase.encode())] = ord("a")
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASS[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled by hash."""

    max_examples: int = 50_000
    feature_bits: int = 18
    longest_ngram: int = 2
    epochs: int = 4
    max_learners: int = 8
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised feature vectors in CSR form: indices, values and row offsets.

        Features count n-grams of raw words and of word shapes. Shapes provide signal even for rare
        words by capturing capitalisation, trailing symbols and repeats of the previous word.
        """
        words = Words(texts)
        hashes, keys = words.hashes(), []
        for token_hashes in (hashes, _hash_word_shapes(words, hashes)):
            for ngram_size in range(1, self.longest_ngram + 1):
                ngrams, offsets = ngram_hashes(token_hashes, words.offsets, ngram_size)
                feature_indices = (ngrams >> (64 - self.feature_bits)).view(np.int64)
                keys.append(
                    offsets_to_row_indices(offsets) << self.feature_bits
                    | feature_indices
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_indices = keys >> self.feature_bits
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        values = np.sqrt(counts / row_sums(counts, offsets)[row_indices])
        return keys & (2**self.feature_bits - 1), values, offsets


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature, followed by the bias."""

    training: TrainingConfig
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1 based only on the full text, treating null as empty."""
        ship_library(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _SLICE_BYTES)
            return pa.array(
                np.concatenate([model_bc.value.predict(texts[rows]) for rows in slices])
            )

        return predict_quality(sanitize_text(text))

    def predict(self, texts: pa.Array) -> np.ndarray:
        indices, values, offsets = self.training.features(texts)
        return _sigmoid(
            row_sums(self.weights[indices] * values, offsets) + self.weights[-1]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the texts of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Null ids and other label values are ignored. For duplicate ids, labels are averaged and the
    text that sorts last is used. With no examples, every score is 0.5. The result doesn't depend
    on row order or partitioning.
    """
    ship_library(docs.sparkSession)
    valid_labels = stored(
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(valid_labels, training.max_examples, training.seed)
    examples = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.max("text")).alias("text"))
    )
    num_learners = min(
        training.max_learners, math.ceil(examples.count() / _EXAMPLES_PER_LEARNER)
    )
    state = np.zeros((2, 2**training.feature_bits + 1), np.float32)
    for epoch in range(training.epochs if num_learners else 0):
        state = _run_epoch(examples, state, training, epoch, num_learners)
    return QualityModel(training, training.weights(*state))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def _run_epoch(
    examples: DataFrame,
    state: np.ndarray,
    training: TrainingConfig,
    epoch: int,
    num_learners: int,
) -> np.ndarray:
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            learner_ids, starts = np.unique(batch["learner"], return_index=True)
            for learner_id, (start, end) in zip(
                learner_ids.tolist(), pairwise([*starts, len(batch)])
            ):
                if learner_id not in states:
                    states[learner_id] = state_bc.value.astype(np.float64)
                _apply_ftrl_updates(states[learner_id], batch[start:end], training)
        for learner_id, learner_state in states.items():
            yield pa.record_batch(
                {
                    "learner": [learner_id],
                    "state": [learner_state.astype("f4").tobytes()],
                }
            )

    shuffle_key = F.xxhash64(F.lit(training.seed), F.lit(epoch), "doc_id")
    results = (
        examples.withColumn("learner", F.pmod(shuffle_key, num_learners))
        .repartitionById(num_learners, F.col("learner").cast("int"))
        .sortWithinPartitions("learner", shuffle_key)
        .mapInArrow(train_partition, "learner long, state binary")
        .collect()
    )
    state_bc.destroy()
    states = [
        np.frombuffer(state_bytes, np.float32) for _, state_bytes in sorted(results)
    ]
    return np.mean(states, axis=0).reshape(state.shape)


def _apply_ftrl_updates(
    state: np.ndarray, examples: pa.RecordBatch, training: TrainingConfig
) -> None:
    """Update ``state`` in place, one example at a time."""
    all_z, all_n = state
    for rows in iter_text_slices(examples["text"], _SLICE_BYTES):
        indices, values, offsets = training.features(examples["text"][rows])
        for label, (start, end) in zip(
            examples["label"][rows].to_pylist(), pairwise(offsets)
        ):
            active = np.append(indices[start:end], -1)
            x = np.append(values[start:end], 1.0)
            z, n = all_z[active], all_n[active]
            weights = training.weights(z, n)
            gradient = (_sigmoid((weights * x).sum()) - label) * x
            all_n[active] = new_n = n + gradient**2
            all_z[active] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
            )


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    first_class = _BYTE_CLASS[words.data[words.starts]]
    last_class = _BYTE_CLASS[words.data[words.ends - 1]]
    return mix64(np.where(is_repeat[:-1], 1 << 16, first_class << 8 | last_class) + 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
