"""Licence detection with a paragraph classifier, scored using only DataFrame operations.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a
licence family or 'unknown'. It is trained on corrupted copies of the notice templates, with a
bounded corpus sample as background, and calibrated on held-out examples. A prediction is confirmed
if the paragraph also contains most of a template of the predicted family. N-grams shared by many
families are down-weighted in that match.

Scoring joins the corpus n-grams with the model vocabulary. Only paragraphs with a match are
shuffled, as a few feature indices. For the rest, the logits equal the bias, which predicts
'unknown'.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.llm.frames import bounded_sample, sanitize_text
from roomlake.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from roomlake.operators.joins import lookup_join, never_broadcast

UNKNOWN = "unknown"

# A line break ends a paragraph after a sentence or before a blank line, but not in wrapped prose.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
_WORD_PATTERN = r"[a-z0-9\xC0-\x{1FFF}\x{3040}-\x{D7FF}]++"

_EXAMPLES_PER_NOTICE = 32
# A corrupted notice is relabelled 'unknown' if its weighted template match falls below this.
_MIN_RECOGNISABLE_SHARE = 0.4
_TRAINING_STEPS = 300
_L1_PENALTY = 5e-5


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier.

    ``weights`` has one row per feature plus a final bias row, and one column per family.
    ``ngrams`` holds the feature hashes, and ``rarity`` is the inverse of the number of families
    that use each feature. ``templates`` holds the feature indices of each family's templates; the
    first family is 'unknown' and has none.
    """

    families: list[str]
    ngrams: list[int]
    weights: np.ndarray
    rarity: np.ndarray
    templates: list[list[list[int]]]


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background_docs: int = 200,
    max_background_paragraphs: int = 1_000,
    seed: int = 0,
) -> LicenceModel:
    """Fit and calibrate a model, using a bounded sample of ``docs`` as background text."""
    families = [UNKNOWN, *templates]
    notices = [(0, text) for text in hard_negatives]
    notices += [
        (families.index(name), text) for name in templates for text in templates[name]
    ]
    notices_df = _listed(
        docs.sparkSession, [text for _, text in notices], "string", "paragraph"
    )
    ngram_rows = _explode_ngram_hashes(notices_df).select("number", "ngram").collect()
    ngrams = sorted({ngram for _, ngram in ngram_rows})
    features = np.zeros((len(notices), len(ngrams)), bool)
    for index, ngram in ngram_rows:
        features[index, ngrams.index(ngram)] = True
    labels = np.array([label for label, _ in notices])

    sample = bounded_sample(docs.select("doc_id", "text"), max_background_docs, seed)
    background_rows = (
        _extract_paragraph_features(sample, ngrams)
        .orderBy("content")
        .take(max_background_paragraphs)
    )
    background = np.zeros(
        (len(background_rows) + _EXAMPLES_PER_NOTICE, len(ngrams)), bool
    )
    for index, row in enumerate(background_rows):
        background[index, row.features] = True

    rarity = 1 / sum(
        features[labels == family].any(axis=0) for family in range(len(families))
    )
    match_weights = features * rarity / (features @ rarity)[:, None]
    background = background[
        (background @ match_weights[labels > 0].T < _MIN_RECOGNISABLE_SHARE).all(axis=1)
    ]
    rng = np.random.default_rng(seed)
    weights = _fit(
        *_generate_examples(match_weights, labels, background[::2], rng), len(families)
    )
    weights = _calibrate(
        weights, *_generate_examples(match_weights, labels, background[1::2], rng)
    )
    templates_by_family = [
        [np.flatnonzero(row).tolist() for row in features[labels == family]]
        for family in range(1, len(families))
    ]
    return LicenceModel(families, ngrams, weights, rarity, [[], *templates_by_family])


def find_licence_paragraphs(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return the paragraphs for which the model predicts a licence family.

    Each row has ``doc_id``, the zero-based ``paragraph`` index, the ``family`` and its calibrated
    ``probability``. ``template_match`` is the weighted fraction of the closest template's n-grams
    found in the paragraph, and ``confirmed`` is true when it is at least ``min_match``.
    """
    weights = _typed_literal(model.weights[:-1].tolist(), "array<array<double>>")
    logits = F.aggregate(
        "features",
        _typed_literal(model.weights[-1].tolist(), "array<double>"),
        lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
    )
    max_logit = F.array_max("logits")
    sum_exp = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    rarity = _typed_literal(model.rarity.tolist(), "array<double>")

    def sum_rarity(features: Column) -> Column:
        return F.aggregate(
            features, F.lit(0.0), lambda acc, feature: acc + rarity[feature]
        )

    match_scores = F.transform(
        _typed_literal(model.templates, "array<array<array<int>>>")[F.col("best")],
        lambda template: sum_rarity(F.array_intersect(template, "features"))
        / sum_rarity(template),
    )
    return (
        _extract_paragraph_features(docs, model.ngrams)
        .withColumn("logits", logits)
        .withColumn(
            "best", F.expr("CAST(array_position(logits, array_max(logits)) - 1 AS int)")
        )
        .filter("best > 0")
        .select(
            "doc_id",
            F.col("number").alias("paragraph"),
            _typed_literal(model.families, "array<string>")[F.col("best")].alias(
                "family"
            ),
            (1 / sum_exp).alias("probability"),
            F.array_max(match_scores).alias("template_match"),
        )
        .withColumn("confirmed", F.col("template_match") >= min_match)
    )


def classify_document_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return the top confirmed ``family``, its ``probability`` and all ``notices`` per ``doc_id``.

    Documents without a confirmed notice, including null and empty texts, are 'unknown' with a null
    probability. Rows with the same id, including null, are treated as one document, and duplicate
    rows have no effect. Ties go to the family name that sorts last. Other columns are ignored, and
    empty input returns no rows.
    """
    paragraphs = find_licence_paragraphs(docs, model, min_match)
    doc_licences = paragraphs.groupBy("doc_id").agg(
        F.max(F.when(F.col("confirmed"), F.struct("probability", "family"))).alias(
            "best"
        ),
        F.sort_array(F.collect_list(F.struct(*paragraphs.columns[1:]))).alias(
            "notices"
        ),
    )
    return lookup_join(
        docs.select("doc_id").distinct(), never_broadcast(doc_licences), ["doc_id"]
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.probability",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _listed(
    spark: SparkSession, values: list, data_type: str, col_name: str
) -> DataFrame:
    items = F.posexplode(_typed_literal(values, f"array<{data_type}>")).alias(
        "number", col_name
    )
    return spark.range(1, numPartitions=1).select(items)


def _explode_ngram_hashes(paragraphs: DataFrame) -> DataFrame:
    """Explode the ``paragraph`` column into one row per hashed word unigram and bigram."""
    words = F.regexp_extract_all(F.lower("paragraph"), F.lit(_WORD_PATTERN), 0)
    return (
        paragraphs.withColumn("words", words)
        .selectExpr(
            "*",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
        )
        .withColumn(
            "ngram", F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "next")))
        )
    )


def _extract_paragraph_features(docs: DataFrame, ngrams: list[int]) -> DataFrame:
    """Return the distinct ``features``, at most ``len(ngrams)``, of each paragraph that has any."""
    vocabulary = _listed(docs.sparkSession, ngrams, "long", "ngram").toDF(
        "feature", "ngram"
    )
    paragraph_cols = F.posexplode(
        F.split(sanitize_text(), _PARAGRAPH_END_PATTERN)
    ).alias("number", "paragraph")
    paragraphs = docs.select("doc_id", paragraph_cols).withColumn(
        "content", F.xxhash64("paragraph")
    )
    return (
        _explode_ngram_hashes(paragraphs)
        .join(F.broadcast(vocabulary), "ngram")
        .groupBy("doc_id", "number", "content")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )


def _generate_examples(
    match_weights: np.ndarray,
    labels: np.ndarray,
    background: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feature matrix and targets from corrupted notices and background paragraphs.

    Notices are corrupted by dropping random features or their rarest ones, and half are combined
    with background text. ``match_weights`` holds each feature's normalised weight in each notice.
    """
    copies = np.repeat(match_weights, _EXAMPLES_PER_NOTICE, axis=0)
    keep_mask = rng.random(copies.shape) > rng.random((len(copies), 1)) ** 2
    keep_mask[::7] &= copies[::7] < copies[::7].max(axis=1, keepdims=True) / 2
    context = background[rng.integers(len(background), size=len(copies))]
    context[::2] = False
    features = np.concatenate([(copies > 0) & keep_mask | context, background])
    is_recognisable = (copies * keep_mask).sum(axis=1) >= _MIN_RECOGNISABLE_SHARE
    targets = np.pad(
        np.repeat(labels, _EXAMPLES_PER_NOTICE) * is_recognisable, (0, len(background))
    )
    return (
        np.pad(features, ((0, 0), (0, 1)), constant_values=True).astype(np.float32),
        targets,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(features: np.ndarray, targets: np.ndarray, num_classes: int) -> np.ndarray:
    """Minimise the L1-regularised log loss with accelerated proximal gradient descent."""
    one_hot = np.eye(num_classes, dtype=np.float32)[targets]
    weights = lookahead = np.zeros((features.shape[1], num_classes), np.float32)
    for step in range(_TRAINING_STEPS):
        updated = lookahead - features.T @ (
            _softmax(features @ lookahead) - one_hot
        ) / len(features)
        updated -= np.clip(updated, -_L1_PENALTY, _L1_PENALTY)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights.astype(np.float64)


def _calibrate(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Adjust ``weights`` by the scale and 'unknown' offset that minimise held-out log loss."""
    logits = features @ weights
    is_unknown = np.arange(weights.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        scale, offset = params
        target_probs = _softmax(scale * logits + offset * is_unknown)[
            np.arange(len(features)), targets
        ]
        return -np.log(target_probs).mean()

    scale, offset = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss
    )
    return np.vstack([scale * weights[:-1], scale * weights[-1] + offset * is_unknown])
