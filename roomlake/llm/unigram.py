"""Unigram language model with add-one (Laplace) smoothing, used as a baseline."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import Words
from roomlake.llm.corpus_counts import count_keys, sum_values


def score_with_unigrams(
    docs: DataFrame, train_filter: Column, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row with a unigram model trained on the rows matching ``train_filter``.

    Returns the ``keep`` columns, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null
    and empty texts contain only the end token. A token seen c times among N training tokens with
    vocabulary size V contributes log10((c + 1) / (N + V + 1)). Duplicate rows are counted and
    scored once per occurrence.
    """
    word_counts = count_keys(docs, train_filter, _tokenize_words, "binary")
    num_train_docs = docs.filter(train_filter).count()
    train_words, vocab_size = word_counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    train_tokens = (train_words or 0) + num_train_docs
    vocab_size = vocab_size + min(num_train_docs, 1)

    word_scores = word_counts.selectExpr(
        "key", "uses", "log10(count + 1) AS mass", "sign(count) AS known"
    )
    n_tokens = F.col("n_keys") + 1
    score = (
        F.col("mass")
        + math.log10(num_train_docs + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    return sum_values(docs, keep, _tokenize_words, word_scores).select(
        *keep,
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + min(num_train_docs, 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        score.alias("base_score"),
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return words.values(), words.offsets
