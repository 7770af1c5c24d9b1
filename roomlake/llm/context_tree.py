"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, keyed by the ``prefix`` of preceding
bits, has a tree of byte contexts with a Krichevsky-Trofimov estimate at every node. A node's
weighted probability is the mean of its own estimate and the product of its children's weighted
probabilities, giving a mixture over all prunings of the tree. These depend only on counts, so the
tree is built by aggregation, one level at a time. The model is frozen before scoring, so scores
don't depend on corpus order.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import concat_ranges, get_text_buffers
from roomlake.llm.corpus_counts import count_keys, sum_values
from roomlake.llm.frames import stored

# This byte never occurs in valid UTF-8. It marks the end of a text and pads the initial context.
BOUNDARY = 0xFF
MAX_DEPTH = 6


def score_with_context_tree(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Train on rows matching ``train_filter`` and score every text.

    Contexts are up to ``depth`` bytes long. Returns, for each row, the ``keep`` columns,
    ``n_bytes``, ``bits`` (code length), ``bits_per_byte`` and ``score`` (log10 probability).

    ASCII letters are lowercased, and an end-of-text marker is encoded and counted as one byte.
    Null and empty texts consist of that marker alone. Duplicate rows are each counted and scored,
    regardless of ID. Without training data, each byte costs eight bits. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    code_lengths = stored(
        compute_code_lengths(
            count_keys(docs, train_filter, extract_ngrams, "long"), depth
        )
    )
    return sum_values(docs, keep, extract_ngrams, code_lengths).select(
        *keep,
        F.col("n_keys").alias("n_bytes"),
        "bits",
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
        (-math.log10(2) * F.col("bits")).alias("score"),
    )


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the ``bits`` to encode each n-gram's last byte given the preceding ``depth`` bytes.

    N-grams with a ``count`` of 0 add empty nodes, which predict 0.5 and don't affect other
    probabilities.
    """
    decisions = ngrams.selectExpr("*", "shiftright(key, 8) AS context").repartition(
        "context"
    )
    decisions = decisions.selectExpr(
        "*", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "*",
        "shiftright(key & 255 | 256, place + 1) AS prefix",
        "getbit(key, place) AS bit",
    )
    leaves = decisions.groupBy("context", "prefix").agg(
        F.expr("sum(count * (1 - bit)) AS zeros"), F.expr("sum(count * bit) AS ones")
    )
    levels = [
        stored(leaves).withColumns(
            {"log_weighted": _log_kt_probability(), "trust": F.lit(1.0)}
        )
    ]
    for length in reversed(range(depth)):
        levels.insert(0, stored(_aggregate_parent_nodes(levels[0], length)))

    mixture = levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS rest")
    for length, children in enumerate(levels[1:]):
        parents = _add_estimate(mixture).withColumnRenamed("context", "parent")
        mixture = children.withColumn("parent", _context_suffix(length)).join(
            parents, ["parent", "prefix"]
        )
    return (
        decisions.join(_add_estimate(mixture), ["context", "prefix"])
        .groupBy("key", "uses")
        .agg(F.expr("-sum(log2(if(bit = 1, p_one, p_zero))) AS bits"))
    )


def _aggregate_parent_nodes(children: DataFrame, length: int) -> DataFrame:
    """Aggregate child nodes, at most 256 per parent, into parents with ``length`` context bytes.

    ``trust`` is the posterior probability that the node is a leaf of the true tree.
    """
    parents = children.groupBy(_context_suffix(length).alias("context"), "prefix").agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    return parents.withColumn("own", _log_kt_probability()).selectExpr(
        "context",
        "prefix",
        "zeros",
        "ones",
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
        "1 / (1 + exp(split - own)) AS trust",
    )


def _add_estimate(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to the mixture, using its share of the remaining weight."""
    return nodes.selectExpr(
        "context",
        "prefix",
        "p_zero + rest * trust * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
        "p_one + rest * trust * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "rest * (1 - trust) AS rest",
    )


def _context_suffix(length: int) -> Column:
    return F.col("context").bitwiseAND(256**length - 1)


def _log_kt_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of a node's zero and one counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at x + 8, accurate to nine decimal places."""
    z = x + 8
    series = (
        (z - 0.5) * F.log(z)
        - z
        + (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    )
    return (
        series
        + math.log(2 * math.pi) / 2
        - F.log(math.prod(x + step for step in range(8)))
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte or end marker and its ``depth`` preceding bytes into a big-endian integer."""
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    padded = np.insert(data, np.repeat(offsets, depth + 1)[1:], BOUNDARY)
    ngrams = np.zeros(len(padded) - depth, np.int64)
    for step in range(depth + 1):
        ngrams <<= 8
        ngrams |= padded[step : step + len(ngrams)]
    rows = np.arange(len(offsets))
    padding_indices = concat_ranges(
        (offsets + rows * (depth + 1))[1:] - depth, np.full(len(texts), depth)
    )
    return pa.array(np.delete(ngrams, padding_indices)), offsets + rows
