import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomlake.llm import corpus_counts
from roomlake.llm.context_tree import compute_code_lengths, score_with_context_tree
from roomlake.llm.unigram import score_with_unigrams
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import assert_same_rows, collect_sorted_rows


class ReferenceContextTree:
    """Naive context-tree weighting; each prediction is computed as a ratio of root probabilities."""

    def __init__(self, texts, depth):
        self.depth, self.seen = depth, defaultdict(list)
        for text in texts:
            for context, prefix, bit in self.decisions(text):
                self.seen[prefix].append((context, bit))

    def decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield data[offset - self.depth : offset][::-1], bits[:bit_index], bits[
                    bit_index
                ]

    def weighted(self, events, level=0):
        counts = Counter()
        estimate = 1.0
        children = defaultdict(list)
        for context, bit in events:
            estimate *= (counts[bit] + 0.5) / (counts.total() + 1)
            counts[bit] += 1
            children[context[level : level + 1]].append((context, bit))
        if level == self.depth:
            return estimate
        return (
            estimate + math.prod(self.weighted(c, level + 1) for c in children.values())
        ) / 2

    def bits(self, text):
        return sum(
            math.log2(
                self.weighted(self.seen[p])
                / self.weighted([*self.seen[p], (context, bit)])
            )
            for context, p, bit in self.decisions(text)
        )


@pytest.mark.parametrize(("depth", "common_keys"), [(0, 2**18), (3, 8)])
def test_code_lengths_match_reference_context_tree(
    spark, monkeypatch, depth, common_keys
):
    monkeypatch.setattr(corpus_counts, "COMMON_KEYS", common_keys)
    train_texts = [
        "the cat sat on the mat",
        "The rat ate the hat",
        "",
        None,
        "tétà",
        "tétà",
    ]
    texts = [*train_texts, "the cat ate", "unseen: 😀", ""]
    docs_df = documents(spark, enumerate(texts))
    actual = score_with_context_tree(
        docs_df, F.col("doc_id") < len(train_texts), depth
    ).collect()
    tree = ReferenceContextTree(train_texts, depth)
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id]
        assert row.n_bytes == len((text or "").encode()) + 1
        assert row.bits == pytest.approx(tree.bits(text), rel=1e-7)
        assert row.score == pytest.approx(
            -row.bits_per_byte * row.n_bytes * math.log10(2)
        )


def test_next_byte_probabilities_sum_to_one(spark):
    ngrams_df = spark.range(3 * 256).selectExpr(
        "id AS key", "1L AS uses", "IF(id < 512 AND id % 7 = 0, id * 1000, 0) AS count"
    )
    totals_df = (
        compute_code_lengths(ngrams_df, 2)
        .groupBy(F.expr("key DIV 256"))
        .agg(F.expr("sum(pow(2, -bits))"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_edge_case_rows_at_eight_bits_per_byte(spark):
    scores_df = score_with_context_tree(
        documents(spark, EDGE_CASE_ROWS), F.lit(None).cast("boolean"), depth=1
    )
    expected = [
        (row[0], 8.0 * (len((row[1] or "").encode()) + 1)) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_sorted_rows(scores_df, "doc_id", "bits"), expected)


@pytest.mark.parametrize("common_keys", [3, 2**18])
def test_unigram_scores_match_python_reference(spark, monkeypatch, common_keys):
    monkeypatch.setattr(corpus_counts, "COMMON_KEYS", common_keys)
    rows = [
        (n, make_text(20, n % 5).title() + "\xa0É\x0bEnd") for n in range(12)
    ] + EDGE_CASE_ROWS
    tokenized_docs = [
        (row[0], [*(row[1] or "").encode().lower().split(), None]) for row in rows
    ]
    counts = Counter(
        t for doc_id, tokens in tokenized_docs if doc_id and doc_id % 4 for t in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scores_df = score_with_unigrams(documents(spark, rows), F.col("doc_id") % 4 != 0)
    assert_same_rows(scores_df.collect(), expected)


def test_empty_tables_have_no_scores(spark):
    assert (
        score_with_context_tree(documents(spark, []), F.lit(True), depth=1).count() == 0
    )
    assert score_with_unigrams(documents(spark, []), F.lit(True)).count() == 0
