import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomlake.llm import mixing
from roomlake.llm.mixing import (
    WILDCARD,
    Mixture,
    allocate_leaf_quotas,
    sample_mixture,
    count_word_tokens,
)
from roomlake.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_sorted_rows

LEVELS = ["lang", "source"]


def compute_quotas(spark, token_counts, mixture):
    rows = [(path.split("/"), tokens) for path, tokens in token_counts.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    allocations = allocate_leaf_quotas(leaves_df, len(rows[0][0]), mixture).collect()
    return {"/".join(leaf.path): leaf.quota for leaf in allocations}


def test_redistributes_unfilled_quota_to_siblings_before_ancestors(spark):
    token_counts = {
        "web/en/a": 50,
        "web/en/b": 900,
        "web/de/a": 900,
        "books/en/a": 60,
        "books/de/a": 900,
    }
    weights = {("web",): 3, (WILDCARD, "en"): 2, ("books", "en"): 1}
    assert compute_quotas(
        spark, token_counts, Mixture(weights, budget=800, max_epochs=1)
    ) == {
        "web/en/a": 50,
        "web/en/b": 350,
        "web/de/a": 200,
        "books/en/a": 60,
        "books/de/a": 140,
    }


def test_exhausted_branch_returns_unused_budget_to_parent_and_quotas_are_integers(
    spark,
):
    token_counts = {
        "x/a": 10,
        "x/b": 5,
        "x/off": 900,
        "y/a": 900,
        "y/b": 900,
        "y/c": 900,
    }
    mixture = Mixture({("x", "off"): 0}, budget=130, max_epochs=2)
    assert compute_quotas(spark, token_counts, mixture) == {
        "x/a": 20,
        "x/b": 10,
        "y/a": 34,
        "y/b": 33,
        "y/c": 33,
    }


def test_samples_each_leaf_in_seeded_epoch_order_until_quota_is_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_CELL_BITS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    leaf_keys = [("en", "hot")] * 6 + [("en", "b"), ("de", "b"), (None, "c")]
    docs_df = documents(
        spark,
        [
            (n, make_text(rng.randrange(30), n), *rng.choice(leaf_keys))
            for n in range(300)
        ],
    )
    mixed_df = sample_mixture(
        docs_df,
        LEVELS,
        count_word_tokens(),
        Mixture({("de",): 2}, max_epochs=2.5, seed=7),
    )
    columns = ["document.doc_id", "epoch", "document.lang", "document.source", "quota"]
    sampled_rows = mixed_df.select(columns).collect()

    epoch_sort_keys = F.array(
        *[
            F.xxhash64(F.lit(7), F.lit(e).cast("long"), F.xxhash64("doc_id"))
            for e in range(3)
        ]
    )
    rows_by_leaf = defaultdict(list)
    for row in docs_df.select(
        "doc_id", "text", *LEVELS, epoch_sort_keys.alias("draws")
    ).collect():
        rows_by_leaf[row.lang, row.source].append(row)
    quotas = {(row.lang, row.source): row.quota for row in sampled_rows}
    expected = []
    assert sum(quotas.values()) == sum(
        len(r.text.split()) + 1 for rows in rows_by_leaf.values() for r in rows
    )
    for leaf, remaining_tokens in quotas.items():
        for epoch in range(3):
            for row in sorted(rows_by_leaf[leaf], key=lambda row: row.draws[epoch]):
                if remaining_tokens > 0:
                    expected.append((row.doc_id, epoch))
                remaining_tokens -= len(row.text.split()) + 1
    assert sorted(row[:2] for row in sampled_rows) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2} and len(dict(expected)) < 300


def test_preserves_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mixed_df = sample_mixture(
        docs_df, LEVELS, count_word_tokens(), Mixture(budget=10**9, max_epochs=2)
    )
    assert Counter(collect_sorted_rows(mixed_df.select("document.*"))) == Counter(
        collect_sorted_rows(docs_df) * 2
    )


def test_empty_table_yields_no_samples_and_negative_weights_are_rejected(spark):
    assert (
        sample_mixture(
            documents(spark, []), LEVELS, count_word_tokens(), Mixture()
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        Mixture({("en",): -1})
