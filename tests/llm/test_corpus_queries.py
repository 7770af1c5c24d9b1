"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roomlake.llm import queries, recipe
from roomlake.llm.decontamination import fold
from roomlake.llm.frames import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_secrets import base_spans
from tests.llm.test_token_files import reference_encoder
from tests.support import (
    SQL_DEFINITIONS,
    assert_same_rows,
    before_each_action,
    get_executed_plan,
    collect_sorted_rows,
)


def column(data_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def leaking(sample_dir, texts):
    items = [
        fold(text)
        for text in column(sample_dir, "benchmark", "item_id", "text").values()
    ]
    normalized_texts = {doc_id: fold(text) for doc_id, text in texts.items()}
    return {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }


def run_natively(query, spark, data_dir):
    plans = []
    with before_each_action(lambda df: plans.append(get_executed_plan(df))):
        rows = query(spark, data_dir).collect()
    slow_operators = ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    assert not [name for name in slow_operators for plan in plans if name in plan]
    return rows


def test_mixture_matches_domain_weights(spark, sample_dir):
    token_counts = Counter()
    for row in run_natively(queries.source_mixture, spark, sample_dir):
        token_counts[row.domain] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        dict(web=0.45, books=0.2, news=0.2, wiki=0.15), abs=0.03
    )


def test_language_model_generalizes_to_held_out_texts(spark, sample_dir, texts):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, len(text.encode().split()) + 1)
        for doc_id, text in sorted(texts.items())
    ]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    train_bpb, held_out_bpb = (
        np.median([r.bits_per_byte for r in rows if r.held_out == h]) for h in (0, 1)
    )
    assert train_bpb < held_out_bpb < 3 and all(
        -math.inf < row.score < 0 for row in rows
    )


def test_flags_exactly_the_documents_with_benchmark_passages(
    spark, sample_dir, leaking
):
    flagged_df = queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    assert set(collect_sorted_rows(flagged_df, "doc_id")) == leaking != set()


def test_archived_pages_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = conn.sql(SQL_DEFINITIONS.statement("archived_pages")).fetchall()
    assert_same_rows(queries.archived_pages(spark, sample_dir).collect(), expected)


def test_detects_licence_families_without_false_positives(spark, sample_dir, texts):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu general",
        "MIT": "mit license",
    }
    keywords["proprietary"] = "rights reserved"
    rows = run_natively(queries.licence_families, spark, sample_dir)
    assert {row.doc_id: row.families for row in rows} == {
        doc_id: ",".join(
            family for family, keyword in keywords.items() if keyword in text.lower()
        )
        for doc_id, text in texts.items()
    }


def test_quality_classifier_meets_min_recall_on_held_out_labels(spark, sample_dir):
    true_labels = column(sample_dir, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_secret_digests_include_every_base_span(spark, sample_dir, texts):
    rows = run_natively(queries.secret_spans, spark, sample_dir)
    assert len(rows) == len(texts) and any("live:" in row.spans for row in rows)
    for row in rows:
        spans = [":".join(map(str, span)) for span in base_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert [
            span for span in row.spans.split(",") if span and "live" not in span
        ] == spans


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    encode = reference_encoder(recipe.tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected


def test_each_pipeline_stage_outputs_expected_documents(
    spark, sample_dir, texts, leaking
):
    docs_df = recipe.read_table(spark, sample_dir, "documents")
    ids_by_stage = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, sample_dir))
        ids_by_stage.append(collect_sorted_rows(docs_df, "doc_id"))
    filtered, deduplicated, decontaminated, mixed, written = ids_by_stage

    true_labels = column(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [(doc_id in filtered) == label for doc_id, label in true_labels.items()]
        )
        > 0.97
    )
    assert (
        0.85 * len(filtered)
        < len(set(map(texts.get, deduplicated)))
        == len(deduplicated)
        < len(filtered)
    )
    assert (
        set(deduplicated) - set(decontaminated) == leaking & set(deduplicated) != set()
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    assert written == mixed


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    schemas = {
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    output_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_sorted_rows(output_df, "doc_id")) == {row[0] for row in rows} - {
        902,
        903,
    }
