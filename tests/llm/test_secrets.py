"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from roomlake.llm.secrets import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def fake_secret(name):
    return hashlib.sha1(name.encode()).hexdigest()


def scan(spark, rows):
    return scan_secrets(
        documents(spark, rows), owner=F.col("source"), repository=F.col("lang")
    )


def test_spans_match_reference_regex_search(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "abc12",
    ]
    fragments += ["AKIA", "ABCDEFGH12345678", "0123456789ab", "token=token: abcdefgh"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts.append(f"{make_text(30_000, 1)} secret={fake_secret('last')}")
    scanned_rows = scan(spark, enumerate(texts)).orderBy("doc_id").collect()
    spans = [
        [(f.kind, f.start, f.end) for f in row.findings if f.kind in REFERENCE_PATTERNS]
        for row in scanned_rows
    ]
    assert spans == list(map(base_spans, texts))
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        REFERENCE_PATTERNS
    )


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    def make_rows(first_id, text, *owner_repos):
        return [
            (first_id + n, text, repo, owner)
            for n, (owner, repo) in enumerate(owner_repos)
        ]

    rows = [
        *make_rows(100, fake_secret("manual"), ("a", "r"), ("b", "r"), (None, None)),
        *make_rows(200, fake_secret("own"), *[("a", f"r{n}") for n in range(12)]),
        *make_rows(300, fake_secret("fork"), ("a", "r"), ("a", "r"), ("b", "r")),
        *make_rows(
            400, fake_secret("template"), *[("ab"[n % 2], f"r{n}") for n in range(10)]
        ),
        *make_rows(500, "password = your_password_123", ("a", "r")),
        *make_rows(600, "db://user:q7Zp2kLw9xTb@host.example", ("a", "r")),
        *make_rows(700, "😀 Zk3Qw8Rt5YuI0pLmN7bVc2XsA9", ("a", "r")),
    ]
    findings = (
        scan(spark, rows)
        .filter("doc_id % 100 = 0")
        .select("doc_id", F.inline("findings"))
    )
    columns = ["doc_id", "kind", "value_start", "owners", "repositories", "verdict"]
    assert collect_sorted_rows(findings, *columns) == [
        (100, "hex", 0, 3, 3, "example"),
        (200, "hex", 0, 1, 12, "live"),
        (300, "hex", 0, 2, 2, "shared"),
        (400, "hex", 0, 2, 10, "example"),
        (500, "assign", 11, 1, 1, "weak"),
        (600, "url", 10, 1, 1, "live"),
        (700, "random", 2, 1, 1, "live"),
    ]


def test_edge_case_rows_are_preserved_with_no_findings(spark):
    assert collect_sorted_rows(scan(spark, EDGE_CASE_ROWS)) == [
        (row[0], []) for row in EDGE_CASE_ROWS
    ]
    assert scan(spark, []).count() == 0
