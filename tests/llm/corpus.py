"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row document node leaf tokens score leaks epoch quota label row_id key count bits content "
    "paragraph number features family owner matches payload first tied path cell learn"
).split()


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def make_text(word_count, seed):
    return " ".join(words(word_count, seed))


# Nulls in every column, blank and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "en", "a"),
    (903, " \t\n ", "en", None),
    (904, make_text(30_000, "long"), "de", "a"),
    (905, "x" * 100_000, "de", "b"),
    (906, "Twice the SAME row, Ünïcödé 😀 한글\x00 and all.", "fr", "b"),
    (906, "Twice the SAME row, Ünïcödé 😀 한글\x00 and all.", "fr", "b"),
    (907, make_text(12, "one"), "en", "a"),
    (907, make_text(12, "other"), "en", "a"),
    (None, make_text(12, "no id"), "en", "b"),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding ``COLLIDING_COLUMNS``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, (*row, "en", "a"))) for row in rows]
    return with_colliding_columns(
        spark, pa.Table.from_pylist(records, DOCUMENT_SCHEMA), num_partitions
    )


def with_colliding_columns(spark, table, num_partitions=3):
    for name in COLLIDING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
    return spark.createDataFrame(table).repartition(num_partitions)


def equivalence_classes(num_nodes, has_edge):
    """Return the smallest index in each node's connected component under ``has_edge(i, j)``."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
