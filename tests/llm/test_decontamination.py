import random

import pytest

from roomlake.llm.decontamination import ItemMatcher, decontaminate, find_leaks, fold
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text
from tests.support import before_each_action, collect_sorted_rows


def closest_passage(pattern, text):
    """Return the minimum (edit distance, end offset) over substrings, by dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_char in enumerate(text, start=1):
        previous, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_char != text_char),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def edited(text, max_edits, rng, alphabet):
    """Apply up to ``max_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25])
@pytest.mark.parametrize("alphabet", ["ab", "abcd é😀!"])
def test_matcher_agrees_with_reference_edit_distance(error_rate, alphabet):
    rng = random.Random(f"{error_rate}{alphabet}")

    def make_noise(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [make_noise(3, 30), make_noise(40, 70), make_noise(100, 140), "ab" * 20]
    texts = [
        make_noise(0, 20) * (n % 3)
        + edited(
            item, rng.randint(0, 2 + int(1.5 * error_rate * len(item))), rng, alphabet
        )
        + make_noise(0, 9) * (n % 2)
        for item in items
        for n in range(12)
    ]
    actual = ItemMatcher(enumerate(items), error_rate).leaks(texts)
    expected = [
        [
            (item_id, *best)
            for item_id, item in enumerate(map(fold, items))
            if (best := closest_passage(item, fold(text)))[0]
            <= int(error_rate * len(item))
        ]
        for text in texts
    ]
    assert list(map(sorted, actual)) == expected and any(expected)


@pytest.mark.parametrize("block_bytes", [200, 2**21])
def test_finds_leaks_regardless_of_position_and_case(spark, block_bytes):
    first = make_text(20, "first")
    second = make_text(25, "second")
    rows = [
        (1, f"{make_text(20_000, 1)} {first}"),
        (2, second.upper().replace(" ", "\n  ")),
        (3, f"{first[:30]}###{first[33:]} and {second} and {second}"),
        (4, first[: len(first) // 2]),
    ]
    benchmark_df = benchmark(
        spark, (7, first), (7, first), (8, second), (9, None), (10, " \n")
    )
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, block_bytes=block_bytes)
    assert collect_sorted_rows(
        leaks_df, "document.doc_id", "leaks.item_id", "leaks.distance"
    ) == [
        (1, [7], [0]),
        (2, [8], [0]),
        (3, [7, 8], [3, 0]),
        (4, [], []),
    ]


def test_multi_block_benchmark_does_not_materialize_documents(spark):
    items = [
        (None, make_text(20, "first")),
        (2, make_text(20, "second")),
        (3, make_text(20, "third")),
    ]
    clean_df = documents(spark, EDGE_CASE_ROWS)
    docs_df = clean_df.union(documents(spark, [(906, text) for _, text in items * 2]))
    materialized_columns = []
    with before_each_action(lambda df: materialized_columns.extend(df.columns)):
        leaks_df = find_leaks(docs_df, benchmark(spark, *items), block_bytes=120)
    assert "document" not in materialized_columns
    assert collect_sorted_rows(leaks_df.selectExpr("inline(leaks)"), "item_id") == [
        2,
        2,
        3,
        3,
        None,
        None,
    ]
    assert collect_sorted_rows(
        leaks_df.filter("size(leaks) = 0").select("document.*")
    ) == collect_sorted_rows(clean_df)


def test_preserves_uncontaminated_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    item = make_text(20, "item")
    contaminated_df = docs_df.union(documents(spark, [(1, item)]))
    assert collect_sorted_rows(
        decontaminate(contaminated_df, benchmark(spark, (None, item)))
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        decontaminate(docs_df, benchmark(spark))
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        decontaminate(docs_df, benchmark(spark, (1, " ")))
    ) == collect_sorted_rows(docs_df)
    assert decontaminate(documents(spark, []), benchmark(spark, (1, item))).count() == 0
