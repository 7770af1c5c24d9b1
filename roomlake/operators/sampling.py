"""Deterministic, exact-size random sampling that depends only on the data and the seed.

Each row's random draw is a 64-bit hash of its values, so input order and task retries do not
affect the result. A sample contains the rows with draws up to a threshold, which is found with a
few histogram passes instead of a sort.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.errors import MissingDataError
from roomlake.functions.values import sha256_fingerprint
from roomlake.session import materialize

DRAW_COLUMN = "draw"

_COPIES_PER_TASK = 100_000
_BITS_PER_PASS = 10
_MAX_ROWS_PER_PARTITION = 500_000


def with_random_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``DRAW_COLUMN``, the seeded row hash used by this module's sampling functions.

    Duplicate rows need independent draws. They are counted and then re-expanded with a copy
    index, in chunks distributed across tasks.
    """
    row_counts = rows.groupBy(
        sha256_fingerprint(*rows.columns).alias("_fingerprint")
    ).agg(
        F.any_value(F.struct(*rows.columns)).alias("_row"),
        F.count("*").alias("_copies"),
    )
    chunk_starts = F.sequence(F.lit(1), F.col("_copies"), F.lit(_COPIES_PER_TASK))
    chunk_end = F.least(F.col("_start") + (_COPIES_PER_TASK - 1), F.col("_copies"))
    return materialize(
        row_counts.withColumn("_start", F.explode(chunk_starts))
        .repartition("_fingerprint", "_start")
        .withColumn("_copy", F.explode(F.sequence("_start", chunk_end)))
        .select(
            "_row.*",
            F.xxhash64(F.lit(seed), "_fingerprint", "_copy").alias(DRAW_COLUMN),
        )
    )


def count_rows_per_class(rows: DataFrame, label: str, classes: Sequence) -> list[int]:
    """Count the rows in each class, raising ``MissingDataError`` if any class is empty."""
    class_sizes = rows.agg(
        *[F.count_if(F.col(label) == value) for value in classes]
    ).first()
    if missing_classes := [
        value for value, size in zip(classes, class_sizes) if not size
    ]:
        raise MissingDataError(
            f"cannot balance classes: no rows with {label} in {missing_classes}"
        )
    return list(class_sizes)


def undersample(
    draws_df: DataFrame,
    label: str,
    classes: Sequence,
    class_sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Undersample each class to the minority class size and rehash draws for further sampling."""
    class_filters = [F.col(label) == value for value in classes]
    class_sizes = class_sizes or count_rows_per_class(draws_df, label, classes)
    is_sampled = F.lit(False)
    for class_filter, size in zip(class_filters, class_sizes):
        if size > min(class_sizes):
            class_filter &= _is_among_smallest_draws(
                draws_df.filter(class_filter), min(class_sizes)
            )
        is_sampled |= class_filter
    return draws_df.filter(is_sampled).withColumn(DRAW_COLUMN, F.xxhash64(DRAW_COLUMN))


def ceil_percent(row_count: int, percent: int) -> int:
    """Return the given percentage of ``row_count``, rounded up."""
    return (row_count * percent + 99) // 100


def split_rows(
    draws_df: DataFrame, test_percent: int, row_count: int | None = None
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_percent`` of the rows (rounded up), else 'train'."""
    is_test = _is_among_smallest_draws(
        draws_df, ceil_percent(row_count or draws_df.count(), test_percent)
    )
    return draws_df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def assign_fold(key: str, folds: int, seed: int) -> Column:
    """Assign a random fold from 0 to ``folds`` - 1, shared by all rows with the same key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds))


def choose_training_partitions(row_count: int, fits_at_once: int = 1) -> int:
    """Return a cluster-independent default partition count: 8 for 10,000 rows, 80 for ten million.

    Each partition adds fixed overhead to every iteration, so the count grows slowly at first.
    """
    base_partitions = math.ceil(math.cbrt(row_count / 20) / fits_at_once)
    return max(base_partitions, row_count // _MAX_ROWS_PER_PARTITION, 1)


def repartition_deterministically(
    rows: DataFrame, partitions: int, key: str = DRAW_COLUMN
) -> DataFrame:
    """Repartition and sort within partitions by a unique key for a deterministic layout.

    Spark ML generates random numbers by partition and row position, so a seeded fit is only
    reproducible with such a layout.
    """
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def _is_among_smallest_draws(draws_df: DataFrame, sample_size: int) -> Column:
    """Return a predicate matching the ``sample_size`` rows with the smallest draws.

    Uses radix selection: each pass counts rows by the next ten bits of their draw, collecting at
    most 1,024 buckets, then narrows the search to the bucket containing the threshold.
    """
    if sample_size == 0:
        return F.lit(False)
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        leading_bits = F.shiftright(DRAW_COLUMN, shift)
        buckets = sorted(
            draws_df.groupBy(leading_bits)
            .agg(F.count("*"), F.max(DRAW_COLUMN))
            .collect()
        )
        running_totals = accumulate(size for _, size, _ in buckets)
        total, (prefix, size, max_draw) = next(
            b for b in zip(running_totals, buckets) if b[0] >= sample_size
        )
        if total == sample_size:
            break
        draws_df, sample_size = draws_df.filter(leading_bits == prefix), sample_size - (
            total - size
        )
    return F.col(DRAW_COLUMN) <= max_draw
