"""Skew-tolerant joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlake.operators.rows import repartition_for_compute
from roomlake.session import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000

_BYTES_PER_FIELD = 16


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on potentially skewed keys, using null-safe equality.

    AQE only splits a skewed partition when both sides come directly from a shuffle, which is not
    the case for a table just aggregated by the join keys. The null-safe comparison hashes
    differently from a groupBy, forcing a separate shuffle so that skew join optimization applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each row to the latest version of its key on or before the row's date.

    ``versions`` must have at most one row per key and day, which bounds the window size.
    """
    next_version_date = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    periods = versions.withColumn("_until", next_version_date).withColumnRenamed(
        day, "_since"
    )
    is_effective = (F.col("_since") <= F.col(day)) & (
        F.col("_until").isNull() | (F.col(day) < F.col("_until"))
    )
    return lookup_join(rows, periods, keys, condition=is_effective).drop(
        "_since", "_until"
    )


def salted_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    A many-to-many key becomes expensive well below AQE's byte threshold for skew. For each skewed
    key, ``others`` is hashed into salt buckets of bounded size and ``rows`` is replicated to every
    bucket to join in parallel. Other keys aren't replicated. ``others`` is read twice.
    """
    num_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_slices")
    skewed_keys = materialize(
        others.groupBy(*keys).agg(num_salts).filter("_slices > 1")
    )
    if skewed_keys.isEmpty():
        return rows.join(never_broadcast(others), list(keys))

    skewed_keys = skewed_keys.hint(choose_join_hint(skewed_keys))
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_keys = [*keys, "_salt"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            lookup_join(df, skewed_keys, keys).withColumn("_salt", salt).drop("_slices")
        )
        return repartition_for_compute(salted_df, *salted_keys)

    replicated_left = salt_and_repartition(
        rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_right = salt_and_repartition(
        others, F.pmod(F.xxhash64(*others.columns), num_salts)
    )
    return replicated_left.join(never_broadcast(salted_right), salted_keys).drop(
        "_salt"
    )


def choose_join_hint(df: DataFrame) -> str:
    """Measure ``df`` and return 'broadcast' if it is small, else 'merge'. Requires a flat schema."""
    if any("<" in dtype for _, dtype in df.dtypes):
        raise TypeError(
            f"cannot measure the nested columns of {df.schema.simpleString()}"
        )
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    row_count, *varlen_bytes = df.agg(
        F.count("*"), *[F.sum(F.octet_length(c)) for c in varlen_cols]
    ).first()
    size_bytes = row_count * len(df.columns) * _BYTES_PER_FIELD + sum(
        filter(None, varlen_bytes)
    )
    return "broadcast" if size_bytes <= BROADCAST_BYTES else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join's smaller side and broadcast it if it fits, to avoid a shuffle.

    AQE can also switch to a broadcast join, but only after it has shuffled both sides.
    """
    df = materialize(df)
    return df.hint(choose_join_hint(df))


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where the optimizer underestimates size, such as after an explode."""
    return df.hint("merge")


def update_column(
    rows: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Update ``column`` for matching keys without inserting. ``updates`` must have unique keys."""
    changes = updates.select(key, F.struct(column).alias("_update"))
    value = F.when(F.col("_update").isNull(), F.col(column)).otherwise(
        F.col("_update")[column]
    )
    return (
        rows.join(changes, key, "left").withColumn(column, value).select(rows.columns)
    )
