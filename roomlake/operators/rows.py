"""DataFrame helpers for deduplication, reshaping and repartitioning."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomlake.vocabulary import ALL


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys compare equal."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for deterministic tie-breaking."""
    return [F.asc_nulls_last(name) for name in columns]


def leading_columns(schema: StructType, required_cols: Iterable[str]) -> list[str]:
    """Return the schema's columns up to and including the last required one.

    Later columns only break ties between rows that match on all of these, so they can be pruned
    without changing the required values when deduplicating by ``ascending_nulls_last``.
    """
    return schema.names[: max(map(schema.names.index, required_cols)) + 1]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.withColumns(
        {name: F.nanvl(name, F.lit(None).cast(dtype)) for name, dtype in float_cols}
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown copies a projected expression into every pushed filter. Generator output is
    exempt, so exploding a one-element array prevents repeated evaluation.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def expand_for_subtotals(df: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Replicate rows for a cube over the given string columns, using 'all' to mark subtotals."""
    for name in dimensions:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
    return df


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive for its input size.

    After a groupBy, pass a hash of the grouping keys. Given the keys themselves, Spark would reuse
    the existing partitions and coalesce them by size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch scan to the default parallelism unless it already has more partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, so that reading it needs no Python worker."""
    structs = [
        F.struct(
            *[
                F.lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema)
            ]
        )
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    empty_df = spark.range(1).filter(F.lit(False))
    return empty_df.select(F.lit(None).cast(schema).alias("row")).select("row.*")
