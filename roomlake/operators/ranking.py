"""Exact ranks, running totals and quantiles over groups of any size.

Spark's windows and exact percentiles process each group in one task, so they are only used directly
after checking the size of the largest group. Above the limit, rows are range-partitioned by the
sort order and only the partition subtotals are combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomlake.operators.joins import lookup_join
from roomlake.session import materialize

# Maximum number of values from one group to process in a single task.
TASK_VALUES = 500_000


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``preceding``, the exclusive running sum of weights per key, and the key's ``total``.

    ``order_by`` must be unique within each key, so aggregate duplicates first and pass their count
    as ``weight``. The weight defaults to 1 per row.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    if keys:
        rows = materialize(rows)
        if _groups_fit_a_task(rows, keys, F.count("*")):
            group_window = Window.partitionBy(*keys).orderBy(*order_by)
            return rows.withColumns(
                {
                    "preceding": _sum_preceding(row_weight, group_window),
                    "total": _sum_over_partition(row_weight, group_window),
                }
            )

    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)

    # Only a range's first and last keys can span ranges, so there are at most two rows per range.
    offsets = F.broadcast(_compute_range_offsets(partitioned, keys, row_weight))
    return (
        lookup_join(partitioned, offsets, range_keys)
        .withColumns(
            {
                "preceding": _sum_preceding(row_weight, range_window)
                + F.coalesce("_earlier", F.lit(0)),
                "total": _sum_over_partition(row_weight, range_window)
                + F.coalesce("_elsewhere", F.lit(0)),
            }
        )
        .drop("_range", "_earlier", "_elsewhere")
    )


def rank_distinct_values(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Rank the distinct non-null values of each key and measure in ascending order.

    Columns: the keys, ``measure``, ``value``, ``copies``, ``preceding`` and ``total``. Group the
    result and apply ``quantile`` or ``median``.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    ]
    frequency = F.col(weight) if weight else F.lit(1)
    histogram = (
        rows.select(
            *keys, frequency.alias("copies"), F.inline(F.array(*measure_structs))
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "measure", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return with_running_total(histogram, ["value"], [*keys, "measure"], "copies")


def quantile(numerator: int, denominator: int) -> Column:
    """Aggregate ``rank_distinct_values`` to the value at rank ceil(n * numerator / denominator)."""
    return _value_at_rank(
        f"(total * {numerator} + {denominator - 1}) div {denominator}", F.lit(True)
    )


def median(measure: str) -> Column:
    """Aggregate ``rank_distinct_values`` to the middle value, or the mean of the middle two."""
    is_measure = F.col("measure") == measure
    return (
        _value_at_rank("(total + 1) div 2", is_measure) / 2
        + _value_at_rank("total div 2 + 1", is_measure) / 2
    )


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates, followed by exact medians."""
    rows = materialize(rows)
    measures = {name: value.cast("double") for name, value in medians.items()}
    # percentile keeps one counter per distinct value, so an approximate cardinality check suffices.
    cardinality = sum(
        F.approx_count_distinct(value, rsd=0.2) for value in measures.values()
    )
    if _groups_fit_a_task(rows, keys, cardinality):
        frequency = F.col(weight) if weight else 1
        median_exprs = [
            F.percentile(value, 0.5, frequency).alias(name)
            for name, value in measures.items()
        ]
        return rows.groupBy(*keys).agg(*aggregates, *median_exprs)

    medians_df = (
        rank_distinct_values(rows, keys, measures, weight)
        .groupBy(*keys)
        .agg(*[median(name).alias(name) for name in medians])
    )
    return lookup_join(rows.groupBy(*keys).agg(*aggregates), medians_df, keys)


def _groups_fit_a_task(rows: DataFrame, keys: Sequence[str], size: Column) -> bool:
    group_sizes = rows.groupBy(*keys).agg(size.alias("_size"))
    return group_sizes.filter(F.col("_size") > TASK_VALUES).isEmpty()


def _compute_range_offsets(
    partitioned: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame:
    subtotal = F.col("_subtotal")
    group_window = Window.partitionBy(*keys).orderBy("_range")
    return (
        partitioned.groupBy("_range", *keys)
        .agg(F.sum(size).alias("_subtotal"))
        .select(
            "_range",
            *keys,
            _sum_preceding(subtotal, group_window).alias("_earlier"),
            (_sum_over_partition(subtotal, group_window) - subtotal).alias(
                "_elsewhere"
            ),
        )
        .filter(F.col("_elsewhere") > 0)
    )


def _sum_preceding(size: Column, window: WindowSpec) -> Column:
    return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size


def _sum_over_partition(size: Column, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(size).over(unbounded_window)


def _value_at_rank(place: str, chosen: Column) -> Column:
    return F.max(F.when(chosen & (F.col("preceding") < F.expr(place)), F.col("value")))
