"""Asking price history and rent trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlake.functions.prices import monthly_cost
from roomlake.operators.ranking import summarize
from roomlake.operators.rows import conform_to_schema, first_per_key
from roomlake.plans.dashboards.tables import filter_with_district
from roomlake.plans.history.snapshots import (
    Calendar,
    deduplicate_daily,
    room_timeline_window,
)
from roomlake.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, record

PRICE_VERSION_SCHEMA = record(
    room_id=STRING,
    version_no=INT,
    valid_from=DATE,
    valid_to=DATE,
    deposit=BIGINT,
    rent=BIGINT,
    is_last=BOOLEAN,
)

DAYS_PER_WEEK = 7


def build_price_versions(
    latest_versions: DataFrame, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Extend each room's SCD Type 2 price history from its latest version using later snapshots.

    A version is a run of consecutive snapshot days with the same asking price. ``valid_to`` is
    exclusive, and null while the version is current. Only a room's ``is_last`` version can still
    change, so incremental runs need only those rows.
    """
    daily_prices = _daily_prices(snapshots).withColumn(
        "valid_to", calendar.after(F.col("ds"))
    )
    periods = latest_versions.withColumn(
        "valid_to", F.coalesce("valid_to", calendar.first())
    )
    periods = periods.unionByName(
        daily_prices.withColumnRenamed("ds", "valid_from"), True
    )

    prev_period = F.lag(F.struct("valid_to", "deposit", "rent")).over(
        room_timeline_window()
    )
    is_new_version = ~prev_period.eqNullSafe(
        F.expr("struct(valid_from AS valid_to, deposit, rent)")
    )
    running_window = room_timeline_window().rowsBetween(Window.unboundedPreceding, 0)
    versions = (
        periods.withColumn("ds", F.col("valid_from"))
        .withColumn("step", F.coalesce("version_no", is_new_version.cast("int")))
        .withColumn("version_no", F.sum("step").over(running_window))
        .withColumn("is_last", F.lead("ds").over(room_timeline_window()).isNull())
        .groupBy("room_id", "version_no", "deposit", "rent")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.bool_or("is_last").alias("is_last"),
        )
    )
    return conform_to_schema(versions, PRICE_VERSION_SCHEMA)


def rent_trend(snapshots: DataFrame) -> DataFrame:
    """Compute each district's median monthly cost: daily, rolling 7-day and lagged by one week."""
    cost_counts = (
        filter_with_district(deduplicate_daily(snapshots, ["address"]))
        .groupBy("district", "ds", monthly_cost().alias("cost"))
        .agg(F.count("*").alias("rooms"))
    )
    # Explode each day's distinct costs, rather than its rooms, into the 7-day windows containing it.
    windowed_costs = cost_counts.withColumn(
        "age", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    ).withColumn("ds", F.date_add("ds", "age"))
    is_same_day = F.col("age") == 0
    cost = F.col("cost")
    trend = summarize(
        windowed_costs,
        ["district", "ds"],
        [F.sum(F.when(is_same_day, F.col("rooms"))).alias("room_count")],
        {"median_cost": F.when(is_same_day, cost), "median_cost_7d": cost},
        weight="rooms",
    ).filter(F.col("room_count").isNotNull())
    lag_window = (
        Window.partitionBy("district")
        .orderBy(F.unix_date("ds"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return trend.withColumn(
        "median_cost_week_before", F.max("median_cost").over(lag_window)
    )


def _daily_prices(snapshots: DataFrame) -> DataFrame:
    prices = snapshots.select("room_id", "ds", "deposit", "rent")
    return first_per_key(prices, ["room_id", "ds"], ["rent", "deposit"])
