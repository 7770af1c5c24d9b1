"""Named tables that dashboards query with SQL.

Each is a temporary view over a table's published files, so no server is needed. Jobs update the
view after each successful refresh; ``register_published_tables`` adds the views to other sessions.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.jobs import listings
from roomlake.jobs.listings import LATEST_SNAPSHOT_TABLE
from roomlake.jobs.warehouse import Warehouse
from roomlake.plans.dashboards.tables import AGENT_TABLES, LISTING_TABLES

REFRESHED_TABLES = (
    "merged_listings",
    "cleaned_listings",
    *LISTING_TABLES,
    *AGENT_TABLES,
)


def refresh_all(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Refresh every named table as of a date and report statistics from its SQL view."""
    listings.merge_platforms(warehouse, run_date)
    listings.build_analytics(warehouse)
    stats_dfs = [
        _compute_table_stats(warehouse.spark, name)
        for name in (LATEST_SNAPSHOT_TABLE, *REFRESHED_TABLES)
    ]
    report_df = reduce(DataFrame.union, stats_dfs).select(
        F.lit(run_date).alias("run_date"), "*"
    )
    return warehouse.by_day("table_figures")[run_date].replace(report_df)


def register_published_tables(warehouse: Warehouse) -> None:
    """Register the latest published version of each table as a view in this session."""
    warehouse.name(
        LATEST_SNAPSHOT_TABLE,
        warehouse.latest_snapshot_b(listings.get_last_merge_date(warehouse)),
    )
    for name in REFRESHED_TABLES:
        if warehouse.table(name).exists():
            warehouse.name(name, warehouse.table(name).read())


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL query against the named tables."""
    register_published_tables(warehouse)
    return warehouse.spark.sql(statement)


def _compute_table_stats(spark: SparkSession, table_name: str) -> DataFrame:
    df = spark.sql(f"SELECT * FROM {table_name}")
    room_count_expr = "count(DISTINCT room_id)" if "room_id" in df.columns else "NULL"
    total_expr = (
        "coalesce(sum(property_count), 0)" if "property_count" in df.columns else "NULL"
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        F.expr(room_count_expr).cast("bigint").alias("room_count"),
        F.expr(total_expr).cast("bigint").alias("property_total"),
    )
