"""Estimate quantiles, distinct counts and frequent items with sketches.

Each task aggregates its rows into fixed-size sketches and only the sketches are shuffled, so data
skew has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district_or_other
from roomlake.operators.rows import expand_for_subtotals
from roomlake.plans.agents.registry import has_registration_number

PERCENTILES = (5, 25, 50, 75, 95, 99)

# KLL sketch size. The sketch retains actual bigint values; rank error is at most about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Agencies with 1% of rows must be reported and those below 0.5% must not, so use the midpoint.
# This many counters keeps the estimation error below 0.1% of the row count.
HEAVY_HITTER_SHARE = 0.0075
HEAVY_HITTER_COUNTERS = 4_000


def price_quantiles(adverts: DataFrame) -> DataFrame:
    """Estimate deposit and rent quantiles per district and overall."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for name in ("deposit", "rent")
    ]
    estimates = F.kll_sketch_get_quantile_bigint("sketch", F.lit(probabilities))
    estimates_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), estimates)
    return (
        expand_for_subtotals(_with_district(adverts), ["district"])
        .groupBy("district")
        .agg(F.array(*summaries).alias("summaries"))
        .select("district", F.inline("summaries"))
        .filter("value_count > 0")
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("district", "measure", "percent", "value_count", "estimate")
    )


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of rooms and agencies per district and day."""
    agency = F.when(has_registration_number(), F.col("registration_number"))
    return (
        _with_district(snapshots)
        .groupBy("ds", "district")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("room_id", HLL_PRECISION).alias("rooms"),
            F.hll_sketch_agg(agency, HLL_PRECISION).alias("agencies"),
        )
    )


def weekly_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` by district and week, with totals, without rescanning snapshots."""
    week_start = F.date_sub("ds", F.weekday("ds")).cast("string")
    return (
        expand_for_subtotals(
            sketches.withColumn("week", week_start), ["district", "week"]
        )
        .groupBy("district", "week")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("rooms")).alias("room_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("agencies")).alias("agency_estimate"),
        )
    )


def heavy_agencies(snapshots: DataFrame) -> DataFrame:
    """Find agencies that account for about 1% of rows or more, using a frequent-items sketch."""
    max_items = int(2 / HEAVY_HITTER_SHARE)
    top_k = F.expr(
        f"approx_top_k(registration_number, {max_items}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        snapshots.filter(has_registration_number())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(
            F.inline("top").alias("registration_number", "row_estimate"), "total_rows"
        )
        .filter(F.col("row_estimate") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
    )


def _with_district(adverts: DataFrame) -> DataFrame:
    return adverts.withColumn("district", extract_district_or_other("address"))
