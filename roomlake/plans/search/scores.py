"""Recommendation scoring: a weighted sum of each room's price rank and facility rank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.addresses import extract_district
from roomlake.functions.prices import exact_cost, monthly_cost
from roomlake.operators.joins import choose_join_hint, lookup_join
from roomlake.operators.ranking import rank_distinct_values
from roomlake.operators.rows import top_per_key, expand_for_subtotals
from roomlake.session import materialize

PRICE_WEIGHT = 3
FACILITY_WEIGHT = 2

# Points by threshold: minimum facility count, or maximum distance to the nearest one in metres.
POINTS_BY_COUNT = {
    "market": {1: 3},
    "subway": {1: 3},
    "restaurant": {1: 1, 6: 2, 16: 3},
    "hospital": {1: 1, 8: 2, 21: 3},
}
POINTS_BY_DISTANCE = {
    "store": {100: 3, 300: 2, 500: 1},
    "cafe": {100: 3, 300: 2, 500: 1},
}
SUNNY_POINTS = 3
SHADY_POINTS = -3

POINT_COLUMNS = tuple(
    f"{name}_points"
    for name in (
        "market",
        "store",
        "subway",
        "restaurant",
        "cafe",
        "hospital",
        "direction",
    )
)


def with_points(listings: DataFrame) -> DataFrame:
    """Add the seven ``POINT_COLUMNS`` and their sum, ``total_points``."""
    direction = F.col("direction")
    point_exprs = {
        "direction_points": F.when(direction.contains("남"), SUNNY_POINTS)
        .when(direction.contains("서") | direction.contains("북"), SHADY_POINTS)
        .otherwise(0)
    }
    for name, tiers in POINTS_BY_COUNT.items():
        count = F.col(f"{name}_count")
        point_exprs[f"{name}_points"] = _max_or_zero(
            [F.when(count >= threshold, points) for threshold, points in tiers.items()]
        )
    for name, tiers in POINTS_BY_DISTANCE.items():
        distance = F.col(f"nearest_{name}_distance")
        point_exprs[f"{name}_points"] = _max_or_zero(
            [
                F.when(distance <= threshold, points)
                for threshold, points in tiers.items()
            ]
        )
    return listings.withColumns(point_exprs).withColumn(
        "total_points", sum(map(F.col, POINT_COLUMNS))
    )


def scored_rooms(listings: DataFrame, *keep: str) -> DataFrame:
    """Return priced rooms with both ranks and the score. Lower cost and more points rank higher.

    Ranks are computed over the distinct costs and point totals and then joined back, which avoids
    sorting the rooms themselves.
    """
    rooms = materialize(
        with_points(listings.filter(monthly_cost().isNotNull())).select(
            "room_id",
            monthly_cost().alias("monthly_cost"),
            "total_points",
            *keep,
            (-exact_cost()).alias("saving"),
        )
    )
    rank_sources = {"price_rank": "saving", "facility_rank": "total_points"}
    data_type = rooms.schema["saving"].dataType
    ranks = materialize(
        rank_distinct_values(
            rooms,
            [],
            {
                rank: F.col(source).cast(data_type)
                for rank, source in rank_sources.items()
            },
        )
    )
    hint = choose_join_hint(ranks)
    for rank, source in rank_sources.items():
        rank_lookup = ranks.filter(F.col("measure") == rank).select(
            F.col("value").cast(rooms.schema[source].dataType).alias(source),
            (F.col("preceding") + 1).alias(rank),
        )
        rooms = lookup_join(rooms, rank_lookup.hint(hint), [source])
    score = PRICE_WEIGHT * F.col("price_rank") + FACILITY_WEIGHT * F.col(
        "facility_rank"
    )
    return rooms.withColumn("score", score).drop("saving")


def score_desc_order() -> list[Column]:
    return [F.desc("score"), F.asc("room_id")]


def top_listings(listings: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` rooms by score, per district and overall (district 'all')."""
    rooms = scored_rooms(
        listings.withColumn("district", extract_district("address")), "district"
    )
    candidates = expand_for_subtotals(rooms, ["district"]).filter(
        F.col("district").isNotNull()
    )
    return top_per_key(
        candidates, ["district"], score_desc_order(), count, "result_rank"
    ).select(
        "district", "result_rank", "room_id", "score", "monthly_cost", "total_points"
    )


def _max_or_zero(columns: list[Column]) -> Column:
    return F.greatest(*columns, F.lit(0))
