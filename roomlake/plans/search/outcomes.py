"""Evaluate the recommendation score against observed delistings."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlake.operators.ranking import with_running_total
from roomlake.plans.search.scores import scored_rooms
from roomlake.session import materialize
from roomlake.sources.inputs import list_run_dates, filter_by_day

MEASURES = ("score", "price_rank", "facility_rank")


def get_latest_listed_ids(
    responses: DataFrame, parse_rooms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return distinct room IDs from the latest run date that has any. Older dates aren't parsed."""
    for day in reversed([None, *list_run_dates(responses)]):
        ids = materialize(
            parse_rooms(filter_by_day(responses, day)).select("room_id").distinct()
        )
        if not ids.isEmpty():
            break
    return ids


def departures_by_decile(
    listings: DataFrame, active_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Count scored rooms missing from ``active_ids`` by platform, measure and decile.

    ``auc`` is the probability that a delisted room has a higher value than an active one, with ties
    counting as half. It is computed from the rank sum of delisted rooms to avoid a pairwise join.
    Platforms with no active listings are excluded because they probably weren't crawled.
    """
    crawled_platforms = [
        platform for platform, ids in active_ids.items() if not ids.isEmpty()
    ]
    active_dfs = [
        ids.select(
            "room_id", F.lit(platform).alias("platform"), F.lit(True).alias("stays")
        )
        for platform, ids in active_ids.items()
    ]
    group_keys = ["platform", "measure"]
    value_counts = (
        scored_rooms(listings, "platform")
        .filter(F.col("platform").isin(crawled_platforms))
        .join(reduce(DataFrame.union, active_dfs), ["room_id", "platform"], "left")
        .unpivot(["platform", "stays"], list(MEASURES), "measure", "value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rooms"), F.count_if(F.isnull("stays")).alias("gone"))
    )
    deciles = (
        with_running_total(value_counts, ["value"], group_keys, "rooms")
        .groupBy(
            *group_keys, F.expr("CAST(1 + 10 * preceding DIV total AS int) AS decile")
        )
        .agg(
            F.sum("rooms").alias("room_count"),
            F.sum("gone").alias("gone_count"),
            F.expr("sum(gone * (preceding + rooms / 2)) AS rank_sum"),
        )
    )
    n_rooms, n_delisted, rank_sum = (
        F.sum(name).over(Window.partitionBy(*group_keys)).cast("double")
        for name in deciles.columns[-3:]
    )
    auc = F.try_divide(
        rank_sum - n_delisted * n_delisted / 2, n_delisted * (n_rooms - n_delisted)
    )
    return deciles.withColumn("auc", auc).drop("rank_sum")
