"""Radius and nearest-neighbour searches for places near rooms.

All searches run once per distinct location, regardless of how many rooms share it. Each facility
category has its own grid, sized to the search radius.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions import geo
from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.functions.prices import monthly_cost
from roomlake.functions.values import map_value
from roomlake.operators import spatial
from roomlake.operators.joins import choose_join_hint, lookup_join
from roomlake.operators.ranking import quantile, rank_distinct_values, summarize
from roomlake.operators.rows import (
    ascending_nulls_last,
    repartition_for_compute,
    top_per_key,
)
from roomlake.plans.dashboards.tables import filter_with_district
from roomlake.session import materialize
from roomlake.vocabulary import (
    FACILITIES,
    FACILITY_BY_NAME,
    FACILITY_COUNT_COLUMNS,
    Facility,
)

# Initial radius in metres and growth factor of the expanding nearest-neighbour search.
FIRST_RING_RADIUS = 300
RING_GROWTH_FACTOR = 6

_SEARCH_KEY = ("spot", *COORDINATE_COLUMNS, "kind")


class PlaceIndex:
    """Spatial index of the geolocated places in the given facility categories.

    ``kind`` is a category's index in ``FACILITIES``. The places are broadcast if small enough,
    and are otherwise joined on the grid cell, with skewed cells salted.
    """

    def __init__(self, places: DataFrame, facilities: Sequence[Facility] = FACILITIES):
        self._kinds = {
            facility.code: FACILITIES.index(facility) for facility in facilities
        }
        self._widest_radius = max(facility.radius for facility in facilities)
        code = F.col("category_code")
        self._places = places.filter(
            geo.has_valid_coordinates() & code.isin(*self._kinds)
        ).select(
            "place_id", map_value(code, self._kinds).alias("kind"), *COORDINATE_COLUMNS
        )
        self._join_hint = choose_join_hint(self._places)

    def count_in_reach(self, rooms: DataFrame) -> DataFrame:
        """Compute the facility columns for each location that has at least one place in range."""
        place_counts = self._places.groupBy("kind", *COORDINATE_COLUMNS).agg(
            F.count("*").alias("places")
        )
        category_stats = (
            self._within(self._searches(rooms), place_counts, category_radius())
            .groupBy(*_SEARCH_KEY)
            .agg(
                F.sum("places").alias("places"),
                geo.chord_to_metres(F.min("chord")).alias("nearest"),
            )
        )
        pivot_columns = [
            F.max(F.when(F.col("kind") == kind, F.col(metric))).alias(name)
            for kind, facility in enumerate(FACILITIES)
            for metric, name in [
                ("places", facility.count_column),
                ("nearest", facility.distance_column),
            ]
        ]
        return (
            category_stats.groupBy("spot", *COORDINATE_COLUMNS)
            .agg(*pivot_columns)
            .drop("spot")
        )

    def nearest(
        self,
        rooms: DataFrame,
        count: int,
        first_ring: int,
        *,
        any_distance: bool = False
    ) -> DataFrame:
        """Find the ``count`` nearest places per location and kind, with ``place_rank`` and ``distance``.

        Only searches with fewer than ``count`` matches are retried with a larger radius, so a
        search in a dense area doesn't sort every place within the category's radius.
        """
        radius_limit = (
            F.lit(geo.MAX_DISTANCE_METRES) if any_distance else category_radius()
        )
        max_radius = geo.MAX_DISTANCE_METRES if any_distance else self._widest_radius
        order = ascending_nulls_last(["distance", "place_id"])
        # Places at the same location tie on distance, so only the smallest ids can be selected.
        pruned_places = top_per_key(
            self._places, ["kind", *COORDINATE_COLUMNS], ["place_id"], count, "tie"
        )
        pending = self._searches(rooms)
        prev_radius = -1
        radius = first_ring
        results = []
        while True:
            pairs = self._within(
                pending, pruned_places, F.least(radius_limit, F.lit(radius))
            )
            # Add a null sentinel row per search. It is kept only when there are too few matches.
            candidates = pairs.select(*_SEARCH_KEY, "distance", "place_id").unionByName(
                pending, allowMissingColumns=True
            )
            ranked = top_per_key(candidates, _SEARCH_KEY, order, count, "place_rank")
            ranked = materialize(ranked) if radius < max_radius else ranked
            results.append(ranked.filter(F.col("distance") > prev_radius))
            pending = ranked.filter(F.isnull("distance")).select(*_SEARCH_KEY)
            if radius >= max_radius or pending.isEmpty():
                return reduce(DataFrame.unionByName, results).drop("spot")
            pending = repartition_for_compute(pending, "spot")
            prev_radius = radius
            radius = radius * RING_GROWTH_FACTOR

    def _searches(self, rooms: DataFrame) -> DataFrame:
        """Return one row per distinct valid location and ``kind``.

        The rows are partitioned by ``spot``, a hash of the coordinates. Grouping on keys that
        include it needs no further shuffle as long as the places are broadcast.
        """
        locations = (
            rooms.filter(geo.has_valid_coordinates())
            .select(*COORDINATE_COLUMNS)
            .distinct()
        )
        partitioned = repartition_for_compute(
            locations.withColumn("spot", F.xxhash64(*COORDINATE_COLUMNS)), "spot"
        )
        return partitioned.withColumn(
            "kind", F.explode(F.lit(list(self._kinds.values())))
        )

    def _within(
        self, searches: DataFrame, places: DataFrame, radius: Column
    ) -> DataFrame:
        """Join each search to the places of its kind within ``radius``, which can vary by kind."""
        kind = F.col("kind")
        cell_size = (radius + 1) / 2
        targets = spatial.build_targets(places, cell_size, kind).drop("kind")
        probes = spatial.build_probes(searches, radius, cell_size, kind)
        if self._join_hint == "broadcast":
            return spatial.join_within_radius(probes, F.broadcast(targets))
        return spatial.join_within_radius(probes, targets, salted=True)


def category_radius() -> Column:
    return F.get(F.lit([facility.radius for facility in FACILITIES]), "kind")


def category_name() -> Column:
    return F.get(F.lit([facility.name for facility in FACILITIES]), "kind")


def with_facilities(rooms: DataFrame, places: DataFrame) -> DataFrame:
    """Add the twelve facility columns: each category's in-range place count and nearest distance.

    ``rooms`` is read twice, so it should be cheap to read.
    """
    facility_stats = PlaceIndex(places).count_in_reach(rooms)
    return lookup_join(rooms, facility_stats, COORDINATE_COLUMNS).fillna(
        0, list(FACILITY_COUNT_COLUMNS)
    )


def measured_facilities(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Recompute the facility columns per room id from the current places, ignoring stored values."""
    rooms = materialize(listings.select("room_id", *COORDINATE_COLUMNS))
    return with_facilities(rooms, places).drop(*COORDINATE_COLUMNS)


def outdated_facilities(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Find the facility categories that each geolocated listing has gained or lost since it was stored.

    The stored columns are computed once, when a room is first seen, and searches filter on them.
    """
    counts = F.array(*FACILITY_COUNT_COLUMNS)
    distances = F.array(*[facility.distance_column for facility in FACILITIES])
    rooms = listings.filter(geo.has_valid_coordinates()).select(
        "room_id", *COORDINATE_COLUMNS, counts.alias("stored")
    )
    return (
        with_facilities(materialize(rooms), places)
        .select("*", F.posexplode("stored").alias("kind", "stored_count"))
        .select(
            "room_id",
            category_name().alias("category"),
            "stored_count",
            F.get(counts, "kind").alias("current_count"),
            F.get(distances, "kind").alias("current_distance"),
        )
        .filter("(coalesce(stored_count, 0) > 0) != (current_count > 0)")
    )


def nearest_places(listings: DataFrame, places: DataFrame, count: int = 3) -> DataFrame:
    """Return each listing's nearest places per category, within that category's radius."""
    rooms = materialize(listings.select("room_id", *COORDINATE_COLUMNS))
    nearest = PlaceIndex(places).nearest(rooms, count, FIRST_RING_RADIUS)
    nearest_with_names = lookup_join(
        nearest, places.select("place_id", "place_name"), ["place_id"]
    )
    return lookup_join(rooms, nearest_with_names, COORDINATE_COLUMNS, "inner").select(
        "room_id",
        category_name().alias("category"),
        "place_rank",
        "place_id",
        "place_name",
        F.col("distance").alias("distance_m"),
    )


def radius_coverage(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute nearest-place distance quantiles and radius coverage per district and category."""
    by_location = filter_with_district(listings).groupBy(
        "district", *COORDINATE_COLUMNS
    )
    room_counts = materialize(by_location.agg(F.count("*").alias("rooms")))
    nearest = PlaceIndex(places).nearest(
        room_counts, 1, FIRST_RING_RADIUS, any_distance=True
    )
    distances = lookup_join(room_counts, nearest, COORDINATE_COLUMNS, "inner")
    covered_count = F.when(
        F.col("value") <= category_radius(), F.col("copies")
    ).otherwise(0)
    return (
        rank_distinct_values(
            distances, ["district", "kind"], {"distance": F.col("distance")}, "rooms"
        )
        .groupBy("district", category_name().alias("category"))
        .agg(
            F.sum("copies").alias("listing_count"),
            F.sum(covered_count).alias("covered_count"),
            quantile(1, 2).alias("median_m"),
            quantile(9, 10).alias("p90_m"),
            F.max("value").alias("max_m"),
        )
    )


def station_areas(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate listing count, mean distance and median monthly cost by nearest subway station."""
    subway = FACILITY_BY_NAME["subway"]
    rooms = materialize(
        listings.select(*COORDINATE_COLUMNS, monthly_cost().alias("monthly_cost"))
    )
    nearest = PlaceIndex(places, [subway]).nearest(rooms, 1, first_ring=subway.radius)
    station_stats = summarize(
        lookup_join(rooms, nearest, COORDINATE_COLUMNS, "inner").select(
            "place_id", "distance", "monthly_cost"
        ),
        ["place_id"],
        [
            F.count("*").alias("listing_count"),
            F.avg("distance").alias("mean_distance_m"),
        ],
        {"median_monthly_cost": F.col("monthly_cost")},
    )
    stations = places.filter(
        geo.has_valid_coordinates() & (F.col("category_code") == subway.code)
    )
    report = stations.select("place_id", "place_name").join(
        station_stats, "place_id", "left"
    )
    return report.fillna(0, ["listing_count"])
