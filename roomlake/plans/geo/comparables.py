"""K-nearest-neighbour (kNN) search for comparable rooms of similar floor area.

A self-join on the search radius would scale quadratically with room density. Three optimizations
keep the search roughly linear while still returning exact results:

1. Rooms with the same coordinates and area are grouped into a site. The search runs once per
   site, and only the site's smallest room ids can be selected as comparables.
2. A site's neighbours along a Z-order curve give an upper bound on its search radius (Yao, Li
   and Kumar, "K Nearest Neighbor Queries and KNN-Joins in Large Relational Databases", 2010). The
   search then uses a grid with cells of about that size.
3. Where many sites share coordinates, rooms that can never win the id tie-break are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlake.functions import geo
from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.functions.prices import monthly_cost
from roomlake.functions.values import is_finite
from roomlake.operators import spatial
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.operators.rows import top_per_key
from roomlake.session import materialize

NUM_COMPARABLES = 5
RADIUS_METRES = 300
AREA_TOLERANCE = 5

# One extra, because a site's neighbours can include the query room, which is removed at the end.
_NEIGHBOURS_PER_SITE = NUM_COMPARABLES + 1
_CELL_SIZES = (1.25, 5.0, 20.0, 80.0, 320.0)
_SITE_KEY = (*COORDINATE_COLUMNS, "area")


def comparable_listings(listings: DataFrame) -> DataFrame:
    """Return each geolocated, priced room's monthly cost and the median cost of its comparables."""
    is_valid = (
        geo.has_valid_coordinates() & (F.col("area") > 0) & monthly_cost().isNotNull()
    )
    rooms = materialize(
        listings.filter(is_valid).select(
            "room_id",
            *COORDINATE_COLUMNS,
            F.col("area").cast("double").alias("area"),
            monthly_cost().alias("monthly_cost"),
        )
    )
    finite_area = rooms.filter(is_finite(F.col("area")))
    candidates = _partition_by_z_order(
        top_per_key(
            finite_area, _SITE_KEY, ["room_id"], _NEIGHBOURS_PER_SITE, "site_rank"
        )
    )
    site_neighbours = _nearest_per_site(
        _sites_with_search_radius(candidates), _prune_candidates(candidates)
    )

    others = F.filter(
        "nearest", lambda neighbour: neighbour["other_id"] != F.col("room_id")
    )
    rooms = lookup_join(rooms, site_neighbours, _SITE_KEY).withColumn(
        "nearest", F.slice(others, 1, NUM_COMPARABLES)
    )
    count = F.coalesce(F.array_size("nearest"), F.lit(0))
    costs = F.sort_array("nearest.other_cost")
    lower, upper = (F.get(costs, F.shiftright(n, 1)) for n in (count - 1, count))
    return rooms.select(
        "room_id",
        "monthly_cost",
        count.alias("comparable_count"),
        F.get("nearest", 0)["other_id"].alias("nearest_room_id"),
        ((lower + upper) / 2).alias("comparable_cost"),
    )


def _area_band(width: int, offset: int = 0) -> Column:
    return F.floor((F.col("area") + offset) / width)


def _partition_by_z_order(candidates: DataFrame) -> DataFrame:
    """Range-partition rooms by area band and Z-order, storing the partition id in ``stretch``."""
    northing, easting = geo.project_to_metres()
    partitioned = candidates.withColumns(
        {
            "band": _area_band(AREA_TOLERANCE),
            "curve": geo.z_order(F.floor(northing * 4), F.floor(easting * 4)),
        }
    ).repartitionByRange("band", "curve", "room_id")
    return materialize(partitioned.withColumn("stretch", F.spark_partition_id()))


def _sites_with_search_radius(candidates: DataFrame) -> DataFrame:
    """Return one row per site with ``reach``, an upper bound on its nearest-neighbour distances."""
    z_order_window = Window.partitionBy("stretch").orderBy("band", "curve", "room_id")
    z_order_neighbours = F.collect_list(F.struct("x", "y", "z", "area")).over(
        z_order_window.rowsBetween(-NUM_COMPARABLES, NUM_COMPARABLES)
    )

    def squared_chord_to(neighbour: Column) -> Column:
        squared_chord = sum(F.pow(neighbour[axis] - F.col(axis), 2) for axis in "xyz")
        return F.when(
            F.abs(neighbour["area"] - F.col("area")) <= AREA_TOLERANCE, squared_chord
        )

    squared_chords = F.array_sort(F.transform("beside", squared_chord_to))
    # Add one metre of tolerance for rounding differences between this bound and the search.
    upper_bound = (
        geo.chord_to_metres(F.get(squared_chords, _NEIGHBOURS_PER_SITE - 1)) + 1
    )
    return (
        candidates.withColumns(geo.unit_vector())
        .withColumn("beside", z_order_neighbours)
        .filter("site_rank = 1")
        .select(
            *_SITE_KEY,
            F.explode(F.array(F.least(upper_bound, F.lit(RADIUS_METRES)))).alias(
                "reach"
            ),
        )
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Drop rooms that are always outranked by k rooms with smaller ids at the same coordinates.

    Here k is ``_NEIGHBOURS_PER_SITE``. A search's area range is twice as wide as an area band, so
    any overlap includes one end of the band. A room with k smaller ids between itself and each end
    can therefore never be selected. A running minimum id in each of k hash buckets detects this
    without collecting lists. Checking within a range partition is sufficient, so a heavily skewed
    location is never sorted in a single task.
    """
    room_id = F.col("room_id")
    band_window = Window.partitionBy("stretch", *COORDINATE_COLUMNS, "band")

    def is_dominated(area_order: Column) -> Column:
        running_window = band_window.orderBy(area_order, room_id).rowsBetween(
            Window.unboundedPreceding, 0
        )
        min_ids = [
            F.min(F.when(F.col("class") == bucket, room_id)).over(running_window)
            for bucket in range(_NEIGHBOURS_PER_SITE)
        ]
        return (
            F.greatest(*[F.coalesce(min_id, room_id) for min_id in min_ids]) < room_id
        )

    return (
        candidates.withColumn(
            "class", F.pmod(F.xxhash64(room_id), F.lit(_NEIGHBOURS_PER_SITE))
        )
        .withColumn(
            "is_beaten", is_dominated(F.asc("area")) & is_dominated(F.desc("area"))
        )
        .filter(~F.col("is_beaten"))
    )


def _nearest_per_site(sites: DataFrame, candidates: DataFrame) -> DataFrame:
    cell_sizes = F.lit(list(_CELL_SIZES))
    grid, radius = F.col("grid"), F.col("reach")
    cell_size = F.get(cell_sizes, grid)
    band_width = 2 * AREA_TOLERANCE

    targets = candidates.select(
        *COORDINATE_COLUMNS,
        _area_band(band_width).alias("band"),
        F.col("area").alias("other_area"),
        F.col("room_id").alias("other_id"),
        F.col("monthly_cost").alias("other_cost"),
        F.explode(F.lit(list(range(len(_CELL_SIZES))))).alias("grid"),
    )
    bands = [
        _area_band(band_width, offset) for offset in (-AREA_TOLERANCE, AREA_TOLERANCE)
    ]
    probes = sites.withColumn(
        "grid", sum((radius > size).cast("int") for size in _CELL_SIZES[:-1])
    ).withColumn("band", F.explode(F.array_distinct(F.array(*bands))))

    pairs = spatial.join_within_radius(
        spatial.build_probes(probes, radius, cell_size, grid),
        never_broadcast(spatial.build_targets(targets, cell_size, grid)),
        ["band"],
    ).filter(F.abs(F.col("other_area") - F.col("area")) <= AREA_TOLERANCE)
    neighbour_columns = ["distance", "other_id", "other_cost"]
    return (
        top_per_key(
            pairs.select(*_SITE_KEY, *neighbour_columns),
            _SITE_KEY,
            neighbour_columns,
            _NEIGHBOURS_PER_SITE,
            "place",
        )
        .groupBy(*_SITE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*neighbour_columns))).alias("nearest")
        )
    )
