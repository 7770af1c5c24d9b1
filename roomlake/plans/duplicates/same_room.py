"""Detect near-duplicate adverts for the same physical room that the exact-match merge misses.

Two listings are near-duplicates if they have the same price and floor, similar areas and nearby
coordinates. Locations are matched within a radius because platform B obfuscates its coordinates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions import geo
from roomlake.functions.floors import floor_label
from roomlake.functions.geo import COORDINATE_COLUMNS
from roomlake.functions.values import is_finite
from roomlake.operators import spatial
from roomlake.operators.graph import with_component
from roomlake.operators.joins import lookup_join, never_broadcast
from roomlake.operators.rows import top_per_key
from roomlake.session import materialize

RADIUS_METRES = 100
AREA_TOLERANCE = 1

# Any two points in a grid cell of this size are within RADIUS_METRES of each other.
_CLIQUE_CELL_SIZE = 64
_SEARCH_CELL_SIZE = 4 * _CLIQUE_CELL_SIZE
_WITNESS_COUNT = 8

# Two bounding boxes are compared by brute force once they have at most this many site pairs.
_MAX_BRUTE_FORCE_PAIRS = 256
_AXES = ("x", "y", "z", "area")

_MATCH_COLUMNS = ("deposit", "rent", "label")
_SITE_KEY = (*_MATCH_COLUMNS, *COORDINATE_COLUMNS, "area")


def look_alike_pairs(listings: DataFrame) -> DataFrame:
    """Return all pairs of near-duplicate listings.

    The join key includes price, floor, area band and grid cell, so cost scales with the number of
    matching pairs. That number is quadratic in a room's duplicates; ``clusters`` avoids this.
    """
    rooms = materialize(
        _filter_comparable_rooms(listings).select("room_id", "platform", *_SITE_KEY)
    )
    other_rooms = rooms.withColumnsRenamed(
        {"room_id": "other_room_id", "platform": "other_platform"}
    )
    pairs = _join_similar_rooms(rooms, other_rooms).filter(
        F.col("room_id") < F.col("other_room_id")
    )
    return pairs.select(
        "room_id",
        "other_room_id",
        F.col("distance").alias("distance_m"),
        (F.col("platform") != F.col("other_platform")).alias("cross_platform"),
    )


def clusters(listings: DataFrame) -> DataFrame:
    """Cluster near-duplicate listings into connected components without enumerating all pairs.

    Rooms in the same small grid cell and area band all match, so they form a clique. One edge is
    enough to connect two cliques, and a few sampled sites (witnesses) per clique nearly always
    provide it. Dense cliques that remain disconnected are subdivided into smaller bounding boxes
    until an edge is found or ruled out.
    """
    listings = materialize(
        listings.select(
            "room_id",
            "registration_number",
            "floor",
            "deposit",
            "rent",
            "area",
            *COORDINATE_COLUMNS,
        )
    )
    members = _assign_cliques(_filter_comparable_rooms(listings))
    sites = materialize(members.select("clique", *_SITE_KEY).distinct())

    order_by = ["area", F.xxhash64(*COORDINATE_COLUMNS)]
    sampled_sites = top_per_key(
        sites, ["clique"], order_by, _WITNESS_COUNT, "place"
    ).drop("place")
    edges = _join_similar_rooms(
        sites, sampled_sites.withColumnRenamed("clique", "other"), salted=False
    )
    cliques = sites.groupBy("clique").agg(F.count("*").alias("sites"))
    cliques = with_component(cliques, "clique", edges.select("clique", "other"), "part")
    cliques = materialize(cliques)

    dense_cliques = cliques.filter(F.col("sites") > _WITNESS_COUNT)
    if dense_cliques.isEmpty():
        cliques = cliques.withColumn("cluster_id", F.col("part"))
    else:
        missed_edges = _link_dense_cliques(
            lookup_join(sites, dense_cliques, ["clique"], "inner")
        )
        cliques = with_component(cliques, "part", missed_edges, "cluster_id")

    assignments = lookup_join(members, cliques, ["clique"]).select(
        "room_id", "cluster_id"
    )
    rooms = materialize(
        listings.join(assignments, "room_id", "left").select(
            "room_id",
            F.coalesce("cluster_id", "room_id").alias("cluster_id"),
            F.nullif("registration_number", F.lit("")).alias("agency"),
        )
    )
    cluster_stats = rooms.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("agency").alias("agency_count"),
    )
    return lookup_join(rooms, cluster_stats, ["cluster_id"]).drop("agency")


def _filter_comparable_rooms(listings: DataFrame) -> DataFrame:
    rooms = listings.withColumns(
        {"label": floor_label(F.col("floor")), "area": F.col("area").cast("double")}
    )
    return rooms.filter(geo.has_valid_coordinates() & is_finite(F.col("area"))).dropna(
        subset=list(_MATCH_COLUMNS)
    )


def _join_similar_rooms(
    rooms: DataFrame, other_rooms: DataFrame, *extra_keys: str, salted: bool = True
) -> DataFrame:
    def area_band(offset: int) -> Column:
        return F.floor((F.col("area") + offset) / (2 * AREA_TOLERANCE))

    bands = F.array_distinct(
        F.array(area_band(-AREA_TOLERANCE), area_band(AREA_TOLERANCE))
    )
    probes = spatial.build_probes(
        rooms.withColumn("band", F.explode(bands)), RADIUS_METRES, _SEARCH_CELL_SIZE
    )
    other_rooms = other_rooms.withColumn("band", area_band(0)).withColumnRenamed(
        "area", "other_area"
    )
    targets = spatial.build_targets(other_rooms, _SEARCH_CELL_SIZE)
    targets = targets if salted else never_broadcast(targets)
    pairs = spatial.join_within_radius(
        probes, targets, [*_MATCH_COLUMNS, "band", *extra_keys], salted=salted
    )
    return pairs.filter(F.abs(F.col("area") - F.col("other_area")) <= AREA_TOLERANCE)


def _assign_cliques(rooms: DataFrame) -> DataFrame:
    """Add a ``clique`` column holding the smallest room id in each clique."""
    area = F.col("area")
    clique_key = [*_MATCH_COLUMNS, "cell", "band"]
    rooms = rooms.select("room_id", *_SITE_KEY).withColumns(
        {
            "cell": spatial.grid_cell_key(_CLIQUE_CELL_SIZE),
            "band": area - F.pmod(area, F.lit(AREA_TOLERANCE)),
        }
    )
    clique_ids = rooms.groupBy(*clique_key).agg(F.min("room_id").alias("clique"))
    return materialize(lookup_join(rooms, clique_ids, clique_key).drop("cell", "band"))


def _link_dense_cliques(sites: DataFrame) -> DataFrame:
    """Find edges between components (``part`` values) connected by sites in dense cliques.

    Candidates are pairs of bounding boxes. Pairs that are too far apart are pruned, and a single
    matching site pair resolves their two components. The remaining boxes are bisected along every
    axis until they are small enough to compare by brute force.
    """
    sites = sites.withColumns({"box": F.array("clique"), **geo.unit_vector()})
    sites = materialize(
        sites.select("box", "part", *_MATCH_COLUMNS, *COORDINATE_COLUMNS, *_AXES)
    )
    edge_columns = ["part", "other_part"]
    edge_batches = []
    boxes = _bounding_boxes(sites)
    pairs = _pair_nearby_cliques(boxes)
    while True:
        pairs = materialize(
            pairs.filter("part < other_part").filter(_within_limits(_box_gap))
        )
        is_small = F.col("sites") * F.col("other_sites") <= _MAX_BRUTE_FORCE_PAIRS
        points = sites.select("box", F.struct(*_AXES).alias("site"))
        site_pairs = lookup_join(
            pairs.filter(is_small).drop("site", "other_site"), points, ["box"]
        )
        site_pairs = lookup_join(site_pairs, _with_other_prefix(points), ["other_box"])
        new_edges = [
            df.filter(_within_limits(_site_gap)).select(edge_columns)
            for df in (pairs, site_pairs)
        ]
        edge_batches.append(materialize(reduce(DataFrame.union, new_edges).distinct()))

        pairs = lookup_join(
            pairs.filter(~is_small), edge_batches[-1], edge_columns, "left_anti"
        )
        pairs = materialize(
            pairs.selectExpr("box AS parent", "other_box AS other_parent")
        )
        if pairs.isEmpty():
            return reduce(DataFrame.union, edge_batches)
        boxes_to_split = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("box")
        ).distinct()
        sites = _subdivide_boxes(
            sites, lookup_join(boxes, boxes_to_split, ["box"], "left_semi")
        )
        boxes = _bounding_boxes(sites)
        pairs = lookup_join(
            lookup_join(pairs, boxes, ["parent"]),
            _with_other_prefix(boxes),
            ["other_parent"],
        )


def _bounding_boxes(sites: DataFrame) -> DataFrame:
    """Compute each box's bounds, ``sites`` count and a representative ``site`` with its coordinates."""
    boxes = sites.groupBy("box", "part", *_MATCH_COLUMNS).agg(
        F.count("*").alias("sites"),
        F.min(F.struct(*_AXES, *COORDINATE_COLUMNS)).alias("site"),
        F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
    )
    return materialize(boxes.withColumn("parent", F.slice("box", 1, F.size("box") - 1)))


def _pair_nearby_cliques(cliques: DataFrame) -> DataFrame:
    """Pair the bounding boxes of nearby cliques. Each spans less than ``RADIUS_METRES``."""
    cliques = cliques.withColumns(
        {name: F.col("site")[name] for name in COORDINATE_COLUMNS}
    )
    band = F.floor(F.col("site.area") / AREA_TOLERANCE)
    bands = F.explode(
        F.array(*[F.try_add(band, F.lit(offset)) for offset in (-1, 0, 1)])
    )
    probes = spatial.build_probes(
        cliques, 3 * RADIUS_METRES, _SEARCH_CELL_SIZE
    ).withColumn("band", bands)
    join_keys = [*_MATCH_COLUMNS, "cell", "band"]
    targets = cliques.withColumns(
        {"cell": spatial.grid_cell_key(_SEARCH_CELL_SIZE), "band": band}
    )
    return probes.join(_with_other_prefix(targets, *join_keys), join_keys)


def _subdivide_boxes(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Bisect the given boxes along every axis and return their sites, reassigned to the child boxes."""
    child_bits = [
        F.expr(f"IF({axis} > (low.{axis} + high.{axis}) / 2, '1', '0')")
        for axis in _AXES
    ]
    box_sites = lookup_join(sites, boxes.select("box", "low", "high"), ["box"], "inner")
    box_sites = box_sites.withColumn(
        "box", F.array_append("box", F.concat(*child_bits))
    )
    return materialize(box_sites.drop("low", "high"))


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def _box_gap(axis: str) -> Column:
    return F.expr(
        f"greatest(low.{axis} - other_high.{axis}, other_low.{axis} - high.{axis}, 0)"
    )


def _site_gap(axis: str) -> Column:
    return F.abs(F.col("site")[axis] - F.col("other_site")[axis])


def _within_limits(gap_fn: Callable[[str], Column]) -> Column:
    dx, dy, dz, area_gap = map(gap_fn, _AXES)
    return (dx * dx + dy * dy + dz * dz < geo.chord_limit(F.lit(RADIUS_METRES))) & (
        area_gap <= AREA_TOLERANCE
    )
