"""Grid-based analysis: service area filtering, price tiles and density hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions.geo import geohash, has_valid_coordinates
from roomlake.operators.graph import with_component
from roomlake.operators.joins import lookup_join
from roomlake.operators.ranking import summarize
from roomlake.operators.rows import evaluate_once
from roomlake.session import materialize

# The 62 geohash cells of the service area.
SERVICE_CELLS = (
    "wydnp",
    "wydjh",
    "wydjj",
    "wydjk",
    "wydjm",
    "wydjn",
    "wydjp",
    "wydjq",
    "wydjr",
    "wydjs",
    "wydjt",
    "wydju",
    "wydjv",
    "wydjw",
    "wydjx",
    "wydjy",
    "wydjz",
    "wydq0",
    "wydq1",
    "wydq2",
    "wydq3",
    "wydq4",
    "wydq5",
    "wydq6",
    "wydq7",
    "wydq8",
    "wydq9",
    "wydqd",
    "wydqe",
    "wydqh",
    "wydqk",
    "wydqs",
    "wydm0",
    "wydm1",
    "wydm2",
    "wydm3",
    "wydm4",
    "wydm5",
    "wydm6",
    "wydm7",
    "wydm8",
    "wydm9",
    "wydmb",
    "wydmc",
    "wydmd",
    "wydme",
    "wydmf",
    "wydmg",
    "wydmh",
    "wydmj",
    "wydmk",
    "wydmm",
    "wydms",
    "wydmt",
    "wydmu",
    "wydmv",
    "wydmw",
    "wydmy",
    "wydhzw",
    "wydhzx",
    "wydhzy",
    "wydhzz",
)

TILE_ZOOMS = (5, 6, 7)

# Hotspot cells are about 220 m on each side.
CELLS_PER_LATITUDE_DEGREE = 500
CELLS_PER_LONGITUDE_DEGREE = 400
DENSITY_FACTOR = 2
_CELL_ROW_STRIDE = 100_000


def in_service_area(listings: DataFrame) -> DataFrame:
    """Return the rooms inside the service area, with their geohash and matching service cell."""
    precisions = sorted({len(cell) for cell in SERVICE_CELLS})
    prefixes = [F.substring("geohash", 1, precision) for precision in precisions]
    cell = F.coalesce(
        *[F.when(prefix.isin(*SERVICE_CELLS), prefix) for prefix in prefixes]
    )
    geohashed = evaluate_once(listings, geohash=geohash(precisions[-1]))
    return geohashed.select("room_id", "geohash", cell.alias("cell")).filter(
        F.col("cell").isNotNull()
    )


def price_tiles(points: DataFrame) -> DataFrame:
    """Aggregate price map points into counts and medians per geohash tile at each zoom level."""
    geohashed = evaluate_once(
        points.filter(has_valid_coordinates()), geohash=geohash(max(TILE_ZOOMS))
    )
    tiles = F.array(*[F.substring("geohash", 1, zoom) for zoom in TILE_ZOOMS])
    return summarize(
        geohashed.select(F.explode(tiles).alias("tile"), "deposit", "rent_fee"),
        ["tile"],
        [F.length("tile").alias("zoom"), F.count("*").alias("listing_count")],
        {"median_deposit": F.col("deposit"), "median_rent_fee": F.col("rent_fee")},
    )


def hotspots(listings: DataFrame) -> DataFrame:
    """Find cells with at least twice the mean room count and cluster adjacent ones into hotspots."""

    def cell_index(column: str, cells_per_degree: int) -> Column:
        return F.floor(F.col(column).cast("double") * cells_per_degree).cast("int")

    cells = materialize(
        listings.filter(has_valid_coordinates())
        .groupBy(
            cell_index("latitude", CELLS_PER_LATITUDE_DEGREE).alias("cell_y"),
            cell_index("longitude", CELLS_PER_LONGITUDE_DEGREE).alias("cell_x"),
        )
        .agg(F.count("*").alias("listing_count"))
        .withColumn(
            "cell", F.col("cell_y").cast("bigint") * _CELL_ROW_STRIDE + F.col("cell_x")
        )
    )
    cell_count, room_count = cells.agg(F.count("*"), F.sum("listing_count")).first()
    dense_cells = cells.filter(
        F.col("listing_count") * cell_count >= DENSITY_FACTOR * (room_count or 0)
    )

    # Checking the east neighbour and the three north neighbours finds each adjacent pair once.
    offsets = (1, _CELL_ROW_STRIDE - 1, _CELL_ROW_STRIDE, _CELL_ROW_STRIDE + 1)
    neighbour = F.explode(F.array(*[F.col("cell") + offset for offset in offsets]))
    edges = dense_cells.select("cell", neighbour.alias("other")).join(
        dense_cells.select(F.col("cell").alias("other")), "other", "left_semi"
    )
    labelled = with_component(dense_cells, "cell", edges, "hotspot_id")
    hotspot_sizes = labelled.groupBy("hotspot_id").agg(
        F.count("*").alias("hotspot_cells"),
        F.sum("listing_count").alias("hotspot_listings"),
    )
    return lookup_join(labelled, hotspot_sizes, ["hotspot_id"]).drop("cell")
