"""Distance joins implemented as equi-joins on grid cells.

Each target is indexed by its containing cell, and each probe is replicated to the cells its radius
overlaps, so every pair is compared exactly once. Grids with different cell sizes can share one
join, distinguished by grid ID. All rows must have valid coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.functions import geo
from roomlake.operators.joins import salted_join

_BITS_PER_AXIS = 24


def grid_cell_key(cell_size: Column | float, grid_id: Column | int = 0) -> Column:
    """Return the row's cell key in a square grid. ``cell_size`` is in metres and must be >= 1."""
    northing, easting = geo.project_to_metres()
    return _pack_cell_key(
        grid_id, F.floor(northing / cell_size), F.floor(easting / cell_size)
    )


def build_targets(
    df: DataFrame, cell_size: Column | float, grid_id: Column | int = 0
) -> DataFrame:
    """Replace each row's coordinates with its ``cell`` key and unit vector."""
    columns = {"cell": grid_cell_key(cell_size, grid_id), **geo.unit_vector("target_")}
    return df.withColumns(columns).drop(*geo.COORDINATE_COLUMNS)


def build_probes(
    df: DataFrame,
    radius: Column | int,
    cell_size: Column | float,
    grid_id: Column | int = 0,
) -> DataFrame:
    """Replicate rows to every ``cell`` that may contain a target within ``radius`` whole metres."""
    radius = F.lit(radius)

    def explode_cell_indices(coordinate: Column) -> Column:
        first, last = (
            F.floor((coordinate + sign * (radius + 1)) / cell_size) for sign in (-1, 1)
        )
        return F.explode(F.sequence(first, last))

    northing, easting = geo.project_to_metres()
    return (
        df.withColumns({"chord_limit": geo.chord_limit(radius), **geo.unit_vector()})
        .withColumn("_row", explode_cell_indices(northing))
        .withColumn("_column", explode_cell_indices(easting))
        .withColumn("cell", _pack_cell_key(grid_id, F.col("_row"), F.col("_column")))
        .drop("_row", "_column")
    )


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    *,
    salted: bool = False
) -> DataFrame:
    """Join each probe to the targets within its radius that match on ``keys``.

    Adds ``distance`` in whole metres and ``chord``, which sorts the same way and is cheaper to
    compute. Set ``salted`` unless the number of candidate targets per probe is already bounded.
    """
    squared_chord = geo.squared_chord("target_")
    join_fn = salted_join if salted else DataFrame.join
    return (
        join_fn(probes, targets, ["cell", *keys])
        .filter(squared_chord < F.col("chord_limit"))
        .withColumns(
            {"chord": squared_chord, "distance": geo.chord_to_metres(squared_chord)}
        )
    )


def _pack_cell_key(grid_id: Column | int, row: Column, column: Column) -> Column:
    grid_row = F.shiftleft(F.lit(grid_id).cast("bigint"), _BITS_PER_AXIS) + row
    return F.shiftleft(grid_row, _BITS_PER_AXIS) + column
