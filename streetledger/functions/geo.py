"""Planar geometry on the ``latitude`` and ``longitude`` columns, accurate enough within one city."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

METRES_PER_DEGREE_NORTH = 111_000.0
METRES_PER_DEGREE_EAST = 79_000.0
MAP_CELLS_PER_DEGREE = 200

COORDINATE_COLUMNS = ["latitude", "longitude"]
MAP_CELL_COLUMNS = ["cell_y", "cell_x"]


def has_any_coordinate() -> Column:
    """Check whether latitude or longitude is non-null."""
    return col("latitude").isNotNull() | col("longitude").isNotNull()


def has_both_coordinates() -> Column:
    """Check whether both latitude and longitude are non-null."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def squared_distance_metres(delta_lat: Column, delta_lon: Column) -> Column:
    """Return the square of the distance in metres, given latitude and longitude offsets in degrees."""
    north_metres = delta_lat * METRES_PER_DEGREE_NORTH
    east_metres = delta_lon * METRES_PER_DEGREE_EAST
    return north_metres * north_metres + east_metres * east_metres


def map_cell(
    cells_per_degree: int | Column = MAP_CELLS_PER_DEGREE,
) -> dict[str, Column]:
    """Return ``cell_y`` and ``cell_x`` expressions for the grid cell containing a row's coordinates."""
    return {
        cell_col: floor(col(coord_col) * cells_per_degree)
        for cell_col, coord_col in zip(MAP_CELL_COLUMNS, COORDINATE_COLUMNS)
    }
