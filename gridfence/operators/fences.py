"""Match positions to the geofences that contain them, using an equi-join on grid cells.

Fences range from a yard to the whole globe, so no single cell size suits them all. Each fence is
indexed at the finest grid level where it covers a bounded number of cells, and each position
probes one cell per level. A position therefore matches a fence at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    greatest,
    isnan,
    lit,
    when,
)

from gridfence.functions.positions import POSITION_COLUMNS, is_position_missing
from gridfence.operators.skew import lookup_join

VALID = "valid"
BOUNDS = ["north", "south", "west", "east"]

_CELL_DEGREES = (1 / 64, 1 / 4, 4.0, 32.0)
_MAX_SPAN_CELLS = 16
# Coordinates beyond this limit, including infinity, are clamped to the outermost cells.
_LIMIT_DEGREES = 256.0
_CELLS_PER_AXIS = 2**16


def fence_status() -> Column:
    """Return 'valid', or the first reason why a geofence's bounding box is invalid."""
    north, south, west, east = map(col, BOUNDS)
    missing_checks = [
        bound.isNull() | isnan(bound) for bound in (north, south, west, east)
    ]
    return (
        when(greatest(*missing_checks), "missing_bound")
        .when(north <= south, "bad_latitudes")
        .when(east <= west, "bad_longitudes")
        .otherwise(VALID)
    )


def valid_fences(fences: DataFrame) -> DataFrame:
    """Return the geofences with a valid bounding box."""
    return fences.filter(fence_status() == VALID)


def join_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Join each row to every valid fence containing its position, adding `fence_id` and bounds."""
    probes = df.filter(~is_position_missing()).withColumn(
        "_cell", explode(array(*_position_cells()))
    )
    return (
        lookup_join(probes, _fence_cells(fences), ["_cell"])
        .filter("latitude BETWEEN south AND north AND longitude BETWEEN west AND east")
        .drop("_cell")
    )


def _fence_cells(fences: DataFrame) -> DataFrame:
    """Explode each valid fence into one row per cell that it intersects at its grid level."""
    north, south, west, east = map(_clamp_sql, BOUNDS)
    span_sql = f"greatest({north} - {south}, {east} - {west})"
    level_sql = " + ".join(
        f"int({span_sql} > {size * _MAX_SPAN_CELLS}D)" for size in _CELL_DEGREES[:-1]
    )

    def explode_cell_indices(low: str, high: str) -> Column:
        return expr(
            f"explode(sequence({_cell_index_sql(low, 'size')}, {_cell_index_sql(high, 'size')}))"
        )

    return (
        valid_fences(fences)
        .withColumn("level", expr(level_sql))
        .withColumn("size", get(lit(list(_CELL_DEGREES)), "level"))
        .withColumn("up", explode_cell_indices("south", "north"))
        .withColumn("across", explode_cell_indices("west", "east"))
        .select(_cell("level", "up", "across").alias("_cell"), "fence_id", *BOUNDS)
    )


def _position_cells() -> list[Column]:
    """Return the cell id of a row's position at each grid level."""
    return [
        _cell(
            str(level),
            *[_cell_index_sql(name, f"{size}D") for name in POSITION_COLUMNS],
        )
        for level, size in enumerate(_CELL_DEGREES)
    ]


def _clamp_sql(degrees: str) -> str:
    return f"greatest(least({degrees}, {_LIMIT_DEGREES}D), -{_LIMIT_DEGREES}D)"


def _cell_index_sql(degrees: str, size: str) -> str:
    return f"floor(({_clamp_sql(degrees)} + {_LIMIT_DEGREES}D) / {size})"


def _cell(level: str, lat_index: str, lon_index: str) -> Column:
    return expr(
        f"({level} * {_CELLS_PER_AXIS} + {lat_index}) * {_CELLS_PER_AXIS} + {lon_index}"
    )
