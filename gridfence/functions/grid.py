"""Expressions for coordinate pairs: British National Grid eastings and northings in metres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    named_struct,
    pmod,
)

PAIR_COLUMNS = ["easting", "northing"]
SQUARE_COLUMNS = ["square_easting", "square_northing"]

MAX_EASTING = 700_000
MAX_NORTHING = 1_300_000
SQUARE_M = 100_000

_CODE_BASE = 10_000_000


def has_pair() -> Column:
    """Return whether both the easting and the northing are non-null."""
    return expr("easting IS NOT NULL AND northing IS NOT NULL")


def on_grid() -> Column:
    """Return whether the pair is within the grid's inclusive bounds. Never null."""
    in_bounds = (
        f"easting BETWEEN 0 AND {MAX_EASTING} AND northing BETWEEN 0 AND {MAX_NORTHING}"
    )
    return has_pair() & expr(in_bounds)


def snap_to_grid(coordinate: str, cell_size: int | Column) -> Column:
    """Round the coordinate down to a multiple of `cell_size`."""
    return col(coordinate) - pmod(coordinate, lit(cell_size))


def square_origin() -> list[Column]:
    """Return the south-west corner of the pair's 100 km square, aliased to `SQUARE_COLUMNS`."""
    return [
        snap_to_grid(column, SQUARE_M).alias(name)
        for column, name in zip(PAIR_COLUMNS, SQUARE_COLUMNS)
    ]


def pair_struct(easting: Column, northing: Column) -> Column:
    """Build a struct with `easting` and `northing` fields."""
    return named_struct(lit("easting"), easting, lit("northing"), northing)


def encode_pair(easting: Column, northing: Column) -> Column:
    """Encode an on-grid pair or cell as a single number that sorts by easting, then northing."""
    return easting * _CODE_BASE + northing


def decode_pair(code: Column) -> Column:
    """Decode a value from `encode_pair` into a struct of easting and northing."""
    return pair_struct(call_function("div", code, lit(_CODE_BASE)), code % _CODE_BASE)


def cell_code(cell_size: int) -> Column:
    """Return the code of the `cell_size`-metre cell that contains an on-grid pair."""
    return encode_pair(
        floor(col("easting") / cell_size), floor(col("northing") / cell_size)
    )


def squared_distance(pair_a: Column, pair_b: Column) -> Column:
    """Return the squared grid distance between two pair structs. Exact for whole metres."""
    dx = pair_a["easting"] - pair_b["easting"]
    dy = pair_a["northing"] - pair_b["northing"]
    return dx * dx + dy * dy
