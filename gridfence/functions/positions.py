"""Column expressions for positions (latitude and longitude in WGS84 degrees)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

POSITION_COLUMNS = ["latitude", "longitude"]

EARTH_RADIUS_M = 6_371_000.0


def is_position_missing() -> Column:
    """Check whether latitude or longitude is null. NaN counts as invalid, not missing."""
    return col("latitude").isNull() | col("longitude").isNull()


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def has_finite_position() -> Column:
    """Check whether latitude and longitude are both finite. Never returns null."""
    return is_finite(col("latitude")) & is_finite(col("longitude"))


def great_circle_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two position structs."""
    start_lat = radians(start["latitude"])
    end_lat = radians(end["latitude"])
    delta_lon = radians(end["longitude"] - start["longitude"])
    haversine = (
        sin((end_lat - start_lat) / 2) ** 2
        + cos(start_lat) * cos(end_lat) * sin(delta_lon / 2) ** 2
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine.isNotNull(), 2 * EARTH_RADIUS_M * asin(sqrt(clamped)))


def max_degree_difference(left: Column, right: Column) -> Column:
    """Return the larger absolute latitude or longitude difference between two position structs."""
    return greatest(
        *[F.abs(left[column] - right[column]) for column in POSITION_COLUMNS]
    )
