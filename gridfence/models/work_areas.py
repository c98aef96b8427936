"""Cluster the distinct pairs into work areas with k-means.

Lloyd's algorithm is initialized from the densest 100 km squares. That is deterministic and already
close to convergence, so few iterations are needed; MLlib's k-means doesn't accept initial centres.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    element_at,
    expr,
    lit,
)

from gridfence.functions.grid import (
    PAIR_COLUMNS,
    SQUARE_COLUMNS,
    decode_pair,
    on_grid,
    encode_pair,
    square_origin,
)
from gridfence.sources.scratch import materialize

Centre = tuple[float, float]


def work_areas(
    captures: DataFrame, count: int = 20, min_gain: float = 0.005
) -> DataFrame:
    """Return the centres and bounding boxes of the main work areas, numbered from west to east.

    There are at most `count` areas. Iteration stops when moving each centre to its cluster mean
    would reduce the sum of squared distances by at most the fraction `min_gain`.
    """
    points = materialize(captures.filter(on_grid()).select(*PAIR_COLUMNS).distinct())
    centres = _find_centres(points, count, min_gain)
    centres_array = lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    centre = element_at(centres_array, col("area_no"))
    return (
        _with_nearest_centre(points, centres)
        .groupBy("area_no")
        .agg(
            centre[0].alias("centre_easting"),
            centre[1].alias("centre_northing"),
            F.count("*").alias("pair_count"),
            F.min("easting").alias("min_easting"),
            F.max("easting").alias("max_easting"),
            F.min("northing").alias("min_northing"),
            F.max("northing").alias("max_northing"),
        )
    )


def _find_centres(points: DataFrame, count: int, min_gain: float) -> list[Centre]:
    size = F.count("*").alias("size")
    mean = array(*map(avg, PAIR_COLUMNS)).alias("mean")
    eastmost = decode_pair(F.max(encode_pair(*map(col, PAIR_COLUMNS)))).alias(
        "eastmost"
    )
    densest_squares = (
        points.groupBy(*square_origin())
        .agg(size, mean)
        .orderBy(desc("size"), *SQUARE_COLUMNS)
    )
    centres = sorted(tuple(row.mean) for row in densest_squares.take(count))
    while centres:
        areas = (
            _with_nearest_centre(points, centres)
            .groupBy("area_no")
            .agg(size, mean, eastmost, F.sum("squared_distance").alias("cost"))
            .collect()
        )
        gain = sum(
            area.size * math.dist(area.mean, centres[area.area_no - 1]) ** 2
            for area in areas
        )
        converged = gain <= min_gain * sum(area.cost for area in areas)
        extra_centres = _split_costliest_areas(areas, count - len(areas))
        if converged and len(areas) == len(centres) and not extra_centres:
            break
        centres = sorted([tuple(area.mean) for area in areas] + extra_centres)
    return centres


def _split_costliest_areas(areas: list[Row], max_splits: int) -> list[Centre]:
    """Split the highest-cost areas by returning the easternmost point of each as a new centre."""
    splittable = sorted(
        (area for area in areas if area.size > 1), key=lambda area: -area.cost
    )
    return [tuple(map(float, area.eastmost)) for area in splittable[:max_splits]]


def _with_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the `area_no` and `squared_distance` of the nearest centre. Ties go to the first."""
    distances_sql = ", ".join(
        f"pow(easting - {east!r}D, 2) + pow(northing - {north!r}D, 2)"
        for east, north in centres
    )
    return (
        points.withColumn(
            "distances", expr(f"array({distances_sql})").cast("array<double>")
        )
        .withColumn("squared_distance", array_min("distances"))
        .withColumn(
            "area_no", array_position("distances", col("squared_distance")).cast("int")
        )
    )
