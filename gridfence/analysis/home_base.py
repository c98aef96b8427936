"""Estimate each group's home base as the geometric median of its captures.

A group's raw points are never collected in one place. Spark aggregates them into weighted cell
centroids, using fine cells near the candidates tried so far and coarse cells further out, and
tasks solve for the median of each summary. Distance is convex, so the summary's minimum mean
distance is a lower bound for the group's. A candidate has converged once its true mean distance
is within tolerance of that bound.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
    transform,
)

from gridfence.functions.grid import PAIR_COLUMNS, squared_distance
from gridfence.operators.groups import pairs_by_group
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

# A base's mean distance may exceed the optimum by this relative plus absolute (metres) tolerance.
TOLERANCE_SHARE, TOLERANCE_M = 0.0009, 0.9

# Maximum cell size as a fraction of its distance from a candidate. This keeps a summary's mean
# distance to that candidate within 0.013% of the exact value.
_CELL_SHARE = 1 / 32
_SOLVER_SHARE, _SOLVER_M = 1e-5, 0.01

_RESULT_COLUMNS = [
    "group_id",
    "capture_count",
    "base_easting",
    "base_northing",
    "mean_distance_m",
]


def home_bases(groups: DataFrame, devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each group's on-grid capture count, geometric median and mean distance from it."""
    points = materialize(pairs_by_group(groups, devices, captures))
    unconverged = points.groupBy("group_id").agg(
        array(struct(*_centroid())).alias("tried")
    )
    threshold = col("lower_bound_m") * (1 + TOLERANCE_SHARE) + TOLERANCE_M
    has_converged = col("mean_distance_m") <= threshold
    results = []
    while not results or not unconverged.isEmpty():
        evaluated = materialize(_evaluate_candidates(points, unconverged))
        results.append(evaluated.filter(has_converged).select(*_RESULT_COLUMNS))
        unconverged = evaluated.filter(~has_converged).select(
            "group_id", array_prepend("tried", col("better")).alias("tried")
        )
    return functools.reduce(DataFrame.unionByName, results)


def _centroid() -> list[Column]:
    weight = col("capture_count").cast("double")
    return [
        (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis) for axis in PAIR_COLUMNS
    ]


def _evaluate_candidates(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Evaluate each group's latest candidate, and compute a lower bound and the next candidate."""
    latest_candidate = col("tried")[0]
    distances = transform(
        "tried",
        lambda candidate: sqrt(squared_distance(struct(*PAIR_COLUMNS), candidate)),
    )
    level = log2(greatest(array_min("distances") * _CELL_SHARE, lit(1.0))).cast("int")
    cell_columns = [
        expr(f"shiftright({axis}, level)").alias(f"cell_{axis}")
        for axis in PAIR_COLUMNS
    ]
    cells = materialize(
        lookup_join(points, candidates, ["group_id"])
        .withColumn("distances", distances)
        .withColumn("level", level)
        .groupBy("group_id", "level", *cell_columns)
        .agg(
            *_centroid(),
            F.sum(col("capture_count") * col("distances")[0]).alias("distance_sum"),
            F.sum("capture_count").alias("capture_count"),
        )
    )
    mean_distances = cells.groupBy("group_id").agg(
        (F.sum("distance_sum") / F.sum("capture_count")).alias("mean_distance_m")
    )
    next_candidate = struct(*[col(f"base_{axis}").alias(axis) for axis in PAIR_COLUMNS])
    return (
        _geometric_medians(cells)
        .select(
            "group_id", "capture_count", "lower_bound_m", next_candidate.alias("better")
        )
        .join(mean_distances, "group_id")
        .join(candidates, "group_id")
        .withColumns({f"base_{axis}": latest_candidate[axis] for axis in PAIR_COLUMNS})
    )


def _geometric_medians(points: DataFrame) -> DataFrame:
    """Compute each group's geometric median from a bounded number of weighted points."""
    point = struct(
        *[
            col(name).cast("double").alias(name)
            for name in [*PAIR_COLUMNS, "capture_count"]
        ]
    )
    grouped_points = points.groupBy("group_id").agg(
        F.sum("capture_count").alias("capture_count"),
        sort_array(collect_list(point)).alias("points"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            eastings, northings, weights = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )
            group_sizes = batch["points"].value_lengths().to_numpy()
            solution = _ellipsoid_method(
                np.stack([eastings, northings]), weights, group_sizes
            )
            yield pa.record_batch(
                {name: batch[name] for name in _RESULT_COLUMNS[:2]} | solution
            )

    return grouped_points.mapInArrow(
        solve_batches,
        "group_id bigint, capture_count bigint, base_easting double, base_northing double, "
        "mean_distance_m double, lower_bound_m double",
    )


def _ellipsoid_method(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray
) -> dict:
    """Minimise the mean distance, vectorized over contiguous groups in a 2-by-n array of points.

    Each step bisects an ellipse containing the median. Unlike Weiszfeld's algorithm, this doesn't
    stall on a data point or between two equal clusters, and it yields a lower bound.
    """
    group_starts = np.cumsum(group_sizes) - group_sizes
    normalized_weights = weights / np.repeat(
        np.add.reduceat(weights, group_starts), group_sizes
    )

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * normalized_weights, group_starts, axis=-1)

    def cost_and_gradient(location: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.repeat(location, group_sizes, axis=1) - points
        distances = np.sqrt((offsets**2).sum(axis=0))
        return weighted_mean(distances), weighted_mean(
            offsets / np.where(distances > 0, distances, 1)
        )

    best = centre = weighted_mean(points)
    best_cost, _ = cost_and_gradient(centre)
    # The median's distance from the centroid is at most the points' mean distance from it.
    axes = np.eye(2)[:, :, None] * best_cost
    lower_bound = np.zeros_like(best_cost)
    while (
        unconverged := best_cost - lower_bound > _SOLVER_SHARE * best_cost + _SOLVER_M
    ).any():
        cost, gradient = cost_and_gradient(centre)
        improved = unconverged & (cost < best_cost)
        best = np.where(improved, centre, best)
        best_cost = np.where(improved, cost, best_cost)
        normal = np.einsum("ijg,ig->jg", axes, gradient)
        gap_bound = np.hypot(*normal)
        lower_bound = np.where(
            unconverged, np.maximum(lower_bound, cost - gap_bound), lower_bound
        )
        normal /= np.where(gap_bound > 0, gap_bound, 1)
        step = np.einsum("ijg,jg->ig", axes, normal)
        centre = centre - step / 3
        axes = (
            2 / np.sqrt(3) * axes
            + (2 / 3 - 2 / np.sqrt(3)) * step[:, None] * normal[None, :]
        )
    return {
        "base_easting": best[0],
        "base_northing": best[1],
        "mean_distance_m": best_cost,
        "lower_bound_m": lower_bound,
    }
