"""Fit a fallback converter to the service's past replies: a polynomial in easting and northing.

A few replies are gross outliers, which would bias an ordinary least-squares fit. The fit therefore
starts from the median position and raises the degree in stages, each time excluding examples with
large residuals from the previous stage. Every stage re-evaluates all examples.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from gridfence.converters.base import off_grid_reason
from gridfence.functions.barrier import pushdown_barrier
from gridfence.functions.grid import MAX_EASTING, MAX_NORTHING, PAIR_COLUMNS, on_grid
from gridfence.functions.positions import POSITION_COLUMNS, max_degree_difference
from gridfence.functions.replies import is_accepted, with_outcome
from gridfence.operators.skew import hash_bucket, lookup_join
from gridfence.sources.inputs import create_literal_df
from gridfence.sources.scratch import materialize
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_POLYNOMIAL_DEGREES = (2, 4)
_HOLDOUT_MODULUS = 10
# An example is an outlier if its error exceeds this multiple of the 90th percentile error.
_OUTLIER_FACTOR = 4
_MIN_OUTLIER_ERROR_DEGREES = 0.001
# The ridge penalty on the constant term. It grows a hundredfold per degree, which keeps the
# surface smooth where examples are sparse.
_RIDGE_PENALTY = 1e-12

_SCHEMA = "east_power int, north_power int, latitude double, longitude double"


@dataclass(frozen=True)
class PolynomialSurface:
    """The latitude and longitude coefficients for each pair of easting and northing exponents."""

    terms: dict[tuple[int, int], tuple[float, float]]

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """Convert pairs to positions. Off-grid pairs fail, and a surface without terms gives nulls."""
        position = when(on_grid(), self.position())
        coordinates = [position[name].alias(name) for name in POSITION_COLUMNS]
        return _with_polynomial_features(pairs).select(
            *pairs.columns, *coordinates, off_grid_reason().alias("error")
        )

    def position(self) -> Column:
        """Return the predicted position. Requires the columns from `_with_polynomial_features`."""

        def build_polynomial_sql(axis: int) -> str:
            terms = [
                f"{coefficients[axis]!r}D * {_term(*power)}"
                for power, coefficients in self.terms.items()
            ]
            return " + ".join(terms) or "CAST(NULL AS DOUBLE)"

        return struct(
            *[
                expr(build_polynomial_sql(i)).alias(name)
                for i, name in enumerate(POSITION_COLUMNS)
            ]
        )

    def save(self, warehouse: Warehouse) -> None:
        """Store the surface as the warehouse's learned converter."""
        columns = ["east_power", "north_power", *POSITION_COLUMNS]
        records = [
            dict(zip(columns, (*power, *coefficients)))
            for power, coefficients in self.terms.items()
        ]
        _table(warehouse).replace(create_literal_df(warehouse.spark, records, _SCHEMA))

    @classmethod
    def load(cls, warehouse: Warehouse) -> PolynomialSurface:
        """Load the most recently saved surface."""
        if not _table(warehouse).version:
            raise ValueError("no converter has been learned in this warehouse")
        return cls(
            {row[:2]: row[2:] for row in sorted(_table(warehouse).read().collect())}
        )


def build_training_examples(replies: DataFrame) -> DataFrame:
    """Return the accepted replies for on-grid pairs, with a `weight` that sums to 1 per pair."""
    classified = with_outcome(replies.filter(on_grid()))
    accepted = materialize(
        classified.filter(is_accepted()).select(*PAIR_COLUMNS, *POSITION_COLUMNS)
    )
    duplicate_counts = materialize(
        accepted.groupBy(*PAIR_COLUMNS).count().filter(col("count") > 1)
    )
    weight = (1 / coalesce("count", lit(1))).alias("weight")
    with_counts = lookup_join(accepted, duplicate_counts, PAIR_COLUMNS, "left")
    return materialize(with_counts.select(*accepted.columns, weight))


def fit_surface(examples: DataFrame) -> tuple[PolynomialSurface, float | None]:
    """Fit a surface and return it with the 90th percentile holdout error in degrees.

    After that error is measured, the holdout pairs are included in the final fit.
    """
    examples = _with_polynomial_features(examples)
    per_pair = examples.groupBy(*PAIR_COLUMNS).agg(
        *[F.min(name).alias(name) for name in POSITION_COLUMNS]
    )
    medians = per_pair.agg(
        *[percentile_approx(name, 0.5) for name in POSITION_COLUMNS]
    ).collect()[0]
    if medians[0] is None:
        return PolynomialSurface({}), None
    surface = PolynomialSurface({(0, 0): tuple(medians)})
    is_holdout = hash_bucket(PAIR_COLUMNS, _HOLDOUT_MODULUS) == 0
    for degree in _POLYNOMIAL_DEGREES:
        surface = _refit(examples.filter(~is_holdout), surface, degree)
    error = _p90_error(examples.filter(is_holdout), surface)
    log.info("90%% of the held-out pairs are within %s degrees", error)
    return _refit(examples, surface, _POLYNOMIAL_DEGREES[-1]), error


def predict_unanswered_positions(
    captures: DataFrame, examples: DataFrame, surface: PolynomialSurface
) -> DataFrame:
    """Predict positions for the on-grid pairs that have no accepted reply from the service."""
    pairs = (
        captures.filter(on_grid())
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("capture_count"))
    )
    return surface(pairs.join(examples, PAIR_COLUMNS, "left_anti")).drop("error")


def _table(warehouse: Warehouse) -> Table:
    return warehouse.table("learned_converter", _SCHEMA)


def _with_polynomial_features(pairs: DataFrame) -> DataFrame:
    """Add the powers `_x0`, `_y0`, `_x1`, ... of the pair, scaled so the grid spans [-1, 1]."""
    x = col("easting") / (MAX_EASTING / 2) - 1
    y = col("northing") / (MAX_NORTHING / 2) - 1
    powers = [
        f"{' * '.join([axis] * power) or '1D'} AS {axis}{power}"
        for axis in ("_x", "_y")
        for power in range(2 * max(_POLYNOMIAL_DEGREES) + 1)
    ]
    return pairs.withColumns({"_x": x, "_y": y}).selectExpr("*", *powers)


def _term(east_power: int, north_power: int) -> str:
    return f"_x{east_power} * _y{north_power}"


def _exponent_pairs(degree: int) -> list[tuple[int, int]]:
    return [
        (east, north)
        for east in range(degree + 1)
        for north in range(degree + 1 - east)
    ]


def _with_error(examples: DataFrame, surface: PolynomialSurface) -> DataFrame:
    error = max_degree_difference(surface.position(), struct(*POSITION_COLUMNS))
    return examples.select("*", pushdown_barrier(error=error))


def _p90_error(examples: DataFrame, surface: PolynomialSurface) -> float | None:
    """Return the 90th percentile of the minimum error per pair, so no single pair dominates."""
    errors = (
        _with_error(examples, surface)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("error").alias("error"))
    )
    return errors.agg(percentile_approx("error", 0.9, 1000)).collect()[0][0]


def _refit(
    examples: DataFrame, surface: PolynomialSurface, degree: int
) -> PolynomialSurface:
    """Fit weighted least squares to the inliers of `surface`. Spark sums the normal equations."""
    p90_error = _p90_error(examples, surface)
    if p90_error is None:
        return surface
    threshold = max(_OUTLIER_FACTOR * p90_error, _MIN_OUTLIER_ERROR_DEGREES)
    inliers = _with_error(examples, surface).filter(col("error") <= threshold)
    powers = _exponent_pairs(degree)
    moment_powers = _exponent_pairs(2 * degree)
    sums = inliers.selectExpr(
        *[f"sum(weight * {_term(*power)})" for power in moment_powers],
        *[
            f"sum(weight * {name} * {_term(*power)})"
            for power in powers
            for name in POSITION_COLUMNS
        ],
    ).collect()[0]
    moments = dict(zip(moment_powers, sums))
    gram = np.array([[moments[a + c, b + d] for c, d in powers] for a, b in powers])
    ridge = np.diag([_RIDGE_PENALTY * 100 ** sum(power) for power in powers])
    targets = np.reshape(
        sums[len(moment_powers) :], (len(powers), len(POSITION_COLUMNS))
    )
    coefficients, *_ = np.linalg.lstsq(gram + ridge, targets, rcond=None)
    return PolynomialSurface(dict(zip(powers, map(tuple, coefficients.tolist()))))
