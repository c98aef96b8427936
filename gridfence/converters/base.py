"""Validation shared by all converters, and the default converter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gridfence.functions.grid import has_pair, on_grid
from gridfence.functions.positions import POSITION_COLUMNS, has_finite_position
from gridfence.functions.projection import with_wgs84

Converter = Callable[[DataFrame], DataFrame]

NULL_COORDINATE = "null_coordinate"
OFF_GRID = "off_grid"
NOT_FINITE = "not_finite"


def succeeded() -> Column:
    """Return whether a pair was converted successfully."""
    return col("error").isNull()


def off_grid_reason() -> Column:
    """Return the local converter's error code for a row's pair, or null if the pair is valid."""
    return when(~has_pair(), NULL_COORDINATE).when(~on_grid(), OFF_GRID)


def local_converter(pairs: DataFrame) -> DataFrame:
    """Reproject the pairs in Spark, marking off-grid pairs as failed."""
    return with_wgs84(pairs).withColumn("error", off_grid_reason())


def convert_pairs(pairs: DataFrame, converter: Converter) -> DataFrame:
    """Convert each pair to either a finite position or an error, never both.

    A pair with a null coordinate fails without reaching the converter. The result is lazy, so
    materialize it before reuse to avoid running the converter again.
    """
    incomplete = pairs.filter(~has_pair()).withColumn("error", lit(NULL_COORDINATE))
    return (
        converter(pairs.filter(has_pair()))
        .withColumn(
            "error", coalesce("error", when(~has_finite_position(), NOT_FINITE))
        )
        .withColumns({name: when(succeeded(), col(name)) for name in POSITION_COLUMNS})
        .unionByName(incomplete, allowMissingColumns=True)
    )
