"""Convert British National Grid (EPSG:27700) to WGS84 (EPSG:4326) with native Spark expressions.

The inverse transverse Mercator uses the Krueger series (Karney, "Transverse Mercator with an
accuracy of a few nanometers", 2011), which remains accurate across the entire grid. The datum
shift is a seven-parameter Helmert transformation, accurate to a few metres on the ground.
Cartesian coordinates are converted back to geodetic coordinates with Bowring's formula (1976).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, degrees, when

from gridfence.functions.barrier import pushdown_barrier
from gridfence.functions.grid import on_grid
from gridfence.functions.positions import POSITION_COLUMNS

# Semi-axes of the Airy 1830 and WGS84 ellipsoids, in metres.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
WGS84_A = 6378137.0
WGS84_B = 6378137.0 * (1 - 1 / 298.257223563)

# Scale factor on the grid's central meridian, and its true origin in degrees and in metres.
GRID_SCALE = 0.9996012717
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49.0, -2.0
ORIGIN_EASTING = 400_000
ORIGIN_NORTHING = -100_000

# Helmert parameters for OSGB36 to WGS84 (EPSG:1314), in the position-vector convention.
SHIFT_METRES = (446.448, -125.157, 542.060)
SHIFT_ARCSECONDS = (0.150, 0.247, 0.842)
SHIFT_PPM = -20.489

# Series expansions in the third flattening: the coefficients of sin 2x, sin 4x and so on.
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
_GEODETIC_TO_RECTIFYING = (
    -3 / 2 * _N + 9 / 16 * _N**3,
    15 / 16 * _N**2 - 15 / 32 * _N**4,
    -35 / 48 * _N**3,
    315 / 512 * _N**4,
)
_RECTIFYING_TO_CONFORMAL = (
    -1 / 2 * _N + 2 / 3 * _N**2 - 37 / 96 * _N**3 + 1 / 360 * _N**4,
    -1 / 48 * _N**2 - 1 / 15 * _N**3 + 437 / 1440 * _N**4,
    -17 / 480 * _N**3 + 37 / 840 * _N**4,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4,
    56 / 15 * _N**3 - 136 / 35 * _N**4,
    4279 / 630 * _N**4,
)


def with_wgs84(df: DataFrame) -> DataFrame:
    """Compute `latitude` and `longitude` from easting and northing; both are null off the grid."""
    passthrough_columns = [
        f"`{name}`" for name in df.columns if name not in POSITION_COLUMNS
    ]
    is_on_grid = on_grid()
    staged_df = df.select(
        *passthrough_columns,
        when(is_on_grid, col("easting") - ORIGIN_EASTING).alias("_east"),
        when(is_on_grid, col("northing") - ORIGIN_NORTHING).alias("_north"),
    )
    for stage in [
        *_grid_to_airy(),
        *_airy_to_shifted_cartesian(),
        *_cartesian_to_wgs84(),
    ]:
        staged_df = staged_df.selectExpr(
            *passthrough_columns, *[f"{sql} AS {name}" for name, sql in stage.items()]
        )
    return staged_df.select(
        *passthrough_columns,
        pushdown_barrier(latitude=degrees("_phi"), longitude=degrees("_lambda")),
    )


def _double_literal(value: float) -> str:
    """Format a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({value!r}D)"


def _series_sql(coefficients: tuple[float, ...], term: str) -> str:
    """Build SQL that sums each coefficient times `term`, substituting 2, 4, 6, ... for `{k}`."""
    return " + ".join(
        f"{_double_literal(coefficient)} * {term.format(k=2 * order)}"
        for order, coefficient in enumerate(coefficients, start=1)
    )


def _grid_to_airy() -> list[dict[str, str]]:
    """Build SQL stages converting metres from the true origin to radians on the Airy ellipsoid."""
    radius = GRID_SCALE * AIRY_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
    origin_lat = math.radians(ORIGIN_LATITUDE)
    origin_arc = origin_lat + sum(
        coefficient * math.sin(2 * order * origin_lat)
        for order, coefficient in enumerate(_GEODETIC_TO_RECTIFYING, start=1)
    )
    xi_correction = _series_sql(
        _RECTIFYING_TO_CONFORMAL, "sin({k} * _xi) * cosh({k} * _eta)"
    )
    eta_correction = _series_sql(
        _RECTIFYING_TO_CONFORMAL, "cos({k} * _xi) * sinh({k} * _eta)"
    )
    return [
        {
            "_xi": f"_north / {_double_literal(radius)} + {_double_literal(origin_arc)}",
            "_eta": f"_east / {_double_literal(radius)}",
        },
        {"_along": f"_xi + {xi_correction}", "_across": f"_eta + {eta_correction}"},
        {"_sin": "sin(_along)", "_cos": "cos(_along)", "_sinh": "sinh(_across)"},
        {
            "_chi": "atan(_sin / sqrt(_sinh * _sinh + _cos * _cos))",
            "_lambda": f"radians({ORIGIN_LONGITUDE}) + atan2(_sinh, _cos)",
        },
        {
            "_phi": f"_chi + {_series_sql(_CONFORMAL_TO_GEODETIC, 'sin({k} * _chi)')}",
            "_lambda": "_lambda",
        },
    ]


def _airy_to_shifted_cartesian() -> list[dict[str, str]]:
    """Build SQL stages converting Airy ellipsoid radians at height 0 to WGS84 Cartesian metres."""
    axis_ratio_squared = (AIRY_B / AIRY_A) ** 2
    eccentricity_squared = _double_literal(1 - axis_ratio_squared)
    tx, ty, tz = map(_double_literal, SHIFT_METRES)
    rx, ry, rz = (
        _double_literal(math.radians(arcsec / 3600)) for arcsec in SHIFT_ARCSECONDS
    )
    scale = _double_literal(1 + SHIFT_PPM / 1e6)
    return [
        {
            "_nu": f"{_double_literal(AIRY_A)} / sqrt(1 - {eccentricity_squared} * sin(_phi) * sin(_phi))",
            "_phi": "_phi",
            "_lambda": "_lambda",
        },
        {
            "_u": "_nu * cos(_phi) * cos(_lambda)",
            "_v": "_nu * cos(_phi) * sin(_lambda)",
            "_w": f"_nu * {_double_literal(axis_ratio_squared)} * sin(_phi)",
        },
        {
            "_x": f"{tx} + {scale} * (_u - {rz} * _v + {ry} * _w)",
            "_y": f"{ty} + {scale} * ({rz} * _u + _v - {rx} * _w)",
            "_z": f"{tz} + {scale} * ({rx} * _v - {ry} * _u + _w)",
        },
    ]


def _cartesian_to_wgs84() -> list[dict[str, str]]:
    """Build SQL stages converting Cartesian metres to radians on the WGS84 ellipsoid."""
    focal_squared = WGS84_A**2 - WGS84_B**2
    numerator = f"_z + {_double_literal(focal_squared / WGS84_B)} * sin(_beta) * sin(_beta) * sin(_beta)"
    denominator = f"_p - {_double_literal(focal_squared / WGS84_A)} * cos(_beta) * cos(_beta) * cos(_beta)"
    return [
        {
            "_z": "_z",
            "_p": "sqrt(_x * _x + _y * _y)",
            "_beta": f"atan({_double_literal(WGS84_A / WGS84_B)} * _z / sqrt(_x * _x + _y * _y))",
            "_lambda": "atan2(_y, _x)",
        },
        {"_phi": f"atan2({numerator}, {denominator})", "_lambda": "_lambda"},
    ]
