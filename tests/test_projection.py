"""Tests for the grid-to-WGS84 projection and bounding boxes."""

import math

import pytest
from pyspark.sql.functions import isnan

from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.projection import with_wgs84
from gridfence.plans.shared_sql import projected
from tests.comparison import connect_duckdb
from tests.tables import rows

PAIRS = "easting bigint, northing bigint"


@pytest.mark.parametrize(
    ("pair", "position"),
    [
        ((450_000.0, 250_000.0), (52.146033, -1.270726)),
        ((400_000.0, 400_000.0), (53.496702, -2.001469)),
        ((530_000.0, 180_000.0), (51.503991, -0.128354)),
        ((325_000.0, 673_500.0), (55.948658, -3.202525)),
        ((651_409.903, 313_177.270), (52.657979, 1.716052)),
    ],
)
def test_converts_known_points(spark, pair, position):
    converted_df = with_wgs84(
        spark.createDataFrame([pair], "easting double, northing double")
    )
    assert rows(converted_df, "latitude", "longitude") == [
        pytest.approx(position, abs=1e-6)
    ]


def test_projection_matches_iterative_solution_across_grid(spark, empty_dir):
    grid_sql = "(SELECT id % 15 * 50000 easting, id % 53 * 25000 northing FROM range(795) t(id))"
    expected = connect_duckdb(empty_dir).sql(
        f"WITH {projected(grid_sql)} FROM projected ORDER BY ALL"
    )
    for row, expected_row in zip(
        rows(with_wgs84(spark.sql(grid_sql))), expected.fetchall(), strict=True
    ):
        assert row == pytest.approx(expected_row, rel=0, abs=1e-9)


def test_off_grid_pairs_return_null_position(spark):
    pairs = [
        (-1, 0),
        (0, -1),
        (700_001, 0),
        (0, 1_300_001),
        (None, 0),
        (-(2**63), 2**63 - 1),
    ]
    converted_df = with_wgs84(spark.createDataFrame(pairs, PAIRS))
    assert rows(converted_df, "latitude", "longitude") == [(None, None)] * len(pairs)


@pytest.mark.parametrize(
    "bounds",
    [
        (50, 51, 0, 1),
        (51, 50, 1, 0),
        (50, 50, 0, 1),
        (51, 50, 1, 1),
        (math.nan, 50, 0, 1),
    ],
)
def test_bounding_box_requires_positive_area(bounds):
    with pytest.raises(ValueError, match="no area"):
        BoundingBox(*bounds)


def test_bounding_box_includes_edges_and_excludes_invalid_values(spark):
    inside = [(51.2868, 0.334), (51.6919, -0.5104)]
    outside = [
        (51.69191, 0.0),
        (51.5, 0.33401),
        (math.nan, 0.0),
        (51.5, math.inf),
        (None, 0.0),
    ]
    positions_df = spark.createDataFrame(
        inside + outside, "latitude double, longitude double"
    )
    assert rows(positions_df.filter(LONDON.holds())) == inside
    assert positions_df.filter(~LONDON.holds() & isnan("latitude")).count() == 1


def test_widening_produces_exact_decimal_bounds():
    assert LONDON.widened(0.001) == BoundingBox(51.6929, 51.2858, -0.5114, 0.335)
    assert LONDON.widened(-0.001) == BoundingBox(51.6909, 51.2878, -0.5094, 0.333)
