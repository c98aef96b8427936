"""Spatial analysis of device and group activity."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.analysis import clusters, coverage, movement
from gridfence.analysis.home_base import home_bases
from gridfence.plans.shared_sql import HAS_FINITE_POSITION, MISSING_POSITION, ON_GRID
from gridfence.sources.inputs import read_hierarchy, read_input

_TRACKS_CTE = f"""tracks AS (
    SELECT capture_id, device_id, easting, northing,
           (easting - lag(easting) OVER w) ^ 2 + (northing - lag(northing) OVER w) ^ 2 AS back,
           (easting - lead(easting) OVER w) ^ 2 + (northing - lead(northing) OVER w) ^ 2 AS ahead,
           (lead(easting) OVER w - lag(easting) OVER w) ^ 2
               + (lead(northing) OVER w - lag(northing) OVER w) ^ 2 AS around
    FROM captures WHERE device_id IS NOT NULL AND {ON_GRID}
    WINDOW w AS (PARTITION BY device_id ORDER BY capture_id)
)"""


def stray_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers: single captures located far from an otherwise stationary device."""
    return movement.strays(read_input(spark, data_dir, "captures"))


STRAY_CAPTURES_SQL = f"""
WITH {_TRACKS_CTE}
SELECT capture_id, device_id, easting, northing, sqrt(back) AS jump_m
FROM tracks WHERE back > 1000 * 1000 AND ahead > 1000 * 1000 AND around <= 50 * 50
"""


def device_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive captures into stays, during which it was stationary."""
    return movement.stays(read_input(spark, data_dir, "captures"))


DEVICE_STAYS_SQL = f"""
WITH {_TRACKS_CTE}, numbered AS (
    SELECT *, count(*) FILTER (back IS NULL OR back > 5 * 5)
              OVER (PARTITION BY device_id ORDER BY capture_id) AS stay_no
    FROM tracks
)
SELECT device_id, stay_no, min(capture_id) AS first_capture_id, max(capture_id) AS last_capture_id,
       count(*) AS capture_count, arg_min(easting, capture_id) AS easting,
       arg_min(northing, capture_id) AS northing
FROM numbered GROUP BY device_id, stay_no
"""


def capture_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures, missing positions, pairs and devices per 1, 10 and 100 km grid cell."""
    return coverage.density_grid(read_input(spark, data_dir, "captures"))


CAPTURE_DENSITY_GRID_SQL = f"""
SELECT cell_m, easting // cell_m * cell_m AS cell_easting,
       northing // cell_m * cell_m AS cell_northing, count(*) AS capture_count,
       count(*) FILTER ({MISSING_POSITION}) AS missing_captures,
       count(DISTINCT (easting, northing)) AS pair_count, count(DISTINCT device_id) AS device_count
FROM (SELECT *, unnest([1000, 10000, 100000]) AS cell_m FROM captures WHERE {ON_GRID})
GROUP BY ALL
"""


def nearest_known_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pair without a position to its nearest enriched neighbour within 10 m, if any."""
    return coverage.nearest_known_pairs(read_input(spark, data_dir, "captures"))


NEAREST_KNOWN_COORDINATE_SQL = f"""
WITH pairs AS (
    SELECT easting, northing, bool_or({HAS_FINITE_POSITION}) AS known FROM captures WHERE {ON_GRID} GROUP BY ALL
), nearest AS (
    SELECT u.easting, u.northing, k.easting AS near_easting, k.northing AS near_northing,
           sqrt((u.easting - k.easting) ^ 2 + (u.northing - k.northing) ^ 2) AS distance_m
    FROM pairs u JOIN pairs k ON k.easting BETWEEN u.easting - 10 AND u.easting + 10
    WHERE k.known AND NOT u.known AND distance_m <= 10
    QUALIFY row_number() OVER (
        PARTITION BY u.easting, u.northing ORDER BY distance_m, k.easting, k.northing) = 1
)
SELECT * EXCLUDE (known) FROM pairs LEFT JOIN nearest USING (easting, northing) WHERE NOT known
"""


def sample_pairs_for_spot_check(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Deterministically sample 20 pairs per 100 km square for spot-checking a converter."""
    return coverage.spot_check_sample(
        read_input(spark, data_dir, "captures"), seed=seed
    )


def survey_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into sites of any extent by transitively linking pairs within 50 m."""
    return clusters.sites(read_input(spark, data_dir, "captures"))


def groups_sharing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each group to a cluster of groups connected by shared ground marks."""
    return clusters.clusters_by_shared_marks(*read_hierarchy(spark, data_dir))


def group_home_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's centre of activity, robust to outliers and one-off trips."""
    return home_bases(*read_hierarchy(spark, data_dir))
