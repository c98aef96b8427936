"""Data quality audits and suggested repairs for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.analysis import audits, repairs
from gridfence.plans.shared_sql import (
    HAS_FINITE_POSITION,
    HAS_PAIR,
    MISSING_POSITION,
    ON_GRID,
    LATEST_VALID_FIXES_CTE,
    distance_metres_sql,
    projected,
)
from gridfence.sources.inputs import read_hierarchy, read_input


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken foreign keys in captures and devices, with the orphaned capture count for each."""
    return audits.broken_links(*read_hierarchy(spark, data_dir))


AUDIT_REFERENCES_SQL = """
SELECT if(device_id IS NULL, 'capture_no_device', 'capture_unknown_device') AS problem,
       capture_id AS row_id, device_id AS missing_id, 1::bigint AS lost_captures
FROM captures ANTI JOIN devices USING (device_id)
UNION ALL
SELECT if(group_id IS NULL, 'device_no_group', 'device_unknown_group'), device_id, group_id,
       (SELECT count(*) FROM captures WHERE device_id = devices.device_id)
FROM devices ANTI JOIN device_groups USING (group_id)
"""


def audit_stored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captures whose stored position doesn't match their coordinate pair."""
    return audits.wrong_positions(read_input(spark, data_dir, "captures"))


AUDIT_STORED_POSITIONS_SQL = f"""
WITH {projected("captures")}, judged AS (
    SELECT capture_id,
           CASE WHEN NOT {HAS_FINITE_POSITION} THEN 'not_finite' WHEN lat IS NULL THEN 'unconvertible'
                WHEN abs(latitude - lat) <= 2e-4 AND abs(longitude - lon) <= 2e-4 THEN NULL
                WHEN abs(longitude - lat) <= 2e-4 AND abs(latitude - lon) <= 2e-4 THEN 'swapped'
                ELSE 'mismatch' END AS problem,
           lat AS expected_latitude, lon AS expected_longitude
    FROM captures LEFT JOIN projected p(easting, northing, lat, lon) USING (easting, northing)
    WHERE NOT {MISSING_POSITION}
)
FROM judged WHERE problem IS NOT NULL
"""


def conflicting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinate pairs with multiple stored positions, and the most common one for each."""
    return audits.position_conflicts(read_input(spark, data_dir, "captures"))


CONFLICTING_POSITIONS_SQL = f"""
WITH votes AS (
    SELECT easting, northing, latitude, longitude, count(*) AS n
    FROM captures WHERE {HAS_PAIR} AND {HAS_FINITE_POSITION} GROUP BY ALL
)
SELECT easting, northing, count(*) OVER pair AS position_count,
       (sum(n) OVER pair)::bigint AS capture_count, latitude, longitude,
       (sum(n) OVER pair - n)::bigint AS dissenting_captures
FROM votes WINDOW pair AS (PARTITION BY easting, northing)
QUALIFY position_count > 1 AND row_number() OVER (pair ORDER BY n DESC, latitude, longitude) = 1
"""


def ambiguous_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that share a normalized name, which is ambiguous because the CSV omits IDs."""
    return audits.lookalike_names(read_input(spark, data_dir, "device_groups"))


AMBIGUOUS_GROUP_NAMES_SQL = r"""
WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key
    FROM device_groups
)
SELECT group_id, name_key, count(*) OVER (PARTITION BY name_key) AS similar_groups,
       count(*) OVER (PARTITION BY name) AS identical_groups,
       min(group_id) OVER (PARTITION BY name_key) AS first_group_id
FROM keyed QUALIFY similar_groups > 1
"""


def repair_unconvertible_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest coordinate pairs for unconvertible captures, based on adjacent captures."""
    return repairs.pair_repairs(read_input(spark, data_dir, "captures"))


REPAIR_UNCONVERTIBLE_CAPTURES_SQL = f"""
WITH tracks AS (
    SELECT *, [northing::double, easting::double] AS swapped,
           [abs(easting::double), abs(northing::double)] AS negated,
           lag(if({ON_GRID}, [easting::double, northing::double], NULL)) OVER w AS before,
           lead(if({ON_GRID}, [easting::double, northing::double], NULL)) OVER w AS after
    FROM captures WHERE device_id IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY capture_id)
), measured AS (
    SELECT *, list_transform(
        [[swapped, before], [swapped, after], [negated, before], [negated, after], [before, after]],
        lambda p: (p[1][1] - p[2][1]) ^ 2 + (p[1][2] - p[2][2]) ^ 2 <= 50 * 50) AS near
    FROM tracks WHERE NOT {ON_GRID}
), chosen AS (
    SELECT *, CASE WHEN near[1] OR near[2] THEN 1 WHEN near[3] OR near[4] THEN 2
                   WHEN near[5] THEN 3 ELSE 4 END AS choice,
           [swapped, negated, before][choice] AS pair
    FROM measured
)
SELECT capture_id, device_id, easting, northing,
       ['swapped', 'negated', 'at_rest', 'none'][choice] AS repair,
       pair[1]::bigint AS repaired_easting, pair[2]::bigint AS repaired_northing
FROM chosen
"""


def position_fix_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each manual fix's affected capture count and distance from the projected position."""
    fixes = read_input(spark, data_dir, "position_fixes")
    return repairs.fix_preview(read_input(spark, data_dir, "captures"), fixes)


POSITION_FIX_DRY_RUN_SQL = f"""
WITH {LATEST_VALID_FIXES_CTE}, {projected("position_fixes")}, reach AS (
    SELECT fix_id, count(capture_id) AS n
    FROM winners LEFT JOIN captures USING (easting, northing) GROUP BY ALL
), usable AS MATERIALIZED (FROM position_fixes WHERE {HAS_FINITE_POSITION}), offsets AS (
    SELECT fix_id, {distance_metres_sql("usable", "projected")} AS offset_m
    FROM usable JOIN projected USING (easting, northing)
)
SELECT fix_id,
       CASE WHEN NOT {HAS_PAIR} THEN 'null_coordinate' WHEN NOT {HAS_FINITE_POSITION} THEN 'not_finite'
            WHEN n IS NULL THEN 'superseded' WHEN n = 0 THEN 'no_captures' ELSE 'applies'
       END AS verdict,
       coalesce(n, 0) AS captures_updated, offset_m
FROM position_fixes LEFT JOIN reach USING (fix_id) LEFT JOIN offsets USING (fix_id)
"""
