"""Reports and capture tagging for all user-defined geofences (bounding boxes)."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.analysis import geofences
from gridfence.jobs.report import COLUMN_TITLES, export_fence_reports
from gridfence.operators.groups import REPORT_ORDER
from gridfence.operators.sequence import with_row_numbers
from gridfence.plans.shared_sql import IN_FENCE, VALID_FENCES_CTE, owned, totals
from gridfence.sources.csv_export import CsvExport
from gridfence.sources.inputs import read_hierarchy, read_input
from gridfence.sources.warehouse import Warehouse

_FENCE_GROUP_COUNTS_CTE = f"""{VALID_FENCES_CTE}, {totals("captures")}, seen AS (
    SELECT fence_id, group_id, count(*) AS captures_inside
    FROM {owned("captures")} JOIN valid_fences ON {IN_FENCE} GROUP BY ALL
)"""


def report_all_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a report for each valid geofence and return the rows, numbered in file order."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    reports = export_fence_reports(
        warehouse, CsvExport(warehouse.store / "geofence_exports")
    )
    numbered = with_row_numbers(reports, ["fence_id"], REPORT_ORDER)
    return numbered.select("fence_id", "group_id", "row_no", *COLUMN_TITLES)


REPORT_ALL_GEOFENCES_SQL = f"""
WITH {_FENCE_GROUP_COUNTS_CTE}
SELECT fence_id, group_id,
       row_number() OVER (PARTITION BY fence_id ORDER BY encode(group_name), group_id) AS row_no,
       group_name, device_count, capture_count
FROM seen JOIN totals USING (group_id)
"""


def geofence_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geofence's validation status and its capture, device and group counts."""
    fences = read_input(spark, data_dir, "geofences")
    return geofences.fence_usage(*read_hierarchy(spark, data_dir), fences)


GEOFENCE_USAGE_SQL = f"""
WITH {VALID_FENCES_CTE}, counts AS (
    SELECT fence_id, count(capture_id) AS captures_inside,
           count(DISTINCT d.device_id) AS devices_inside,
           count(DISTINCT g.group_id) AS groups_inside
    FROM valid_fences LEFT JOIN captures c ON {IN_FENCE}
    LEFT JOIN devices d ON c.device_id = d.device_id
    LEFT JOIN device_groups g ON d.group_id = g.group_id GROUP BY ALL
)
SELECT fence_id,
       CASE WHEN north + south + west + east IS NULL
                 OR isnan(north) OR isnan(south) OR isnan(west) OR isnan(east) THEN 'missing_bound'
            WHEN north <= south THEN 'bad_latitudes' WHEN east <= west THEN 'bad_longitudes'
            ELSE 'valid' END AS status,
       captures_inside, devices_inside, groups_inside
FROM geofences LEFT JOIN counts USING (fence_id)
"""


def tag_captures_with_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each capture with the smallest geofence that contains it."""
    fences = read_input(spark, data_dir, "geofences")
    return geofences.tag_with_smallest_fence(
        read_input(spark, data_dir, "captures"), fences
    )


TAG_CAPTURES_WITH_GEOFENCE_SQL = f"""
WITH {VALID_FENCES_CTE}
SELECT capture_id, fence_id, name AS fence_name,
       count(fence_id) OVER (PARTITION BY capture_id) AS fence_count
FROM captures LEFT JOIN valid_fences ON {IN_FENCE}
QUALIFY row_number() OVER (
    PARTITION BY capture_id ORDER BY (north - south) * (east - west), fence_id) = 1
"""


def top_groups_per_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geofence's ten most active groups, with the share of their captures inside it."""
    fences = read_input(spark, data_dir, "geofences")
    return geofences.busiest_groups(*read_hierarchy(spark, data_dir), fences)


TOP_GROUPS_PER_GEOFENCE_SQL = f"""
WITH {_FENCE_GROUP_COUNTS_CTE}
SELECT fence_id,
       (row_number() OVER (PARTITION BY fence_id ORDER BY captures_inside DESC, group_id))::int
           AS rank_no,
       group_id, captures_inside, captures_inside / capture_count AS inside_share
FROM seen JOIN totals USING (group_id) QUALIFY rank_no <= 10
"""
