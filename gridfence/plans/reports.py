"""Queries for the London report: job output, supporting detail and change analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridfence.analysis import membership
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.jobs.backfill import backfill_reports, daily_reports
from gridfence.jobs.enrich import enrich
from gridfence.jobs.report import EXPORT_SCHEMA, export_report, report_inputs
from gridfence.operators import groups
from gridfence.plans.shared_sql import (
    ENRICHED_CAPTURES_CTE,
    IN_LONDON,
    MISSING_POSITION,
    london_report_cte,
    owned,
    projected,
    totals,
)
from gridfence.sources.csv_export import CsvExport
from gridfence.sources.inputs import read_hierarchy
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NUMBERED_REPORT_SELECT = """
SELECT row_number() OVER (ORDER BY encode(group_name), group_id) AS row_no, * EXCLUDE (group_id)
FROM report
"""


def report_london_groups(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Run the report job and return the exported CSV records, numbered in file order."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    export = CsvExport(warehouse.store / "report")
    export_report(warehouse, export, box)
    return export.read(EXPORT_SCHEMA)


REPORT_LONDON_GROUPS_SQL = (
    f"WITH {london_report_cte('captures')} {_NUMBERED_REPORT_SELECT}"
)


def enrich_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment then the report, as in a scheduled run, and return the London CSV records."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    export = CsvExport(warehouse.store / "report")
    log.info("enrichment ended with status %d", enrich(warehouse).exit_status)
    log.info(
        "the report ended with status %d", export_report(warehouse, export).exit_status
    )
    return export.read(EXPORT_SCHEMA)


ENRICH_THEN_REPORT_SQL = f"WITH {ENRICHED_CAPTURES_CTE}, {london_report_cte('enriched')} {_NUMBERED_REPORT_SELECT}"


def captures_in_box(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Return the report's detail rows: captures in the bounding box with their device and group."""
    return groups.captures_inside(
        *report_inputs(Warehouse.in_scratch(spark, data_dir)), box
    )


CAPTURES_IN_BOX_SQL = f"""
SELECT capture_id, device_id, group_id, name AS group_name, latitude, longitude
FROM {owned("captures")} WHERE {IN_LONDON}
"""


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices, idle devices and captures for every group, defaulting to zero."""
    return groups.group_totals(*read_hierarchy(spark, data_dir))


GROUP_TOTALS_SQL = f"""
WITH {totals("captures")}, idle AS (FROM devices ANTI JOIN captures USING (device_id))
SELECT group_id, group_name, device_count,
       (SELECT count(*) FROM idle WHERE group_id = totals.group_id) AS idle_devices, capture_count
FROM totals
"""


def group_london_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each group by why it is included in or excluded from the London report."""
    return membership.report_status(*read_hierarchy(spark, data_dir), LONDON)


GROUP_LONDON_STATUS_SQL = f"""
WITH counts AS (
    SELECT group_id, count(capture_id) FILTER ({IN_LONDON}) AS inside_captures,
           count(capture_id) FILTER (NOT {IN_LONDON} AND NOT {MISSING_POSITION}) AS outside_captures,
           count(capture_id) FILTER ({MISSING_POSITION}) AS missing_captures
    FROM device_groups LEFT JOIN devices USING (group_id) LEFT JOIN captures USING (device_id)
    GROUP BY ALL
)
SELECT group_id,
       CASE WHEN inside_captures > 0 THEN 'listed' WHEN missing_captures > 0 THEN 'undecided'
            WHEN outside_captures > 0 THEN 'elsewhere' ELSE 'unused' END AS status,
       * EXCLUDE (group_id)
FROM counts
"""


def report_changes_after_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that an enrichment run adds to or removes from the London report."""
    return membership.changes_from_enrichment(*read_hierarchy(spark, data_dir), LONDON)


REPORT_CHANGES_AFTER_ENRICHMENT_SQL = f"""
WITH {ENRICHED_CAPTURES_CTE}, sightings AS (
    SELECT device_id, false AS is_after FROM captures WHERE {IN_LONDON}
    UNION ALL SELECT device_id, true FROM enriched WHERE {IN_LONDON}
)
SELECT group_id, name AS group_name, if(bool_and(is_after), 'entered', 'left') AS movement,
       count(*) FILTER (NOT is_after) AS inside_before, count(*) FILTER (is_after) AS inside_after
FROM {owned("sightings")} GROUP BY ALL HAVING inside_before = 0 OR inside_after = 0
"""


def report_edge_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose London report membership is sensitive to small converter differences."""
    return membership.borderline_groups(*read_hierarchy(spark, data_dir), LONDON)


REPORT_EDGE_SENSITIVITY_SQL = f"""
SELECT group_id, count(*) AS near_captures, count(*) FILTER ({IN_LONDON}) AS inside_captures,
       inside_captures > 0 AS listed
FROM {owned("captures")}
WHERE latitude BETWEEN 51.2858e0 AND 51.6929e0 AND longitude BETWEEN -0.5114e0 AND 0.3350e0
GROUP BY group_id HAVING NOT bool_or(
    latitude BETWEEN 51.2878e0 AND 51.6909e0 AND longitude BETWEEN -0.5094e0 AND 0.3330e0)
"""


def report_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the London report for each day of the upload feed and return the stored rows."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    backfill_reports(warehouse)
    return daily_reports(warehouse).read()


REPORT_DAILY_BACKFILL_SQL = f"""
WITH {projected("capture_uploads")},
dated AS (SELECT *, (received_at AT TIME ZONE 'UTC')::date AS day FROM capture_uploads),
as_of AS (
    FROM (SELECT DISTINCT day AS report_date FROM dated) JOIN dated ON day <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, capture_id ORDER BY upload_id DESC) = 1
)
SELECT report_date, group_id,
       (SELECT count(*) FROM devices d WHERE d.group_id = devices.group_id) AS device_count,
       count(*) AS capture_count
FROM {owned("as_of")} LEFT JOIN projected USING (easting, northing)
GROUP BY report_date, group_id HAVING bool_or({IN_LONDON})
"""
