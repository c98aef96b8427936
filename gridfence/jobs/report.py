"""Report jobs: export the groups seen in a bounding box, with totals not filtered by the box."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from gridfence.analysis.geofences import groups_by_fence
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.positions import POSITION_COLUMNS, is_position_missing
from gridfence.jobs import FAILURE, SUCCESS, with_own_scratch
from gridfence.operators.fences import VALID, fence_status, valid_fences
from gridfence.operators.groups import REPORT_ORDER, group_names, count_by_group
from gridfence.operators.pending import missing_captures
from gridfence.sources.csv_export import CsvExport
from gridfence.sources.inputs import require_columns
from gridfence.sources.scratch import materialize
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each exported column to its CSV header.
COLUMN_TITLES = {
    "group_name": "Group Name",
    "device_count": "Devices",
    "capture_count": "Captures",
}
EXPORT_SCHEMA = "group_name string, device_count bigint, capture_count bigint"


@dataclass(frozen=True)
class ReportSummary:
    """The outcome of an export. `report_rows` is None if the export was aborted."""

    missing_captures: int
    report_rows: int | None

    @property
    def written(self) -> bool:
        """Whether the export was replaced."""
        return self.report_rows is not None

    @property
    def exit_status(self) -> int:
        """The job's exit code. An aborted export counts as a failure."""
        return SUCCESS if self.written else FAILURE


@with_own_scratch
def export_report(
    warehouse: Warehouse,
    export: CsvExport,
    box: BoundingBox = LONDON,
    strict: bool = False,
) -> ReportSummary:
    """Overwrite the export with the report for one bounding box, ordered by group name.

    Captures with no position can cause a group to be omitted from the report. If there are any,
    the job logs a warning or, in `strict` mode, aborts and leaves the previous export unchanged.
    """
    groups, devices, captures = report_inputs(warehouse)
    if strict and (missing_count := missing_captures(captures).count()):
        log.error("report refused: %d captures have no position", missing_count)
        return ReportSummary(missing_count, None)
    group_counts = count_by_group(
        devices, captures, inside_captures=box.holds(), missing=is_position_missing()
    )
    # Left join so that captures from unknown groups still contribute to the missing count.
    known_groups = group_names(groups).withColumn("known", lit(True))
    named_counts = materialize(group_counts.join(known_groups, "group_id", "left"))
    in_report = col("known") & (col("inside_captures") > 0)
    missing_count, report_rows = named_counts.agg(
        zeroifnull(F.sum("missing")), count_if(in_report)
    ).first()
    if missing_count:
        log.warning(
            "%d captures have no position, so the report may lack groups", missing_count
        )
    export.replace(named_counts.filter(in_report), COLUMN_TITLES, REPORT_ORDER)
    log.info("exported %d groups to %s", report_rows, export.current().path)
    return ReportSummary(missing_count, report_rows)


def export_fence_reports(warehouse: Warehouse, export: CsvExport) -> DataFrame:
    """Overwrite the export with one report per valid geofence and return all report rows.

    Invalid geofences are written to the `rejected_geofences` table with their validation status.
    """
    fences = warehouse.read("geofences")
    invalid_fences = fences.withColumn("status", fence_status()).filter(
        col("status") != VALID
    )
    rejected_count = (
        warehouse.table("rejected_geofences").replace(invalid_fences).count()
    )
    if rejected_count:
        log.warning(
            "%d geofences are no usable boxes and get no report", rejected_count
        )
    reports = groups_by_fence(*report_inputs(warehouse), fences)
    reports = warehouse.table("geofence_reports").replace(reports)
    export.replace_sections(
        reports, COLUMN_TITLES, REPORT_ORDER, valid_fences(fences).select("fence_id")
    )
    log.info("exported the geofence reports to %s", export.current().path)
    return reports


def report_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the groups, devices and captures. Raise if the captures have never been enriched."""
    captures = warehouse.read("captures")
    require_columns("captures", captures.columns, POSITION_COLUMNS)
    return warehouse.read("device_groups"), warehouse.read("devices"), captures
