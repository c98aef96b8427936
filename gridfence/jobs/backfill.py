"""Backfill daily reports from the upload feed as of the end of each past day.

The feed is read once for all days. Each new capture version produces a positive delta for its
device and a negative delta for the previous version's device. Cumulative sums give daily totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, max_by

from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.clock import utc_date
from gridfence.functions.projection import with_wgs84
from gridfence.operators.groups import (
    capture_state,
    devices_per_group,
    net_changes_by_device,
)
from gridfence.operators.updates import UPLOADED_COLUMNS
from gridfence.sources.tables import DatePartitionedTable
from gridfence.sources.warehouse import Warehouse


def daily_reports(
    warehouse: Warehouse, box: BoundingBox = LONDON
) -> DatePartitionedTable:
    """Return the daily report table for a bounding box, partitioned by report date."""
    schema = (
        "report_date date, group_id bigint, device_count bigint, capture_count bigint"
    )
    return DatePartitionedTable(
        warehouse.store / "daily_reports" / box.label, schema, "report_date"
    )


def backfill_reports(
    warehouse: Warehouse, dates: Sequence[date] | None = None, box: BoundingBox = LONDON
) -> None:
    """Overwrite report partitions for the given UTC dates (default: all dates with uploads)."""
    uploads = warehouse.read("capture_uploads").withColumn(
        "day", utc_date("received_at")
    )
    if dates is None:
        dates = [row.day for row in uploads.select("day").distinct().collect()]
    if not dates:
        return
    dates = sorted(set(dates))
    devices = warehouse.read("devices")
    changes = _daily_changes(uploads.filter(col("day") <= dates[-1]), box)
    interval_totals = _totals_between_changes(changes, devices).filter(
        col("inside_captures") > 0
    )
    reports = (
        interval_totals.join(warehouse.read("device_groups"), "group_id", "left_semi")
        .join(devices_per_group(devices), "group_id")
        .withColumn(
            "report_date", explode(F.filter(lit(dates), _is_in_validity_interval))
        )
        .select("report_date", "group_id", "device_count", "capture_count")
    )
    daily_reports(warehouse, box).replace_dates(reports, dates)


def _is_in_validity_interval(day: Column) -> Column:
    return (day >= col("day")) & (col("until").isNull() | (day < col("until")))


def _daily_changes(uploads: DataFrame, box: BoundingBox) -> DataFrame:
    """Return each capture's before and after state for every day it received a newer version."""
    latest_per_day = uploads.groupBy("capture_id", "day").agg(
        F.max("upload_id").alias("upload_id"),
        *[max_by(name, "upload_id").alias(name) for name in UPLOADED_COLUMNS],
    )
    # Uploads are already deduplicated to at most one row per capture and calendar day.
    preceding_days_window = (
        Window.partitionBy("capture_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_wgs84(latest_per_day)
        .select("capture_id", "day", capture_state(box).alias("after"))
        .withColumn("before", F.max("after").over(preceding_days_window))
        .filter(
            col("before").isNull() | (col("after.upload_id") > col("before.upload_id"))
        )
    )


def _totals_between_changes(changes: DataFrame, devices: DataFrame) -> DataFrame:
    """Return running totals per group, valid from `day` to the next change (`until`, exclusive)."""
    count_columns = ["capture_count", "inside_captures"]
    group_window = Window.partitionBy("group_id").orderBy("day")
    return (
        net_changes_by_device(changes, "day")
        .join(devices, "device_id")
        .groupBy("group_id", "day")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns({name: F.sum(name).over(group_window) for name in count_columns})
        .withColumn("until", lead("day").over(group_window))
    )
