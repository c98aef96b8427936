"""Maintain HyperLogLog (HLL) sketches of daily active devices to avoid rescanning old uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg

from gridfence.analysis.estimates import daily_device_sketches
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse


def device_sketches(warehouse: Warehouse) -> Table:
    """Return the table with one HLL sketch of uploading devices per received date (UTC)."""
    return warehouse.table("device_sketches", "received_date date, devices binary")


def update_device_sketches(
    warehouse: Warehouse, uploads: DataFrame | None = None
) -> None:
    """Merge uploads (the full feed by default) into the sketches. The merge is idempotent."""
    table = device_sketches(warehouse)
    sketches = daily_device_sketches(
        warehouse.read("capture_uploads") if uploads is None else uploads
    )
    if table.version:
        by_date = table.read().union(sketches).groupBy("received_date")
        sketches = by_date.agg(hll_union_agg("devices").alias("devices"))
    table.replace(sketches)
