"""Keep the group report up to date as uploads insert and update captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.projection import with_wgs84
from gridfence.operators.groups import (
    REPORT_COLUMNS,
    capture_state,
    join_group_counts,
    net_changes_by_device,
    owned_devices,
    count_by_group,
)
from gridfence.operators.pending import with_position_columns
from gridfence.operators.pruning import build_id_range_filter
from gridfence.operators.skew import matching
from gridfence.operators.updates import newest_uploads
from gridfence.sources.tables import KeyedTable, Table
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import BoxStreamJob

_STATE_COLUMNS = ["upload_id", "device_id", "inside"]


class LiveReport(BoxStreamJob):
    """Maintain each group's totals incrementally instead of recounting all captures.

    The first run snapshots the warehouse's devices and each capture's report state; later changes
    to those tables are not picked up. Each batch then subtracts its captures' previous states
    from the totals and adds the new ones in a single atomic write. States are sorted by
    `capture_id`, so a batch reads only the Parquet pages around its own ids.
    """

    name = "live_report"

    def __init__(self, warehouse: Warehouse, box: BoundingBox = LONDON) -> None:
        super().__init__(warehouse, box)
        self._devices = Table(
            self.home / "devices", "device_id bigint, group_id bigint"
        )
        self._states = Table(
            self.home / "capture_states",
            "capture_id bigint, upload_id bigint, device_id bigint, inside boolean",
            sorted_by="capture_id",
        )
        self._totals = KeyedTable(
            self.home / "totals",
            "group_id bigint, group_name string, device_count bigint, capture_count bigint, "
            "inside_captures bigint",
            key=["group_id"],
        )

    def prepare(self) -> None:
        if not self._totals.version:
            self._start_from_stored_captures()

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_states = self._states.append(
            self._states_of(with_wgs84(newest_uploads(batch_df))), batch_id
        )
        prev_states = (
            self._states.read(before_batch=batch_id)
            .filter(build_id_range_filter(new_states, "capture_id"))
            .transform(matching, new_states.select("capture_id"))
            .groupBy("capture_id")
            .agg(F.max(struct(*_STATE_COLUMNS)).alias("before"))
        )
        # Captures from the initial snapshot have a null upload id, so any upload supersedes them.
        is_stale = col("after.upload_id") <= col("before.upload_id")
        changes = (
            new_states.select("capture_id", struct(*_STATE_COLUMNS).alias("after"))
            .join(prev_states, "capture_id", "left")
            .filter(~is_stale.eqNullSafe(True))
        )
        increments = (
            net_changes_by_device(changes)
            .join(self._devices.read(), "device_id")
            .groupBy("group_id")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("capture_count", "inside_captures")
                ]
            )
        )
        self._totals.add_counts(increments, batch_id)

    def result(self) -> DataFrame:
        return (
            self._totals.read()
            .filter(col("inside_captures") > 0)
            .select(*REPORT_COLUMNS)
        )

    def _start_from_stored_captures(self) -> None:
        groups = self.warehouse.read("device_groups")
        devices = self._devices.replace(
            owned_devices(groups, self.warehouse.read("devices"))
        )
        captures = with_position_columns(self.warehouse.read("captures"))
        initial_captures = captures.withColumn("upload_id", lit(None))
        states = self._states.replace(self._states_of(initial_captures))
        group_counts = count_by_group(devices, states, inside_captures=col("inside"))
        self._totals.replace(join_group_counts(groups, group_counts))

    def _states_of(self, captures: DataFrame) -> DataFrame:
        states = captures.select("capture_id", capture_state(self.box).alias("state"))
        return states.select("capture_id", "state.*")
