"""Enrich incoming uploads with WGS84 positions, and track the latest per capture and per device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gridfence.converters.base import off_grid_reason
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.functions.projection import with_wgs84
from gridfence.operators.updates import newest_uploads
from gridfence.sources.tables import KeyedTable
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import BoxStreamJob, StreamJob


def filter_trackable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that have a device id, a capture time and valid grid coordinates."""
    return uploads.dropna(subset=["device_id", "captured_at"]).filter(on_grid())


class EnrichedUploads(StreamJob):
    """Enrich incoming uploads and upsert the latest version of each capture.

    The table keeps the row with the highest `upload_id`, so no streaming state is needed to
    handle duplicates or out-of-order versions.
    """

    name = "enriched_uploads"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._captures = KeyedTable(
            self.home / "captures",
            "capture_id bigint, upload_id bigint, device_id bigint, easting bigint, "
            "northing bigint, latitude double, longitude double",
            key=["capture_id"],
            newest_by=["upload_id"],
        )
        self.failed_pairs = KeyedTable(
            self.home / "failed_pairs",
            "easting bigint, northing bigint, error string",
            key=PAIR_COLUMNS,
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._captures.upsert(with_wgs84(newest_uploads(batch_df)), batch_id)
        off_grid_pairs = batch_df.filter(~on_grid()).select(*PAIR_COLUMNS).distinct()
        self.failed_pairs.upsert(
            off_grid_pairs.withColumn("error", off_grid_reason()), batch_id
        )

    def result(self) -> DataFrame:
        return self._captures.read()


class LatestPositions(BoxStreamJob):
    """Maintain each device's latest position by event time. The state is one row per device."""

    name = "latest_positions"

    def __init__(self, warehouse: Warehouse, box: BoundingBox = LONDON) -> None:
        super().__init__(warehouse, box)
        self._positions = KeyedTable(
            self.home / "positions",
            "device_id bigint, upload_id bigint, captured_at timestamp_ltz, latitude double, "
            "longitude double, inside boolean",
            key=["device_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest = F.max(struct("captured_at", "upload_id", *PAIR_COLUMNS)).alias(
            "latest"
        )
        latest_per_device = (
            filter_trackable_uploads(stream_df).groupBy("device_id").agg(latest)
        )
        positions = with_wgs84(latest_per_device.select("device_id", "latest.*"))
        return positions.withColumn("inside", self.box.holds())

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._positions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._positions.read()
