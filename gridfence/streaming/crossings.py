"""Record when devices enter or leave a bounding box, and correct the events for late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.clock import utc_hour
from gridfence.functions.projection import with_wgs84
from gridfence.operators.pruning import build_id_range_filter
from gridfence.operators.sequence import with_row_numbers
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize
from gridfence.sources.tables import WITHDRAWN, KeyedTable, Table
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import BoxStreamJob
from gridfence.streaming.memory import HourlyHistory
from gridfence.streaming.positions import filter_trackable_uploads

_DEVICE_HOUR_KEY = ["device_id", "hour_start"]
_OBSERVATION_SCHEMA = (
    "struct<captured_at: timestamp_ltz, upload_id: bigint, inside: boolean>"
)


class BoxCrossings(BoxStreamJob):
    """Maintain one event per upload whose device crossed the box boundary since its previous upload.

    In-order observations need only the device's latest observation. A late upload can fall
    anywhere in a device's history, so all observations are also stored, along with the first and
    last of each hour. A late upload can only change events in its own hour and at the first
    observation after that hour. Only those events are recomputed, and history reads are limited
    to the days and devices with late uploads.
    """

    name = "crossings"

    def __init__(self, warehouse: Warehouse, box: BoundingBox = LONDON) -> None:
        super().__init__(warehouse, box)
        self._sightings = HourlyHistory(
            self.home / "sightings", f"device_id bigint, sighting {_OBSERVATION_SCHEMA}"
        )
        self._hours = Table(
            self.home / "hours",
            f"device_id bigint, hour_start timestamp_ltz, first {_OBSERVATION_SCHEMA}, last {_OBSERVATION_SCHEMA}",
            sorted_by="device_id",
        )
        self._latest = KeyedTable(
            self.home / "latest",
            f"device_id bigint, latest {_OBSERVATION_SCHEMA}",
            key=["device_id"],
            newest_by=["latest"],
            sorted_by="device_id",
        )
        self._events = KeyedTable(
            self.home / "events",
            "upload_id bigint, device_id bigint, captured_at timestamp_ltz, direction string",
            key=["upload_id"],
            sorted_by="upload_id",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        observation = struct(
            "captured_at", "upload_id", self.box.holds().alias("inside")
        )
        return with_wgs84(filter_trackable_uploads(stream_df)).select(
            "device_id",
            utc_hour("captured_at").alias("hour_start"),
            observation.alias("sighting"),
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self._sightings.append(batch_df.distinct(), batch_id)
        touched = self._hours.append(
            _aggregate_hourly_endpoints(incoming, "sighting", "sighting"), batch_id
        )
        batch_latest = touched.groupBy("device_id").agg(F.max("last").alias("latest"))
        self._latest.upsert(batch_latest, batch_id)
        prev_latest = self._latest.read_where(
            build_id_range_filter(touched, "device_id"), before_batch=batch_id
        )
        spans = materialize(self._stretches(incoming, touched, prev_latest))
        ordered_spans = with_row_numbers(
            spans, ["device_id"], ["first"], struct("last", "touched")
        )
        was_inside = col("previous.last.inside").eqNullSafe(True)
        candidate_events = ordered_spans.filter(
            col("touched") | col("previous.touched")
        ).select(
            "device_id",
            "first.*",
            when(col("first.inside"), "enter").otherwise("leave").alias("direction"),
            (col("first.inside") == was_inside).alias(WITHDRAWN),
        )
        existing_events = self._events.read_where(
            build_id_range_filter(spans.select("first.upload_id"), "upload_id"),
            before_batch=batch_id,
        ).select("upload_id", lit(True).alias("recorded"))
        has_changed = col(WITHDRAWN) == col("recorded").isNotNull()
        changes = candidate_events.join(existing_events, "upload_id", "left").filter(
            has_changed
        )
        self._events.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self._events.read()

    def _stretches(
        self, incoming: DataFrame, touched: DataFrame, prev_latest: DataFrame
    ) -> DataFrame:
        """Return the batch and the history it needs as spans with a `first` and `last` observation."""
        devices = materialize(
            touched.groupBy("device_id")
            .agg(F.min("first").alias("first"))
            .join(prev_latest, "device_id")
            .withColumn("is_late", col("first") <= col("latest"))
        )
        late_devices = devices.filter("is_late").select("device_id")
        in_order = lookup_join(incoming, late_devices, ["device_id"], "left_anti")
        return (
            _to_single_observation_spans(in_order, "sighting", touched=True)
            .union(
                _to_single_observation_spans(
                    devices.filter(~col("is_late")), "latest", touched=False
                )
            )
            .union(self._reopened(touched.join(late_devices, "device_id")))
        )

    def _reopened(self, touched: DataFrame) -> DataFrame:
        """Return a span per observation in the `touched` hours, and one per other hour of those devices."""
        hours = materialize(touched.select(*_DEVICE_HOUR_KEY))
        day_history = self._sightings.same_days_as(hours)
        hour_history = lookup_join(day_history, hours, _DEVICE_HOUR_KEY, "left_semi")
        observation_spans = _to_single_observation_spans(
            hour_history, "sighting", touched=True
        ).distinct()
        candidate_hours = self._hours.read().filter(
            build_id_range_filter(hours, "device_id")
        )
        device_hours = candidate_hours.join(
            hours.select("device_id").distinct(), "device_id"
        )
        other_hours = (
            _aggregate_hourly_endpoints(device_hours, "first", "last")
            .join(hours, _DEVICE_HOUR_KEY, "left_anti")
            .select("device_id", "first", "last", lit(False).alias("touched"))
        )
        return observation_spans.unionByName(other_hours)


def _to_single_observation_spans(
    df: DataFrame, observation_col: str, touched: bool
) -> DataFrame:
    endpoints = [col(observation_col).alias(endpoint) for endpoint in ("first", "last")]
    return df.select("device_id", *endpoints, lit(touched).alias("touched"))


def _aggregate_hourly_endpoints(
    df: DataFrame, first_col: str, last_col: str
) -> DataFrame:
    return df.groupBy(*_DEVICE_HOUR_KEY).agg(
        F.min(first_col).alias("first"), F.max(last_col).alias("last")
    )
