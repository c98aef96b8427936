"""Running counts per time window. Late rows update the stored counts for their window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when, window

from gridfence.functions.clock import HOUR_US, micros_between, utc_hour
from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.functions.projection import with_wgs84
from gridfence.functions.replies import OUTCOMES, is_accepted, with_outcome
from gridfence.operators.fences import join_fences
from gridfence.sources.tables import KeyedTable
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import StreamJob
from gridfence.streaming.memory import deduplicate_stream

_FENCE_HOUR_KEY = ["fence_id", "hour_start"]
_UPLOAD_FAULT_COLUMNS = ["late_uploads", "bad_clocks", "unconvertible"]
_QUALITY_COUNT_COLUMNS = [
    "deliveries",
    "upload_count",
    *_UPLOAD_FAULT_COLUMNS,
    "unknown_devices",
]


class FenceActivity(StreamJob):
    """Count uploads and distinct devices per geofence and capture hour.

    Uploads are deduplicated by id, and devices are deduplicated within each fence and hour. Each
    (fence, hour, device) visit is a separate state key, so a busy fence doesn't accumulate a set
    of devices in one state row.
    """

    name = "fence_activity"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._hours = KeyedTable(
            self.home / "hours",
            "fence_id bigint, hour_start timestamp_ltz, upload_count bigint, device_count bigint",
            key=_FENCE_HOUR_KEY,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_uploads = stream_df.filter(on_grid() & col("captured_at").isNotNull())
        pair_hour_cols = [*PAIR_COLUMNS, utc_hour("captured_at").alias("hour_start")]
        uploads = deduplicate_stream(
            valid_uploads.select("upload_id", *pair_hour_cols), ["upload_id"]
        )
        observations = self._in_fences(
            valid_uploads.select("device_id", *pair_hour_cols).dropna()
        )
        visits = deduplicate_stream(observations, [*_FENCE_HOUR_KEY, "device_id"])
        return self._in_fences(uploads).unionByName(visits, allowMissingColumns=True)

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy(*_FENCE_HOUR_KEY).agg(
            count("upload_id").alias("upload_count"),
            count("device_id").alias("device_count"),
        )
        self._hours.add_counts(increments, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()

    def _in_fences(self, df: DataFrame) -> DataFrame:
        fence_matches = join_fences(with_wgs84(df), self.warehouse.read("geofences"))
        return fence_matches.select("fence_id", *df.columns).drop(*PAIR_COLUMNS)


class UploadQuality(StreamJob):
    """Track duplicate, late and unusable uploads per hour of receipt."""

    name = "upload_quality"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        counts_schema = ", ".join(f"{name} bigint" for name in _QUALITY_COUNT_COLUMNS)
        self._hours = KeyedTable(
            self.home / "hours",
            f"hour_start timestamp_ltz, {counts_schema}",
            key=["hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Emit deduplicated uploads with quality flags, plus an `hour_start`-only row per delivery."""
        delay_us = micros_between("captured_at", "received_at")
        deliveries = stream_df.select(
            "upload_id",
            "device_id",
            utc_hour("received_at").alias("hour_start"),
            (delay_us > HOUR_US).alias("late_uploads"),
            (delay_us.isNull() | (delay_us < 0)).alias("bad_clocks"),
            (~on_grid()).alias("unconvertible"),
        )
        uploads = deduplicate_stream(deliveries, ["upload_id"])
        return uploads.unionByName(
            deliveries.select("hour_start"), allowMissingColumns=True
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        known_devices = self.warehouse.read("devices").select(
            "device_id", lit(True).alias("known")
        )
        unknown_device_uploads = when(col("known"), 0).otherwise(col("upload_count"))
        increments = (
            batch_df.groupBy("hour_start", "device_id")
            .agg(
                count_if(col("upload_id").isNull()).alias("deliveries"),
                count("upload_id").alias("upload_count"),
                *[count_if(name).alias(name) for name in _UPLOAD_FAULT_COLUMNS],
            )
            .join(known_devices, "device_id", "left")
            .withColumn("unknown_devices", unknown_device_uploads)
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in _QUALITY_COUNT_COLUMNS])
        )
        self._hours.add_counts(increments, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


class ServiceHealth(StreamJob):
    """Track service outcomes and latency in one-hour windows that slide every 15 minutes.

    The state grows by 96 small rows per day, regardless of reply volume.
    """

    name = "service_health"
    feed = "lookup_replies"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        counts_schema = ", ".join(f"{outcome}_count bigint" for outcome in OUTCOMES)
        self._windows = KeyedTable(
            self.home / "windows",
            f"window_start timestamp_ltz, request_count bigint, {counts_schema}, "
            "failure_rate double, mean_elapsed_ms double",
            key=["window_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_outcome(stream_df)
            .groupBy(window("requested_at", "60 minutes", "15 minutes"))
            .agg(
                count("*").alias("request_count"),
                *[
                    count_if(col("outcome") == name).alias(f"{name}_count")
                    for name in OUTCOMES
                ],
                (count_if(~is_accepted()) / count("*")).alias("failure_rate"),
                avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()
