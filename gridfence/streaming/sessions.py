"""Sessionize uploads into periods of continuous activity per device group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from gridfence.functions.clock import HOUR_US, micros_between, utc_epoch_day, utc_hour
from gridfence.operators.groups import owned_devices
from gridfence.operators.pruning import compute_covering_ranges, overlaps_ranges
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize
from gridfence.sources.tables import WITHDRAWN, KeyedTable, Table
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.job import StreamJob
from gridfence.streaming.memory import deduplicate_stream

_SESSION_KEY = ["group_id", "started_at"]


class GroupSessions(StreamJob):
    """Maintain each group's sessions, which end after more than an hour of inactivity.

    Spark's session windows require a watermark, and would collect a session's devices in one row
    to count them. Instead, uploads are pre-aggregated to one row per device and clock hour, which
    can't span two sessions. Each batch merges its hours with the stored sessions of the same and
    adjacent days, and increments their counts. Only the devices of those sessions are reread.
    """

    name = "sessions"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        key_schema = "group_id bigint, started_at timestamp_ltz"
        self._members = Table(
            self.home / "members",
            f"{key_schema}, device_id bigint, first_day int",
            "first_day",
        )
        self._sessions = KeyedTable(
            self.home / "sessions",
            f"{key_schema}, ended_at timestamp_ltz, upload_count bigint, device_count bigint, "
            "first_day int, last_day int",
            key=_SESSION_KEY,
            sorted_by="last_day",
        )
        self._owners = owned_devices(
            warehouse.read("device_groups"), warehouse.read("devices")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_uploads = stream_df.select(
            "upload_id", "device_id", "captured_at"
        ).dropna()
        return deduplicate_stream(valid_uploads, ["upload_id"])

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        device_hours = batch_df.groupBy(
            "device_id", utc_hour("captured_at").alias("hour_start")
        ).agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            count("*").alias("upload_count"),
        )
        incoming = materialize(device_hours.join(self._owners, "device_id"))
        day_ranges = compute_covering_ranges(incoming, utc_epoch_day("hour_start"))
        day_filter = overlaps_ranges(
            [(start - 1, end + 1) for start, end in day_ranges], "first_day", "last_day"
        )
        stored_sessions = self._sessions.read_where(day_filter, before_batch=batch_id)
        spans = materialize(self._touched_spans(incoming, stored_sessions))
        totals = spans.groupBy(
            "group_id", col("session_start").alias("started_at")
        ).agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("upload_count").alias("upload_count"),
        )
        sessions = totals.join(
            self._count_devices(incoming, spans, batch_id), _SESSION_KEY
        )
        superseded_sessions = spans.filter(
            ~col("new") & (col("started_at") != col("session_start"))
        )
        changes = sessions.withColumn(WITHDRAWN, lit(False)).unionByName(
            superseded_sessions.select(
                *_SESSION_KEY, "ended_at", lit(True).alias(WITHDRAWN)
            ),
            True,
        )
        day_cols = {
            "first_day": utc_epoch_day("started_at"),
            "last_day": utc_epoch_day("ended_at"),
        }
        self._sessions.upsert(changes.withColumns(day_cols), batch_id)

    def result(self) -> DataFrame:
        return self._sessions.read().drop("first_day", "last_day")

    def _touched_spans(
        self, incoming: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return the new hours and the stored sessions they merge with, each with its `session_start`.

        A group's window partition has at most two rows per clock hour, regardless of upload volume.
        """
        new_hours = incoming.groupBy("group_id", "hour_start").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("upload_count").alias("upload_count"),
        )
        old_sessions = stored_sessions.join(
            new_hours.select("group_id").distinct(), "group_id", "left_semi"
        )
        spans = new_hours.unionByName(old_sessions, allowMissingColumns=True)
        spans = spans.withColumn("new", col("hour_start").isNotNull())
        group_window = Window.partitionBy("group_id").orderBy("started_at", "new")
        prev_max_end = F.max("ended_at").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = prev_max_end.isNull() | (
            micros_between(prev_max_end, "started_at") > HOUR_US
        )
        session_window = Window.partitionBy("group_id", "session_start")
        return (
            spans.withColumn("opened_at", when(is_session_start, col("started_at")))
            .withColumn("session_start", F.max("opened_at").over(group_window))
            .withColumn("touched", bool_or("new").over(session_window))
            .filter("touched")
            .drop("opened_at", "touched")
        )

    def _count_devices(
        self, incoming: DataFrame, spans: DataFrame, batch_id: int
    ) -> DataFrame:
        """Store each affected session's new devices, and return its total distinct device count."""
        hour_key = ["group_id", "hour_start"]
        old_spans = spans.filter(~col("new"))
        day_filter = overlaps_ranges(
            compute_covering_ranges(old_spans, "first_day"), "first_day"
        )
        stored_members = self._members.read(before_batch=batch_id).filter(day_filter)
        old_members = lookup_join(
            stored_members,
            old_spans.select(*_SESSION_KEY, "session_start"),
            _SESSION_KEY,
        )
        batch_members = lookup_join(
            incoming, spans.filter("new").select(*hour_key, "session_start"), hour_key
        )
        member_cols = [
            "group_id",
            col("session_start").alias("started_at"),
            "device_id",
        ]
        members = materialize(
            old_members.select(
                *member_cols,
                (col("started_at") == col("session_start")).alias("is_stored"),
            )
            .union(batch_members.select(*member_cols, lit(False)))
            .groupBy(*_SESSION_KEY, "device_id")
            .agg(bool_or("is_stored").alias("is_stored"))
        )
        new_members = members.filter(~col("is_stored"))
        self._members.append(
            new_members.withColumn("first_day", utc_epoch_day("started_at")), batch_id
        )
        return members.groupBy(*_SESSION_KEY).agg(count("*").alias("device_count"))
