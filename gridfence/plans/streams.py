"""The final result of each streaming job after replaying the entire stored feed."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.converters.recorded import RecordedService
from gridfence.plans.shared_sql import (
    HAS_PAIR,
    IN_FENCE,
    IN_LONDON,
    CLASSIFIED_REPLIES_CTE,
    LATEST_UPLOADS_CTE,
    ON_GRID,
    VALID_FENCES_CTE,
    london_report_cte,
    owned,
    projected,
)
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.crossings import BoxCrossings
from gridfence.streaming.lookups import BackloggedLookups, NewPairs
from gridfence.streaming.monitors import FenceActivity, ServiceHealth, UploadQuality
from gridfence.streaming.positions import EnrichedUploads, LatestPositions
from gridfence.streaming.replay import replay
from gridfence.streaming.report import LiveReport
from gridfence.streaming.sessions import GroupSessions

_LOCATED_UPLOADS_CTE = f"""{projected("capture_uploads")}, located AS (
    SELECT DISTINCT * FROM capture_uploads JOIN projected USING (easting, northing)
    WHERE captured_at IS NOT NULL
)"""

_LATEST_ENRICHED_CTE = f"""{LATEST_UPLOADS_CTE}, {projected("newest_uploads")}, newest_enriched AS (
    SELECT capture_id, upload_id, device_id, easting, northing, latitude, longitude
    FROM newest_uploads LEFT JOIN projected USING (easting, northing)
)"""


def stream_enrich_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each uploaded capture, enriched with its position."""
    return replay(EnrichedUploads(Warehouse.in_scratch(spark, data_dir)))


STREAM_ENRICH_UPLOADS_SQL = f"WITH {_LATEST_ENRICHED_CTE} FROM newest_enriched"


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last known position and whether it is in London."""
    positions = replay(LatestPositions(Warehouse.in_scratch(spark, data_dir)))
    return positions.withColumnRenamed("inside", "in_london")


STREAM_LATEST_POSITION_SQL = f"""
WITH {_LOCATED_UPLOADS_CTE}
SELECT device_id, upload_id, captured_at, latitude, longitude, {IN_LONDON} AS in_london
FROM located WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY captured_at DESC, upload_id DESC) = 1
"""


def stream_new_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work queue of uploaded pairs that have no stored position."""
    return replay(NewPairs(Warehouse.in_scratch(spark, data_dir)))


def stream_lookup_with_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded pair's result after draining the backlog against recorded responses."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    job = BackloggedLookups(
        warehouse, RecordedService(warehouse.read("lookup_replies"))
    )
    replay(job)
    job.drain()
    return job.result().drop("outcome", "requests_made", "exhausted")


STREAM_LOOKUP_WITH_BACKLOG_SQL = f"""
WITH {CLASSIFIED_REPLIES_CTE}
SELECT easting, northing, reply_id IS NOT NULL AS resolved, reply_id, latitude, longitude
FROM (SELECT DISTINCT easting, northing FROM capture_uploads WHERE {HAS_PAIR})
LEFT JOIN first_ok USING (easting, northing)
"""


def stream_london_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the London report over the stored captures with all uploaded corrections upserted."""
    return replay(LiveReport(Warehouse.in_scratch(spark, data_dir)))


STREAM_LONDON_REPORT_SQL = f"""
WITH {_LATEST_ENRICHED_CTE}, corrected AS (
    FROM captures ANTI JOIN newest_uploads USING (capture_id)
    UNION ALL BY NAME FROM newest_enriched
), {london_report_cte("corrected")}
FROM report
"""


def stream_london_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each time a device entered or left London."""
    return replay(BoxCrossings(Warehouse.in_scratch(spark, data_dir)))


STREAM_LONDON_CROSSINGS_SQL = f"""
WITH {_LOCATED_UPLOADS_CTE}
SELECT upload_id, device_id, captured_at, if({IN_LONDON}, 'enter', 'leave') AS direction
FROM located WHERE device_id IS NOT NULL
QUALIFY {IN_LONDON}
     <> lag({IN_LONDON}, 1, false) OVER (PARTITION BY device_id ORDER BY captured_at, upload_id)
"""


def stream_survey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each group's uploads into sessions separated by inactivity gaps."""
    return replay(GroupSessions(Warehouse.in_scratch(spark, data_dir)))


STREAM_SURVEY_SESSIONS_SQL = f"""
WITH uploads AS (SELECT DISTINCT * FROM capture_uploads WHERE captured_at IS NOT NULL), gaps AS (
    SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at))
              OVER (PARTITION BY group_id ORDER BY captured_at) AS silence
    FROM {owned("uploads")}
), numbered AS (
    SELECT *, count(*) FILTER (silence > 3600000000)
              OVER (PARTITION BY group_id ORDER BY captured_at) AS session_no
    FROM gaps
)
SELECT group_id, min(captured_at) AS started_at, max(captured_at) AS ended_at,
       count(*) AS upload_count, count(DISTINCT device_id) AS device_count
FROM numbered GROUP BY group_id, session_no
"""


def stream_geofence_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads and active devices per geofence and hour of capture."""
    return replay(FenceActivity(Warehouse.in_scratch(spark, data_dir)))


STREAM_GEOFENCE_HOURLY_SQL = f"""
WITH {_LOCATED_UPLOADS_CTE}, {VALID_FENCES_CTE}
SELECT fence_id, time_bucket(INTERVAL 1 HOUR, captured_at, 'UTC') AS hour_start,
       count(*) AS upload_count, count(DISTINCT device_id) AS device_count
FROM located JOIN valid_fences ON {IN_FENCE} GROUP BY ALL
"""


def stream_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for duplicate, late and invalid uploads per hour of receipt."""
    return replay(UploadQuality(Warehouse.in_scratch(spark, data_dir)))


STREAM_UPLOAD_QUALITY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, received_at, 'UTC') AS hour_start, count(*) AS deliveries,
       count(DISTINCT upload_id) AS upload_count,
       count(DISTINCT upload_id) FILTER (received_at > captured_at + INTERVAL 1 HOUR)
           AS late_uploads,
       count(DISTINCT upload_id) FILTER (captured_at IS NULL OR captured_at > received_at)
           AS bad_clocks,
       count(DISTINCT upload_id) FILTER (NOT {ON_GRID}) AS unconvertible,
       count(DISTINCT upload_id) FILTER (d.device_id IS NULL) AS unknown_devices
FROM capture_uploads u LEFT JOIN devices d ON u.device_id = d.device_id GROUP BY ALL
"""


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service failure metrics over sliding windows, to help decide when to rerun."""
    return replay(ServiceHealth(Warehouse.in_scratch(spark, data_dir)))


STREAM_SERVICE_HEALTH_SQL = f"""
WITH {CLASSIFIED_REPLIES_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at, 'UTC') - to_minutes(back) AS window_start,
       count(*) AS request_count, count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'no_reply') AS no_reply_count,
       count(*) FILTER (outcome = 'http_error') AS http_error_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count,
       count(*) FILTER (outcome = 'refused') AS refused_count,
       (request_count - ok_count) / request_count AS failure_rate,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM judged) GROUP BY window_start
"""
