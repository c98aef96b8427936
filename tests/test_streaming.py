"""Tests for streaming jobs with crashes, batch replays, duplicates and late-arriving data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridfence.converters.recorded import RecordedService
from gridfence.functions.boxes import BoundingBox
from gridfence.plans import streams
from gridfence.plans.shared_sql import HAS_PAIR, MISSING_POSITION
from gridfence.sources.versions import COMMIT_MARKER
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.crossings import BoxCrossings
from gridfence.streaming.lookups import BackloggedLookups, NewPairs
from gridfence.streaming.monitors import FenceActivity, ServiceHealth, UploadQuality
from gridfence.streaming.positions import EnrichedUploads, LatestPositions
from gridfence.streaming.report import LiveReport
from gridfence.streaming.sessions import GroupSessions
from tests.comparison import assert_matches_sql
from tests.tables import CAMDEN, FLEET_TABLES, LEEDS, make_arrow_table, at, rows

NEW_PAIRS_SQL = f"""
SELECT easting, northing FROM capture_uploads WHERE {HAS_PAIR}
EXCEPT SELECT easting, northing FROM captures WHERE NOT {MISSING_POSITION}
"""

EXPECTED_SQL = {
    EnrichedUploads: streams.STREAM_ENRICH_UPLOADS_SQL,
    LatestPositions: streams.STREAM_LATEST_POSITION_SQL.replace("in_london", "inside"),
    NewPairs: NEW_PAIRS_SQL,
    LiveReport: streams.STREAM_LONDON_REPORT_SQL,
    BoxCrossings: streams.STREAM_LONDON_CROSSINGS_SQL,
    GroupSessions: streams.STREAM_SURVEY_SESSIONS_SQL,
    FenceActivity: streams.STREAM_GEOFENCE_HOURLY_SQL,
    UploadQuality: streams.STREAM_UPLOAD_QUALITY_SQL,
    ServiceHealth: streams.STREAM_SERVICE_HEALTH_SQL,
}


def run_with_a_crash(job_type, warehouse, feed, inbox):
    """Run a job on three shuffled files, crash before its second batch's last commit, and restart."""

    class CrashingJob(job_type):
        def save_batch(self, batch_df, batch_id):
            super().save_batch(batch_df, batch_id)
            if batch_id == 1:
                markers = list(
                    Path(self.home.path).glob(f"*/*-batch-1/{COMMIT_MARKER}")
                )
                if len(markers) > 1:
                    max(markers, key=lambda marker: marker.stat().st_mtime_ns).unlink()
                raise ConnectionError("the application was lost")

    chunk_size = len(feed) // 3 + 1
    for index in range(3):
        pq.write_table(
            feed.slice(index * chunk_size, chunk_size), inbox / f"{index}.parquet"
        )
    with pytest.raises(StreamingQueryException, match="application was lost"):
        CrashingJob(warehouse).catch_up(str(inbox), files_per_batch=1)
    restarted_job = job_type(warehouse)
    restarted_job.catch_up(str(inbox), files_per_batch=1)
    return restarted_job.result()


@pytest.fixture(scope="module")
def after_crash(spark, odd_dir, tmp_path_factory):
    """Run the jobs concurrently and yield futures for their results after crash recovery."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            job_type: pool.submit(
                run_with_a_crash,
                job_type,
                Warehouse.in_scratch(spark.newSession(), odd_dir),
                pq.read_table(f"{odd_dir}/{job_type.feed}.parquet"),
                tmp_path_factory.mktemp("inbox"),
            )
            for job_type in EXPECTED_SQL
        }


@pytest.fixture
def deliver(tmp_path):
    """Return a function that runs a job on one micro-batch of uploads.

    Each upload is an (upload_id, capture_id, device_id, pair, minute) tuple.
    """

    def run_batch(job, *uploads):
        records = [
            (*ids, *pair, at(minute), at(5000)) for *ids, pair, minute in uploads
        ]
        filename = f"{len(list(tmp_path.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("capture_uploads", records), tmp_path / filename
        )
        job.catch_up(str(tmp_path))
        return job.result()

    return run_batch


@pytest.mark.parametrize("job_type", EXPECTED_SQL)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    after_crash, odd_dir, job_type
):
    result_df = after_crash[job_type].result()
    # The upload_id queued for a pair depends on arrival order.
    result_df = result_df.drop("upload_id") if job_type is NewPairs else result_df
    assert_matches_sql(result_df, EXPECTED_SQL[job_type], odd_dir)


def test_queue_references_an_upload_for_each_new_pair(spark, small_dir):
    queue_df = streams.stream_new_coordinates(spark, small_dir)
    assert_matches_sql(queue_df.drop("upload_id"), NEW_PAIRS_SQL, small_dir)
    uploads_df = Warehouse.in_scratch(spark, small_dir).read("capture_uploads")
    assert queue_df.join(uploads_df, queue_df.columns, "left_anti").isEmpty()


def test_stale_version_does_not_overwrite_newer_version(warehouse_with, deliver):
    job = EnrichedUploads(warehouse_with())
    deliver(job, (2, 1, 10, (-5, 0), 0))
    assert rows(deliver(job, (1, 1, 11, CAMDEN, 0))) == [(1, 2, 10, -5, 0, None, None)]
    assert rows(job.failed_pairs.read()) == [(-5, 0, "off_grid")]


def test_long_running_job_can_resume_as_scheduled_job(
    warehouse_with, deliver, tmp_path
):
    job = UploadQuality(warehouse_with(**FLEET_TABLES))
    upload = (1, 1, 10, CAMDEN, 0)
    first_batch = make_arrow_table(
        "capture_uploads", [(1, 1, 10, *CAMDEN, at(0), at(5000))]
    )
    pq.write_table(first_batch, tmp_path / "first.parquet")
    query = job.start(str(tmp_path), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert rows(deliver(job, upload), "deliveries", "upload_count") == [(2, 1)]


def test_correction_removes_group_from_live_report(warehouse_with, deliver):
    job = LiveReport(warehouse_with(**FLEET_TABLES))
    assert rows(deliver(job, (1, 4, 20, CAMDEN, 0))) == [(2, "Northern", 1, 2)]
    assert rows(deliver(job, (2, 4, 30, CAMDEN, 0))) == [(3, "Roaming", 2, 4)]


def test_each_bounding_box_has_its_own_live_report(warehouse_with, deliver):
    warehouse = warehouse_with(**FLEET_TABLES)
    london_job = LiveReport(warehouse)
    north_job = LiveReport(warehouse, BoundingBox(54, 53, -2, -1))
    assert rows(
        deliver(london_job, (1, 1, 10, CAMDEN, 0), (2, 4, 20, LEEDS, 0)), "group_id"
    ) == [(1,)]
    assert rows(deliver(north_job), "group_id") == [(2,)]


def test_late_rows_retract_and_restore_crossings(warehouse_with, deliver):
    job = BoxCrossings(warehouse_with())

    def process_upload(upload):
        return rows(deliver(job, upload), "upload_id", "direction")

    assert process_upload((1, 1, 10, CAMDEN, 3000)) == [(1, "enter")]
    assert process_upload((2, 2, 10, CAMDEN, 100)) == [(2, "enter")]
    assert process_upload((3, 3, 10, LEEDS, 110)) == [
        (1, "enter"),
        (2, "enter"),
        (3, "leave"),
    ]


def test_late_upload_merges_two_sessions(warehouse_with, deliver):
    job = GroupSessions(warehouse_with(**FLEET_TABLES))
    separate_df = deliver(job, (1, 1, 10, CAMDEN, 1380), (2, 2, 11, CAMDEN, 1500))
    assert rows(separate_df) == [
        (1, at(1380), at(1380), 1, 1),
        (1, at(1500), at(1500), 1, 1),
    ]
    merged_df = deliver(job, (3, 3, 10, CAMDEN, 1440), (1, 1, 10, CAMDEN, 1380))
    assert rows(merged_df) == [(1, at(1380), at(1500), 3, 2)]


def test_backlog_is_retried_by_later_batches(warehouse_with, deliver):
    # Synthetic replies: Camden fails four times, and a repeat Leeds request would get a new reply.
    body = '{"status": "ok", "latitude": 1, "longitude": 2}'
    statuses = [(CAMDEN, 503)] * 4 + [(CAMDEN, 200), (LEEDS, 200), (LEEDS, 200)]
    replies = [
        (n, *pair, at(0), status, 1, body) for n, (pair, status) in enumerate(statuses)
    ]
    warehouse = warehouse_with(lookup_replies=replies)
    job = BackloggedLookups(
        warehouse, RecordedService(warehouse.read("lookup_replies"))
    )
    deliver(job, (1, 1, 10, CAMDEN, 0), (2, 2, 10, LEEDS, 0))
    assert rows(job.backlog()) == [(*CAMDEN, 3)]
    result_df = deliver(job, (3, 3, 10, LEEDS, 0))
    expected = [(LEEDS[0], 5, 1), (CAMDEN[0], 4, 5)]
    assert rows(result_df, "easting", "reply_id", "requests_made") == expected
    job.save_batch(
        result_df.select("northing", "easting").toDF("easting", "northing"), batch_id=1
    )
    assert rows(job.result(), "easting", "reply_id", "requests_made") == expected
