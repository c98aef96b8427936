"""Tests that scheduled runs and streaming batches scale with new data, not total table size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridfence.jobs.enrich import RunSummary, enrich
from gridfence.jobs.history import capture_versions, start_history
from gridfence.jobs.ingest import apply_fixes, merge_uploads
from gridfence.operators.pruning import compute_covering_ranges, overlaps_ranges
from gridfence.session import BROADCAST_BYTES, overridden
from gridfence.sources.versions import find_superseded_paths
from gridfence.sources.warehouse import Warehouse
from gridfence.streaming.crossings import BoxCrossings
from gridfence.streaming.lookups import NewPairs
from gridfence.streaming.report import LiveReport
from gridfence.streaming.sessions import GroupSessions
from tests.tables import CAMDEN, LEEDS, make_arrow_table, at, rows
from tests.work_done import work_done


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a Parquet file to an input table's directory."""

    def write_file(table, file_name, records):
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, records), tmp_path / f"{table}.parquet" / file_name
        )

    return write_file


@pytest.fixture
def enriched(spark, tmp_path, land):
    """Return an enriched warehouse of 10,000 captures at distinct pairs, three of them off-grid."""
    for part in range(4):
        capture_ids = range(2500 * part, 2500 * (part + 1))
        land("captures", f"{part}.parquet", [(n, 1, n - 3, 7) for n in capture_ids])
    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path / "store"))
    enrich(warehouse)
    return warehouse


def get_capture_files(warehouse):
    return {Path(file).name for file in warehouse.read("captures").inputFiles()}


def test_rerun_shuffles_only_failed_pairs(spark, enriched):
    with work_done(spark) as metrics:
        assert enrich(enriched) == RunSummary(2, coords_failed=3, missing_after=3)
    assert metrics.shuffled < 20


def test_recording_fix_does_not_shuffle_captures_or_history(spark, warehouse_with):
    warehouse = warehouse_with(
        captures=[(n, 1, n, 7) for n in range(10_000)],
        position_fixes=[(1, 5, 7, 1.0, 2.0, at(0))],
    )
    start_history(warehouse)
    with work_done(spark) as metrics:
        apply_fixes(warehouse)
    assert metrics.shuffled < 100
    updates = capture_versions(warehouse).filter("version_no > 1")
    assert rows(updates, "capture_id", "version_no", "source", "is_current") == [
        (5, 2, "fix", True)
    ]


def test_large_update_with_few_overwrites_does_not_shuffle_enriched_captures(
    spark, tmp_path, land
):
    existing = [(n, 1, n % 100, 7, None, None) for n in range(20_000)]
    land("captures", "old.parquet", [*existing, (20_000, 1, 100, 7, 1.0, 2.0)])
    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path / "store"))
    enrich(warehouse)
    land("captures", "new.parquet", [(30_000 + n, 1, n, 7) for n in range(101)])
    low_broadcast_conf = {
        BROADCAST_BYTES.key: 2000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, low_broadcast_conf), work_done(spark) as metrics:
        assert enrich(warehouse).captures_updated == 20_102
    assert metrics.shuffled < 2000
    saved = warehouse.read("captures").filter("latitude > 49")
    assert saved.count() == 20_102
    assert saved.select("easting", "latitude", "longitude").distinct().count() == 101


def test_captures_at_new_pairs_are_appended_without_rewriting_files(enriched, land):
    files_before = get_capture_files(enriched)
    land("captures", "new.parquet", [(n, 1, n, 8) for n in range(9990, 10_100)])
    assert enrich(enriched).captures_updated == 100
    assert files_before < get_capture_files(enriched)
    assert enriched.table("captures").last_appended().count() == 100
    assert rows(enriched.read("captures"), "capture_id") == [
        (n,) for n in range(10_100)
    ]


@pytest.mark.parametrize("job", [apply_fixes, merge_uploads])
def test_single_row_update_rewrites_one_file_and_lists_it_as_superseded(
    enriched, land, job
):
    land("position_fixes", "1.parquet", [(1, 4997, 7, 1.0, 2.0, at(0))])
    land("capture_uploads", "1.parquet", [(1, 5000, 2, 4997, 7, at(0), at(1))])
    files_before = get_capture_files(enriched)
    job(enriched)
    (replaced,) = files_before - get_capture_files(enriched)
    changed = enriched.read("captures").filter("latitude = 1 OR device_id = 2")
    assert (
        rows(changed, "capture_id") == [(5000,)]
        and enriched.read("captures").count() == 10_000
    )
    paths = [
        entry.path.partition("/store/")[2]
        for entry in find_superseded_paths(enriched.store)
    ]
    assert paths == [
        f"captures/v000001-added/{replaced}",
        "captures_conversions/0/v000001-added",
    ]


def test_covering_ranges_are_capped_and_cover_all_values(spark):
    values = spark.range(-3000, 3000).selectExpr("id * id * id * 1000 AS id")
    ranges = compute_covering_ranges(values, "id")
    assert (
        len(ranges) <= 64
        and values.filter(overlaps_ranges(ranges, "id")).count() == 6000
    )
    assert compute_covering_ranges(
        spark.range(9).filter("id IN (1, 2, 3, 7)"), "id"
    ) == [(1, 3), (7, 7)]


@pytest.mark.parametrize(
    "job_type", [LiveReport, NewPairs, BoxCrossings, GroupSessions]
)
def test_rows_read_per_batch_do_not_scale_with_history_size(
    spark, warehouse_with, tmp_path_factory, job_type
):
    devices = [(n, n) for n in range(20)]

    def make_upload(n):
        easting, northing = (CAMDEN, LEEDS)[n // 20 % 2]
        return (
            n,
            n,
            n % 20,
            easting + n % 500,
            northing + n // 500,
            at(n * 6),
            at(n * 6),
        )

    def measure_rows_read(history_size):
        warehouse = warehouse_with(
            devices=devices, device_groups=[(n, "") for n in range(20)]
        )
        job = job_type(warehouse)
        input_dir = tmp_path_factory.mktemp("inbox")
        for upload_ids in (
            range(history_size),
            range(history_size, history_size + 100),
        ):
            uploads = make_arrow_table(
                "capture_uploads", list(map(make_upload, upload_ids))
            )
            pq.write_table(uploads, input_dir / f"{upload_ids.start}.parquet")
            with work_done(spark) as metrics:
                job.catch_up(str(input_dir))
        return metrics.read

    assert measure_rows_read(100_000) < 2 * measure_rows_read(10_000) + 5000
