"""Tests for capture position history and fix_id tracking."""

import pytest

from gridfence.jobs import history
from gridfence.jobs.enrich import enrich
from gridfence.jobs.ingest import apply_fixes, merge_uploads
from tests.tables import CAMDEN, CARDIFF, LEEDS, at, rows
from tests.work_done import work_done

# Capture 1 is fixed and then moved. Capture 2 is fixed, but a new capture makes its pair pending.
TABLES = {
    "captures": [(1, 7, *CAMDEN), (2, 7, *LEEDS), (3, 7, *CARDIFF)],
    "position_fixes": [
        (n, *pair, 1.0, 2.0, at(0)) for n, pair in enumerate([CAMDEN, LEEDS, CARDIFF])
    ],
    "capture_uploads": [(n, n, 8, *LEEDS, at(0), at(1)) for n in (1, 2, 4)],
}


def test_fix_id_is_cleared_when_position_changes(warehouse_with):
    warehouse, fix_ids = warehouse_with(**TABLES), []
    for job in (apply_fixes, merge_uploads, enrich):
        job(warehouse)
        fix_ids.append(
            [fix for _, fix in rows(warehouse.read("captures"), "capture_id", "fix_id")]
        )
    assert fix_ids == [[0, 1, 2], [None, 1, 2, None], [None, None, 2, None]]


def test_changes_are_recorded_once_across_interruptions_and_reruns(
    warehouse_with, monkeypatch
):
    warehouse = warehouse_with(**TABLES)
    history.start_history(warehouse)
    with monkeypatch.context() as crash_after_write:
        crash_after_write.setattr(history, "_catch_up", lambda warehouse: None)
        apply_fixes(warehouse)
    for job in (apply_fixes, merge_uploads, merge_uploads, enrich, enrich):
        job(warehouse)
    versions = history.capture_versions(warehouse)
    assert rows(
        versions, "capture_id", "version_no", "source", "fix_id", "upload_id"
    ) == [
        (1, 1, "stored", None, None),
        (1, 2, "fix", 0, None),
        (1, 3, "upload", None, 1),
        (1, 4, "converter", None, None),
        (2, 1, "stored", None, None),
        (2, 2, "fix", 1, None),
        (2, 3, "converter", None, None),
        (3, 1, "stored", None, None),
        (3, 2, "fix", 2, None),
        (4, 1, "upload", None, 4),
        (4, 2, "converter", None, None),
    ]
    assert rows(history.lost_fixes(warehouse)) == [
        (1, 0, "upload"),
        (2, 1, "converter"),
    ]


def test_history_records_out_of_band_writes(warehouse_with):
    warehouse = warehouse_with(**TABLES)
    history.start_history(warehouse)
    other = warehouse_with(
        captures=[(1, 7, *CAMDEN, None, None), (9, 7, 5, 5, 3.0, 4.0)]
    )
    warehouse.table("captures").replace(other.read("captures").coalesce(1))
    apply_fixes(warehouse)
    current = history.capture_versions(warehouse).filter(
        "is_current AND capture_id IN (1, 9)"
    )
    assert rows(current, "capture_id", "version_no", "latitude") == [
        (1, 2, 1.0),
        (9, 1, 3.0),
    ]


def test_recording_merge_does_not_scan_history_or_uploads(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with(
        captures=[(n, 7, *CAMDEN) for n in range(1000)],
        capture_uploads=[(n, n, 7, *LEEDS, at(0), at(1)) for n in range(500, 1500)],
    )
    history.start_history(warehouse)
    with monkeypatch.context() as crash_after_write:
        crash_after_write.setattr(history, "_catch_up", lambda warehouse: None)
        merge_uploads(warehouse)
    with work_done(spark) as metrics:
        history.start_history(warehouse)
    assert metrics.read <= 1500
    merged = history.capture_versions(warehouse).filter("source = 'upload'")
    assert rows(merged, "capture_id", "upload_id") == [(n, n) for n in range(500, 1500)]


@pytest.mark.parametrize("large", [False, True])
def test_merge_history_handles_null_ids_duplicate_ids_and_null_pairs(
    request, warehouse_with, large
):
    if large:
        request.getfixturevalue("as_if_large")
    stored = [
        (1, 5, 5),
        (1, 6, 6),
        (2, 5, 5),
        (2, 6, 6),
        (3, None, 5),
        (4, None, 5),
        (None, 5, 5),
    ]
    uploaded = [
        (1, 6, 6),
        (2, 5, 5),
        (3, None, 5),
        (4, 5, 5),
        (5, None, None),
        (None, 7, 7),
    ]
    warehouse = warehouse_with(
        captures=[(capture_id, 7, *pair) for capture_id, *pair in stored],
        capture_uploads=[
            (upload_id, capture_id, 8, *pair, at(0), at(1))
            for upload_id, (capture_id, *pair) in enumerate(uploaded)
        ],
    )
    history.start_history(warehouse)
    merge_uploads(warehouse)
    merged = history.capture_versions(warehouse).filter("source = 'upload'")
    assert rows(merged, "capture_id", "easting", "upload_id") == [
        (None, 7, None),
        (2, 5, 1),
        (2, 5, 1),
        (4, 5, 3),
        (5, None, 4),
    ]
