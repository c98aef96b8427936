"""Row count and idempotency tests for loading text, merging uploads and applying fixes."""

import math

import pytest

from gridfence.jobs import ingest
from gridfence.operators.lines import HEADER
from gridfence.sources.tables import Table
from tests.tables import at, rows

# Synthetic export with a deliberately malformed line.
LINES = [
    (line_no, "a.csv", line)
    for line_no, line in enumerate(
        [HEADER, "1,7,10.9,-0.9", "1,8,1,1", "2,7,far,1", "3,,,"]
    )
]
EXPECTED_LOADED = [(1, 1, 7, 10, 0), (4, 3, None, None, None)]
EXPECTED_QUARANTINED = [
    ("a.csv", "1,8,1,1", "repeated_id"),
    ("a.csv", "2,7,far,1", "bad_number"),
]


def read_quarantined_rows(warehouse):
    return rows(
        ingest.quarantined_lines(warehouse).read(), "file_name", "line", "outcome"
    )


def test_reload_appends_only_new_lines(spark, warehouse_with):
    warehouse = warehouse_with(capture_lines=LINES)
    assert ingest.load_capture_lines(warehouse) == {
        "loaded": 2,
        "repeated_id": 1,
        "bad_number": 1,
    }
    assert ingest.load_capture_lines(warehouse) == {}
    assert rows(ingest.loaded_captures(warehouse).read()) == EXPECTED_LOADED
    assert read_quarantined_rows(warehouse) == EXPECTED_QUARANTINED
    lines = warehouse.read("capture_lines")
    new_lines = spark.createDataFrame(
        [(-1, "b.csv", "3,1,1,1"), (9, "b.csv", "2,1,1,1")], lines.schema
    )
    warehouse.table("capture_lines").replace(lines.union(new_lines))
    assert ingest.load_capture_lines(warehouse) == {"loaded": 1, "repeated_id": 1}


def test_load_recovers_from_failure_between_writes(warehouse_with, monkeypatch):
    warehouse = warehouse_with(capture_lines=LINES)
    original_append = Table.append

    def append_then_fail(table, new_rows):
        original_append(table, new_rows)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_then_fail)
        ingest.load_capture_lines(warehouse)
    ingest.load_capture_lines(warehouse)
    assert rows(ingest.loaded_captures(warehouse).read()) == EXPECTED_LOADED
    assert read_quarantined_rows(warehouse) == EXPECTED_QUARANTINED


def test_merge_clears_position_only_for_moved_captures(warehouse_with):
    uploads = [(1, 7, 5, 5), (2, 8, 5, 5), (3, 7, 5, 6), (4, 7, None, 5)]
    uploads += [(9, 1, 1, 1), (9, None, 2, 2)]
    warehouse = warehouse_with(
        captures=[(n, 7, None if n == 4 else 5, 5, 1.0, 2.0) for n in range(1, 6)],
        capture_uploads=[(n, *row, None, at(-n)) for n, row in enumerate(uploads)],
    )
    assert ingest.merge_uploads(warehouse) == {
        "inserted": 1,
        "changed": 2,
        "unchanged": 2,
    }
    assert ingest.merge_uploads(warehouse) == {
        "inserted": 0,
        "changed": 0,
        "unchanged": 5,
    }
    assert rows(warehouse.read("captures")) == [
        (1, 7, 5, 5, 1.0, 2.0),
        (2, 8, 5, 5, 1.0, 2.0),
        (3, 7, 5, 6, None, None),
        (4, 7, None, 5, 1.0, 2.0),
        (5, 7, 5, 5, 1.0, 2.0),
        (9, None, 2, 2, None, None),
    ]


def test_applies_latest_valid_fix_and_quarantines_invalid_fixes(warehouse_with):
    warehouse = warehouse_with(
        captures=[
            (1, 7, 5, 5, None, None),
            (2, 7, 5, 5, 9.0, 9.0),
            (3, 7, 6, 6, 9.0, 9.0),
        ],
        position_fixes=[
            (1, 5, 5, 1.0, 1.0, at(60)),
            (2, 5, 5, 2.0, 2.0, at(60)),
            (3, 5, 5, 3.0, 3.0, None),
            (4, 5, 5, math.nan, 4.0, at(120)),
            (5, None, 5, 5.0, 5.0, at(120)),
        ],
    )
    assert [ingest.apply_fixes(warehouse), ingest.apply_fixes(warehouse)] == [2, 2]
    fixed = rows(warehouse.read("captures"), "capture_id", "latitude", "fix_id")
    assert fixed == [(1, 2.0, 2), (2, 2.0, 2), (3, 9.0, None)]
    unusable = rows(warehouse.table("unusable_fixes").read(), "fix_id", "problem")
    assert unusable == [(4, "not_finite"), (5, "null_coordinate")]
