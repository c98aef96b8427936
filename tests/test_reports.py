"""Tests for the report jobs, including byte-level checks of their CSV exports."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest

from gridfence.functions.boxes import BoundingBox
from gridfence.jobs.backfill import backfill_reports, daily_reports
from gridfence.jobs.enrich import enrich
from gridfence.jobs.report import (
    EXPORT_SCHEMA,
    ReportSummary,
    export_fence_reports,
    export_report,
)
from gridfence.session import overridden
from gridfence.sources.csv_export import CsvExport
from gridfence.sources.location import Location
from gridfence.sources.inputs import SchemaError
from tests.odd_tables import EDGE_CASE_NAMES
from tests.tables import CAMDEN, FLEET_TABLES, LEEDS, at, read_export_bytes, rows

HEADER = b"Group Name,Devices,Captures\r\n"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}
CSV_EDGE_CASE_NAMES = [
    *EDGE_CASE_NAMES,
    "\0",
    "a\0b",
    '"',
    '""',
    ",",
    "\r",
    "\n",
    ' "a',
    "﻿marked",
]


def make_london_group_tables(names):
    """Build tables with one group per name, each with one device and one capture in London."""
    ids = range(len(names))
    return {
        "device_groups": list(zip(ids, names)),
        "devices": list(zip(ids, ids)),
        "captures": [(row_id, row_id, 1, 1, 51.5, 0.0) for row_id in ids],
    }


def render_reference_csv(names):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows((name, 1, 1) for name in sorted(names, key=str.encode))
    return HEADER + buffer.getvalue().encode()


def test_bounding_box_selects_groups_without_filtering_their_totals(
    warehouse_with, folder
):
    warehouse = warehouse_with(**FLEET_TABLES)
    export = CsvExport(folder)
    enrich(warehouse)
    assert export_report(warehouse, export, strict=True) == ReportSummary(0, 2)
    assert (
        read_export_bytes(export.current()) == HEADER + b"Roaming,2,3\r\nThames,3,3\r\n"
    )
    export_report(warehouse, export, BoundingBox(north=54, south=53, west=-2, east=-1))
    assert (
        read_export_bytes(export.current())
        == HEADER + b"Northern,1,2\r\nRoaming,2,3\r\n"
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_SETTINGS], ids=["one part", "many parts"]
)
@pytest.mark.parametrize(
    "names", [CSV_EDGE_CASE_NAMES, ["﻿marked"] * 20], ids=["mixed", "marks"]
)
def test_export_preserves_names_byte_for_byte(
    spark, warehouse_with, folder, settings, names
):
    export = CsvExport(folder)
    with overridden(spark, settings):
        export_report(warehouse_with(**make_london_group_tables(names)), export)
    assert (len(export.current().names()) > 1) == bool(settings)
    assert read_export_bytes(export.current()) == render_reference_csv(names)
    numbered_names = enumerate(sorted(names, key=str.encode), start=1)
    assert rows(export.read(EXPORT_SCHEMA)) == [
        (number, name, 1, 1) for number, name in numbered_names
    ]


def test_missing_positions_warn_by_default_and_fail_strict_export(
    warehouse_with, folder, caplog
):
    warehouse = warehouse_with(**FLEET_TABLES)
    export = CsvExport(folder)
    assert export_report(warehouse, export) == ReportSummary(
        missing_captures=8, report_rows=0
    )
    previous_export = export.current()
    summary = export_report(warehouse, export, strict=True)
    assert (summary.missing_captures, summary.written, summary.exit_status) == (
        8,
        False,
        1,
    )
    assert export.current() == previous_export
    assert read_export_bytes(previous_export) == HEADER
    log_levels = [
        record.levelname for record in caplog.records if "8 captures" in record.message
    ]
    assert log_levels == ["WARNING", "ERROR"]


def test_report_requires_both_position_columns(warehouse_with, folder):
    with pytest.raises(SchemaError, match="longitude"):
        export_report(warehouse_with(captures=[(1, 1, 1, 1, 51.5)]), CsvExport(folder))
    assert not folder.exists()


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_SETTINGS], ids=["one part", "many parts"]
)
def test_writes_one_sorted_export_per_valid_geofence(
    spark, warehouse_with, folder, settings
):
    fences = [
        (-1, "Wide", 52.0, 51.0, -1.0, 1.0),
        (2, "Nobody", 10.0, 9.0, 0.0, 1.0),
        (3, "Inverted", 51.0, 52.0, -1.0, 1.0),
    ]
    warehouse = warehouse_with(
        **make_london_group_tables(EDGE_CASE_NAMES), geofences=fences
    )
    export = CsvExport(folder)
    with overridden(spark, settings):
        export_fence_reports(warehouse, export)
    contents = {
        name: read_export_bytes(export.current() / name)
        for name in export.current().names()
    }
    assert contents == {
        "fence_id=-1": render_reference_csv(EDGE_CASE_NAMES),
        "fence_id=2": HEADER,
    }
    rejected_df = warehouse.table("rejected_geofences").read()
    assert rows(rejected_df, "fence_id", "status") == [(3, "bad_latitudes")]
    export_fence_reports(warehouse_with(geofences=fences[1:]), export)
    contents = {name: read_export_bytes(folder / name) for name in folder.names()}
    assert contents == {"fence_id=-1": b"", "fence_id=2": HEADER}


def test_output_path_has_no_stale_rows_after_overwrite(spark, warehouse_with, folder):
    export = CsvExport(folder)
    with overridden(spark, NO_COALESCE_SETTINGS):
        export_report(
            warehouse_with(**make_london_group_tables(EDGE_CASE_NAMES)), export
        )
    (folder / "notes.txt").write_bytes(b"not ours")
    export_report(warehouse_with(**make_london_group_tables(["last"])), export)
    files = sorted(Path(folder.path).rglob("[!.]*"))
    assert b"".join(map(Path.read_bytes, files)) == b"not ours" + render_reference_csv(
        ["last"]
    )
    assert rows(export.read(EXPORT_SCHEMA)) == [(1, "last", 1, 1)]


def test_tasks_overwrite_part_files_in_all_partitions(spark, folder, monkeypatch):
    monkeypatch.delattr(Location, "copy_into")
    root = folder / "café 1"
    partitions_df = spark.range(2).toDF("side")
    for start_id in (100, 5000):
        df = spark.range(start_id, start_id + 40).selectExpr("id % 2 AS side", "id")
        with overridden(spark, NO_COALESCE_SETTINGS):
            CsvExport(root).replace_sections(df, {"id": "Id"}, ["id"], partitions_df)
    for side in (0, 1):
        assert len((root / f"side={side}").names()) > 1
        exported_df = CsvExport(root / f"side={side}").read("id bigint")
        assert rows(exported_df) == list(
            enumerate(range(5000 + side, 5040, 2), start=1)
        )


def test_overwrite_succeeds_when_tasks_cannot_access_storage(
    spark, folder, monkeypatch, caplog
):
    monkeypatch.setattr(Location, "stored_uri", lambda file: f"unknown://{file.path}")
    for row_id in (1, 22):
        CsvExport(folder).replace(spark.range(row_id, row_id + 1), {"id": "Id"}, ["id"])
    assert read_export_bytes(folder) == b"Id\r\n22\r\n"
    assert "no task could write" in caplog.text


def test_backfilling_one_date_replaces_only_that_date(warehouse_with):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    uploads = [
        (1, 1, 10, *CAMDEN, None, at(0)),
        (2, 2, 30, *CAMDEN, None, at(1440)),
        (3, 1, 30, *LEEDS, None, at(1440)),
    ]
    warehouse = warehouse_with(**FLEET_TABLES, capture_uploads=uploads)
    backfill_reports(warehouse)
    assert rows(daily_reports(warehouse).read()) == [
        (monday, 1, 3, 1),
        (tuesday, 3, 2, 2),
    ]
    warehouse.table("devices").replace(
        warehouse.read("devices").filter("device_id IN (10, 30)")
    )
    backfill_reports(warehouse, [tuesday])
    assert rows(daily_reports(warehouse).read()) == [
        (monday, 1, 3, 1),
        (tuesday, 3, 1, 2),
    ]
