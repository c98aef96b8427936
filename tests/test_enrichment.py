"""Tests for the enrichment job's conversion, checkpointing, run summaries and failure recovery."""

import math
import uuid

import pytest

from gridfence.converters.base import local_converter
from gridfence.converters.function import function_converter
from gridfence.jobs.enrich import (
    EnrichmentJob,
    RunSummary,
    coordinate_cache,
    enrich,
    failed_pairs,
    run_log,
)
from gridfence.jobs.ingest import append_new_captures, apply_fixes, merge_uploads
from gridfence.jobs.migrate import migrate, migrate_catalog_table
from gridfence.operators.pending import missing_captures, size_next_run
from gridfence.operators.updates import PositionUpdates
from gridfence.plans.enrichment import enrich_resume_after_stop
from gridfence.plans.shared_sql import PENDING_PAIRS_CTE, projected
from tests.comparison import assert_matches_sql
from tests.tables import CAMDEN, CARDIFF, FLEET_TABLES, GREENWICH, LEEDS, at, rows

PAIRS = sorted([CAMDEN, GREENWICH, LEEDS, CARDIFF])


class RecordingConverter:
    """Fake converter that divides by 1000 and writes a marker file per call on any executor."""

    def __init__(self, folder, broken=()):
        self._folder = folder

        def convert(easting, northing):
            (folder / f"{easting}_{northing}_{uuid.uuid4().hex}.call").touch()
            if (easting, northing) in broken:
                raise LookupError("no answer")
            return easting / 1000, northing / 1000

        self.converter = function_converter(convert)

    def calls(self):
        name_parts = (file.name.split("_") for file in self._folder.glob("*.call"))
        return sorted(
            (int(easting), int(northing)) for easting, northing, _ in name_parts
        )


def test_converts_each_pair_once_across_runs(warehouse_with, tmp_path):
    warehouse = warehouse_with(**FLEET_TABLES)
    recorder = RecordingConverter(tmp_path)
    first_run = enrich(warehouse, recorder.converter)
    assert first_run == RunSummary(run_no=1, coords_processed=4, captures_updated=8)
    assert missing_captures(warehouse.read("captures")).isEmpty()
    assert enrich(warehouse, recorder.converter) == RunSummary(run_no=2)
    assert recorder.calls() == PAIRS
    assert warehouse.table("captures").version == 1
    assert rows(run_log(warehouse).read(), "run_no", "exit_status") == [(1, 0), (2, 0)]


def test_overwrites_existing_positions_only_for_pending_pairs(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        captures=[
            (1, 1, 1000, 2000, 9.0, None),
            (2, 1, 1000, 2000, 9.0, 9.0),
            (3, 1, 3000, 4000, 9.0, 9.0),
            (4, 1, 5000, 6000, math.inf, 9.0),
        ]
    )
    forecast = size_next_run(warehouse.read("captures")).first()
    summary = enrich(warehouse, RecordingConverter(tmp_path).converter)
    assert (summary.coords_processed, summary.captures_updated) == (1, 2)
    assert (forecast.convertible_pairs, forecast.captures_to_update) == (1, 2)
    assert rows(warehouse.read("captures"), "capture_id", "latitude", "longitude") == [
        (1, 1.0, 2.0),
        (2, 1.0, 2.0),
        (3, 9.0, 9.0),
        (4, math.inf, 9.0),
    ]


def test_populated_capture_is_altered_only_when_position_differs(
    warehouse_with, tmp_path, as_if_large
):
    positions_by_easting = {
        1000: [],
        2000: [(2.0, 0.0), (2.0, 0.0)],
        3000: [(3.0, 0.0), (3.0, 0.5)],
        4000: [(4.0, 0.0), (math.nan, 0.0)],
        5000: [(9.0, 9.0)],
    }
    records = [
        (easting, 0, *position)
        for easting, existing_positions in positions_by_easting.items()
        for position in [(7.0, None), *existing_positions]
    ]
    warehouse = warehouse_with(
        captures=[(capture_id, 1, *row) for capture_id, row in enumerate(records)]
    )
    populated_df = warehouse.read("captures").filter("longitude IS NOT NULL")
    enrich(warehouse, RecordingConverter(tmp_path).converter)
    positions_df = warehouse.read("captures").drop("capture_id", "device_id").distinct()
    assert rows(PositionUpdates(positions_df).altered(populated_df), "easting") == [
        (3000,),
        (4000,),
        (5000,),
    ]
    enriched_rows = rows(warehouse.read("captures"), "easting", "latitude", "longitude")
    assert enriched_rows == [(easting, easting / 1000, 0.0) for easting, *_ in records]


def test_failed_pair_is_recorded_and_retried(warehouse_with, tmp_path):
    warehouse = warehouse_with(**FLEET_TABLES)
    first_run = enrich(
        warehouse, RecordingConverter(tmp_path, broken=[LEEDS]).converter
    )
    assert first_run == RunSummary(1, 3, 5, coords_failed=1, missing_after=3)
    assert first_run.exit_status == 1
    failures = rows(failed_pairs(warehouse).read())
    assert failures == [(1, *LEEDS, 3, "LookupError: no answer", None, None)]
    recorder = RecordingConverter(tmp_path)
    assert enrich(warehouse, recorder.converter) == RunSummary(2, 1, 3)
    assert recorder.calls() == sorted([*PAIRS, LEEDS])
    assert failed_pairs(warehouse).read().isEmpty()


def test_invalid_results_and_null_coordinates_fail_only_their_pair(warehouse_with):
    results = [None, (None, 1), (math.nan, 1), (1, math.inf), (1,), ("51.5", 0)]
    captures = [(index, 1, index, 0, 7.0, None) for index in range(len(results))]
    warehouse = warehouse_with(captures=[*captures, (9, 1, None, 0, None, None)])
    enrich(warehouse, function_converter(lambda easting, northing: results[easting]))
    failures = rows(failed_pairs(warehouse).read(), "easting", "error")
    errors = [error.split(":")[0] for _, error in failures]
    assert errors == ["null_coordinate", *["not_finite"] * 4, "ValueError"]
    latitudes = rows(warehouse.read("captures"), "latitude")
    assert latitudes == [(None,), *[(7.0,)] * 5, (51.5,)]


@pytest.mark.parametrize("save_every", [8, 2], ids=["few batches", "many batches"])
def test_resumes_after_crash_without_reconverting_checkpointed_pairs(
    warehouse_with, tmp_path, save_every
):
    captures = [
        (capture_id, 1, capture_id % 30, 0, None, None) for capture_id in range(90)
    ]
    warehouse = warehouse_with(captures=captures)
    recorder = RecordingConverter(tmp_path)
    batches = []

    def fail_on_third_batch(pairs):
        batches.append(pairs)
        if len(batches) == 3:
            raise ConnectionError
        return recorder.converter(pairs)

    with pytest.raises(ConnectionError):
        enrich(warehouse, fail_on_third_batch, save_every)
    saved_count = len(recorder.calls())
    assert 0 < saved_count < 30
    assert rows(warehouse.read("captures")) == captures
    resumed_run = enrich(warehouse, recorder.converter, save_every=11)
    assert resumed_run == RunSummary(2, 30 - saved_count, 3 * (30 - saved_count))
    assert recorder.calls() == [(easting, 0) for easting in range(30)]
    assert rows(warehouse.read("captures")) == [
        (*row[:4], row[2] / 1000, 0) for row in captures
    ]


def test_completes_run_interrupted_before_table_write(warehouse_with):
    warehouse = warehouse_with(**FLEET_TABLES)
    EnrichmentJob(warehouse).run(local_converter)
    assert enrich(warehouse).coords_processed == 0
    assert missing_captures(warehouse.read("captures")).isEmpty()
    columns = ["run_no", "coords_processed", "captures_updated", "exit_status"]
    assert rows(run_log(warehouse).read(), *columns) == [(1, 4, 8, 1), (2, 0, 0, 0)]


def test_checkpoint_survives_other_jobs_without_overwriting_fixes(
    warehouse_with, tmp_path
):
    warehouse = warehouse_with(
        **FLEET_TABLES,
        capture_uploads=[(1, 99, 10, *CAMDEN, at(0), at(1))],
        position_fixes=[(1, *LEEDS, 5.0, 5.0, at(0))],
    )
    recorder = RecordingConverter(tmp_path)
    EnrichmentJob(warehouse).run(recorder.converter)
    merge_uploads(warehouse)
    apply_fixes(warehouse)
    enrich(warehouse, recorder.converter)
    assert recorder.calls() == PAIRS
    latitudes = warehouse.read("captures").select("easting", "latitude").distinct()
    assert rows(latitudes) == [
        (easting, 5 if easting == LEEDS[0] else easting / 1000) for easting, _ in PAIRS
    ]


def test_resumed_run_matches_uninterrupted_run(spark, small_dir):
    result = enrich_resume_after_stop(spark, small_dir)
    expected_sql = f"""
        WITH {PENDING_PAIRS_CTE}, {projected("pending")}
        SELECT projected.*, capture_count AS captures_updated FROM projected NATURAL JOIN pending
    """
    assert_matches_sql(result.drop("saved_in_run"), expected_sql, small_dir)
    assert rows(result.select("saved_in_run").distinct()) == [(1,), (2,)]


def test_rejects_zero_batch_size(warehouse_with):
    with pytest.raises(ValueError, match="at least one pair"):
        enrich(warehouse_with(**FLEET_TABLES), save_every=0)


@pytest.mark.parametrize("use_cache", [False, True])
def test_new_capture_at_known_pair_is_reconverted_unless_cached(
    warehouse_with, tmp_path, use_cache
):
    upload = (1, 99, 10, *CAMDEN, at(0), at(1))
    warehouse = warehouse_with(**FLEET_TABLES, capture_uploads=[upload])
    recorder = RecordingConverter(tmp_path)
    enrich(warehouse, recorder.converter, use_cache=use_cache)
    append_new_captures(warehouse)
    second_run = enrich(warehouse, recorder.converter, use_cache=use_cache)
    assert second_run == RunSummary(2, 1, 4, cache_hits=int(use_cache))
    assert recorder.calls().count(CAMDEN) == (1 if use_cache else 2)
    cached_pairs = rows(coordinate_cache(warehouse).read(), "easting", "northing")
    assert cached_pairs == (PAIRS if use_cache else [])


def test_first_run_migrates_schema_even_if_all_conversions_fail(warehouse_with):
    warehouse = warehouse_with(captures=[(1, 1, -5, -5)])
    assert enrich(warehouse).coords_failed == 1
    assert rows(warehouse.read("captures")) == [(1, 1, -5, -5, None, None)]
    assert rows(failed_pairs(warehouse).read(), "error") == [("off_grid",)]


@pytest.mark.parametrize("position", [(), (51.0,), (51.0, 0.5)])
def test_migration_adds_only_missing_columns(warehouse_with, position):
    warehouse = warehouse_with(captures=[(1, 2, 3, 4, *position)])
    assert [migrate(warehouse), migrate(warehouse)] == [len(position) < 2, False]
    migrated_df = warehouse.read("captures")
    assert migrated_df.dtypes[-2:] == [("latitude", "double"), ("longitude", "double")]
    assert rows(migrated_df) == [(1, 2, 3, 4, *position, None, None)[:6]]


def test_migration_does_not_rewrite_rows(warehouse_with):
    warehouse = warehouse_with(captures=[(1, 2, 3, 4)])
    table = warehouse.table("captures")
    old_files = table.replace(warehouse.read("captures")).inputFiles()
    assert migrate(warehouse)
    assert table.last_appended().isEmpty()
    assert set(old_files) < set(table.read().inputFiles())
    assert rows(table.read()) == [(1, 2, 3, 4, None, None)]


def test_migrates_catalog_table_in_place(spark):
    spark.range(1).toDF("capture_id").write.saveAsTable("early_captures")
    assert [migrate_catalog_table(spark, "early_captures") for _ in range(2)] == [
        True,
        False,
    ]
    assert rows(spark.table("early_captures")) == [(0, None, None)]
