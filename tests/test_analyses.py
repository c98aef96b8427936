"""Tests for running analyses by name and suggesting repairs for captures that fail enrichment."""

import inspect
import math

import pytest

from gridfence.jobs import analyse as analyse_job
from gridfence.jobs.analyse import ANALYSES, analyse
from tests.tables import CAMDEN, FLEET_TABLES, GREENWICH, LEEDS, at, rows


@pytest.mark.parametrize("name", ANALYSES)
def test_each_analysis_receives_required_arguments(
    spark, warehouse_with, monkeypatch, name
):
    signature = inspect.signature(ANALYSES[name])

    def stub_analysis(**kwargs):
        signature.bind(**kwargs)
        return spark.range(0)

    stub_analysis.__signature__ = signature
    monkeypatch.setattr(analyse_job, "ANALYSES", {name: stub_analysis})
    assert analyse(warehouse_with(), name).version == 1


def test_pair_repairs_are_inferred_from_neighbouring_captures(warehouse_with):
    easting, northing = 300_000, 900_000
    track = [
        (easting, northing),
        (northing + 1, easting),
        (easting, northing),
        (None, northing),
        (easting + 30, northing + 40),
        (-9999, -9999),
        LEEDS,
        (-LEEDS[0], LEEDS[1] + 2),
    ]
    warehouse = warehouse_with(
        captures=[(capture_id, 1, *pair) for capture_id, pair in enumerate(track)]
    )
    repairs = analyse(warehouse, "pair-repairs").read()
    assert rows(
        repairs, "capture_id", "repair", "repaired_easting", "repaired_northing"
    ) == [
        (1, "swapped", easting, northing + 1),
        (3, "at_rest", easting, northing),
        (5, "none", None, None),
        (7, "negated", LEEDS[0], LEEDS[1] + 2),
    ]


def test_fix_preview_reveals_swapped_latitude_and_longitude(warehouse_with):
    fixes = [
        (1, *CAMDEN, 51.5402, -0.1413, at(0)),
        (2, *CAMDEN, -0.1413, 51.5402, at(60)),
        (3, -5, -5, 50.0, 0.0, None),
        (4, *LEEDS, math.nan, 0.0, at(0)),
    ]
    preview = analyse(
        warehouse_with(**FLEET_TABLES, position_fixes=fixes), "fix-preview"
    ).read()
    assert rows(preview.withColumn("offset_m", preview["offset_m"] > 100)) == [
        (1, "superseded", 0, False),
        (2, "applies", 3, True),
        (3, "no_captures", 0, None),
        (4, "not_finite", 0, None),
    ]


def test_deciding_pairs_ignores_groups_already_in_report(warehouse_with):
    captures_with_thames_listed = [
        *FLEET_TABLES["captures"],
        (9, 12, *GREENWICH, 51.48, 0.0),
    ]
    warehouse = warehouse_with(
        **FLEET_TABLES | {"captures": captures_with_thames_listed}
    )
    assert rows(analyse(warehouse, "deciding-pairs").read()) == [(*CAMDEN, 1, 1)]
