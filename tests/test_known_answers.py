"""Query boundary tests with hand-computed expected results. Lookup replies are synthetic."""

import json
import math

import pytest

from gridfence.plans import (
    audits,
    enrichment,
    estimates,
    geofences,
    lookups,
    places,
    reports,
    steps,
)
from gridfence.sources.inputs import SchemaError
from tests.tables import CAMDEN, at, rows, write_tables

IN = (51.5, 0.0)
OUT = (53.0, 0.0)
NOWHERE = (None, None)
# Device 4 references a deleted group, 5 has a null group, 6 is idle, and 9 is not in the table.
OWNERSHIP_TABLES = {
    "device_groups": [(1, "b"), (2, "B"), (3, "b"), (7, "unused")],
    "devices": [(1, 1), (2, 2), (3, 3), (4, 99), (5, None), (6, 1)],
}


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables, assigning sequential capture IDs."""

    def run(query, captures=(), **tables):
        numbered = [
            (capture_id, *capture) for capture_id, capture in enumerate(captures)
        ]
        return query(
            spark,
            write_tables(tmp_path_factory.mktemp("t"), captures=numbered, **tables),
        )

    return run


def make_captures_at_positions(*device_positions):
    return [(device_id, 0, 0, *position) for device_id, position in device_positions]


def make_device_track(device_id, *pairs):
    return [(device_id, *pair, *NOWHERE) for pair in pairs]


def replies(*responses):
    def make_body(position):
        return json.dumps(
            {"status": "ok", "latitude": position[0], "longitude": position[1]}
        )

    return [
        (n, *pair, at(0), status, 1, make_body(pos))
        for n, (pair, status, pos) in enumerate(responses)
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            steps.capture_owners,
            [(1, 0, 1), (1, 1, 1), (2, 2, 2), (4, 3, 99), (5, 4, None)],
        ),
        (steps.group_ids_in_box, [(1,), (99,)]),
        (steps.groups_in_box, [(1, "b")]),
        (steps.devices_per_group, [(1, 2), (2, 1), (3, 1), (99, 1)]),
        (steps.captures_per_group, [(1, 2), (2, 1), (3, 0), (99, 1)]),
    ],
)
def test_report_steps_handle_null_and_orphaned_foreign_keys(answer, query, expected):
    captures = make_captures_at_positions(
        (1, IN), (1, NOWHERE), (2, OUT), (4, IN), (5, IN), (9, IN), (None, IN)
    )
    assert rows(answer(query, captures, **OWNERSHIP_TABLES)) == expected


def test_profile_counts_nulls_but_not_nans(answer):
    profile = answer(
        steps.input_profile,
        make_captures_at_positions((None, (math.nan, None)), (1, NOWHERE)),
        **OWNERSHIP_TABLES,
    )
    assert profile.count() == 10
    assert rows(profile.filter("null_count > 0")) == [
        ("captures", 2, "device_id", 1),
        ("captures", 2, "latitude", 1),
        ("captures", 2, "longitude", 2),
        ("devices", 6, "group_id", 1),
    ]


def test_report_sorts_by_name_in_binary_order_then_by_id(answer):
    captures = make_captures_at_positions((3, IN), (1, IN), (2, IN), (1, OUT))
    report_rows = answer(steps.box_report, captures, **OWNERSHIP_TABLES).collect()
    assert report_rows == [(2, "B", 1, 1), (1, "b", 2, 2), (3, "b", 1, 1)]
    titled = answer(steps.titled_report, captures, **OWNERSHIP_TABLES)
    assert titled.columns == ["Group Name", "Devices", "Captures"]
    assert titled.collect() == [row[1:] for row in report_rows]


@pytest.mark.parametrize(
    "query", [steps.box_report, steps.titled_report, reports.captures_in_box]
)
def test_report_rejects_unenriched_captures(answer, query):
    with pytest.raises(SchemaError, match="latitude, longitude"):
        answer(query, [(1, *CAMDEN)], **OWNERSHIP_TABLES)


def test_group_gets_first_matching_status(answer):
    captures = make_captures_at_positions(
        (1, IN), (1, NOWHERE), (2, OUT), (2, (51.5, None)), (3, (math.nan, 0.0))
    )
    assert rows(answer(reports.group_london_status, captures, **OWNERSHIP_TABLES)) == [
        (1, "listed", 1, 0, 1),
        (2, "undecided", 0, 1, 1),
        (3, "elsewhere", 0, 1, 0),
        (7, "unused", 0, 0, 0),
    ]


def test_edge_sensitivity_at_boundaries_of_all_three_boxes(answer):
    latitudes = [
        (1, 51.2858),
        (1, 51.2857),
        (2, 51.2868),
        (2, 51.2877),
        (3, 51.2868),
        (3, 51.2878),
    ]
    captures = make_captures_at_positions(
        *[(device_id, (latitude, 0.0)) for device_id, latitude in latitudes]
    )
    borderline = answer(reports.report_edge_sensitivity, captures, **OWNERSHIP_TABLES)
    assert rows(borderline) == [(1, 1, 0, False), (2, 2, 2, True)]


def test_outlier_requires_jump_over_1000m_between_neighbours_within_50m(answer):
    captures = make_device_track(
        1, (50, 0), (1051, 0), (-1, 0), (0, 0)
    ) + make_device_track(2, (0, 0), (1000, 0), (0, 0))
    captures += make_device_track(3, (51, 0), (5000, 0), (0, 0)) + make_device_track(
        None, (0, 0), (5000, 0), (0, 0)
    )
    assert rows(answer(places.stray_captures, captures)) == [(1, 1, 1051, 0, 1001.0)]


def test_stay_ends_when_step_exceeds_5m(answer):
    captures = make_device_track(1, (0, 0), (3, 4), (None, 0), (6, 8), (11, 9), (0, 0))
    expected = [(1, 1, 0, 3, 3, 0, 0), (1, 2, 4, 4, 1, 11, 9), (1, 3, 5, 5, 1, 0, 0)]
    assert rows(answer(places.device_stays, captures)) == expected


def test_density_cells_align_to_multiples_of_cell_size(answer):
    captures = [
        (1, 999, 0, *NOWHERE),
        (None, 999, 0, *IN),
        (1, 1000, 0, *IN),
        (1, 700_001, 0, *IN),
    ]
    assert rows(answer(places.capture_density_grid, captures)) == [
        (1000, 0, 0, 2, 1, 1, 1),
        (1000, 1000, 0, 1, 0, 1, 1),
        (10_000, 0, 0, 3, 1, 2, 1),
        (100_000, 0, 0, 3, 1, 2, 1),
    ]


def test_nearest_known_pair_is_within_10m_and_breaks_ties_west_then_south(answer):
    known = [(1, *pair, *IN) for pair in [(110, 100), (94, 108), (94, 92), (510, 501)]]
    captures = [*known, (1, 100, 100, math.nan, 0.0), *make_device_track(1, (500, 500))]
    expected = [(100, 100, 94, 92, 10.0), (500, 500, None, None, None)]
    assert rows(answer(places.nearest_known_coordinate, captures)) == expected


def test_name_matching_normalises_only_case_and_ascii_whitespace(answer):
    names = ["É b", " é\t\nB ", "É b", "é b", "é b", "", " "]
    assert rows(
        answer(audits.ambiguous_group_names, device_groups=list(enumerate(names)))
    ) == [
        (0, "é b", 3, 2, 0),
        (1, "é b", 3, 1, 0),
        (2, "é b", 3, 2, 0),
        (5, "", 2, 1, 5),
        (6, "", 2, 1, 5),
    ]


def test_position_audit_applies_tolerance_and_classifies_problems(answer):
    ((*_, lat, lon),) = rows(
        answer(enrichment.grid_to_wgs84, make_device_track(1, CAMDEN))
    )
    stored = [(lat + 0.000199, lon), (lat, lon - 0.000201), (lon, lat), (lat, None)]
    captures = [(1, *CAMDEN, *position) for position in stored]
    captures += [(1, -1, 0, math.inf, lon), (1, None, 0, lat, lon)]
    problems = rows(
        answer(audits.audit_stored_positions, captures), "capture_id", "problem"
    )
    assert problems == [
        (1, "mismatch"),
        (2, "swapped"),
        (4, "not_finite"),
        (5, "unconvertible"),
    ]


def test_median_gap_averages_middle_values_for_even_count(answer):
    pairs = [(CAMDEN[0] + n, CAMDEN[1]) for n in range(4)]
    local_positions = rows(
        answer(enrichment.grid_to_wgs84, make_device_track(1, *pairs))
    )
    responses = [
        (row[:2], 200, (row[2] + math.degrees(metres / 6_371_000), row[3]))
        for row, metres in zip(local_positions * 2, [1, 24.9, 25.1, 90_000, 7, 7, 7, 7])
    ]
    (square,) = rows(
        answer(lookups.converter_agreement, lookup_replies=replies(*responses))
    )
    assert square == pytest.approx((500_000, 100_000, 4, 25, 90_000, 2, 1))


def test_falls_back_to_local_converter_after_three_failed_attempts(answer):
    ok_on_third = (1, 1)
    ok_on_fourth = (2, 2)
    off_grid = (-3, 3)
    attempts = [
        (ok_on_third, 503),
        (ok_on_third, 503),
        (ok_on_third, 200),
        *[(ok_on_fourth, 503)] * 3,
        (ok_on_fourth, 200),
    ]
    captures = (
        make_device_track(1, ok_on_third, ok_on_fourth, off_grid)
        + make_device_track(6, ok_on_fourth)
        + make_device_track(9, (None, 4))
    )
    tables = {
        "lookup_replies": replies(*[(*attempt, IN) for attempt in attempts]),
        **OWNERSHIP_TABLES,
    }
    tables["captures"] = [*captures, (2, *ok_on_fourth, *OUT)]
    impact = rows(answer(lookups.lookup_failure_impact, **tables))
    assert impact == [
        ("http_error", 1, 2, 1),
        ("no_reply", 1, 1, 1),
        ("null_coordinate", 1, 1, 0),
    ]
    enriched = answer(lookups.enrich_service_then_local, **tables)
    expected = [(None, "none", 0), (-3, "none", 0), (1, "service", 1), (2, "local", 3)]
    assert rows(enriched, "easting", "converter", "captures_updated") == expected


def test_budget_curve_counts_pairs_at_power_of_two_thresholds(answer):
    captures = make_device_track(1, *[(1, 1)] * 4, *[(2, 2)] * 3, (3, 3), (None, 3)) + [
        (1, 2, 2, *IN)
    ]
    curve = rows(answer(lookups.lookup_budget_curve, captures))
    assert curve == [
        (1, 3, 8, 3 / 36_000),
        (2, 2, 7, 2 / 36_000),
        (4, 1, 4, 1 / 36_000),
    ]


def test_pair_is_hot_above_one_thousandth_of_captures(answer):
    captures = make_device_track(
        1, *[(n, 0) for n in range(2996)], *[(-9, -9)] * 4, *[(None, 1)] * 50
    )
    assert rows(answer(estimates.approx_hot_coordinates, captures)) == [
        (-9, -9, 4, 3000)
    ]


def test_geofence_bounds_are_inclusive_and_invalid_geofences_have_null_counts(answer):
    bounds = [
        (51.5, 51, 0, 1),
        (9, 8, 0, 1),
        (math.nan, 9, 1, 0),
        (5, 5, 1, 0),
        (6, 5, 170, -170),
    ]
    fences = [(n, None, *box) for n, box in enumerate(bounds)]
    captures = make_captures_at_positions(
        (1, IN), (6, (51.0, 1.0)), (4, IN), (9, IN), (2, (51.50001, 0.0))
    )
    assert rows(
        answer(geofences.geofence_usage, captures, geofences=fences, **OWNERSHIP_TABLES)
    ) == [
        (0, "valid", 4, 3, 1),
        (1, "valid", 0, 0, 0),
        (2, "missing_bound", None, None, None),
        (3, "bad_latitudes", None, None, None),
        (4, "bad_longitudes", None, None, None),
    ]


def test_ranks_top_ten_groups_per_geofence_and_breaks_ties_by_lowest_id(answer):
    top_groups = answer(
        geofences.top_groups_per_geofence,
        make_captures_at_positions(
            *[(n, IN) for n in range(12)], (11, IN), (11, OUT), (11, NOWHERE)
        ),
        device_groups=[(n, "") for n in range(12)],
        devices=[(n, n) for n in range(12)],
        geofences=[(5, None, 52, 51, -1, 1)],
    )
    assert rows(top_groups) == [
        (5, 1, 11, 2, 0.5),
        *[(5, n + 2, n, 1, 1.0) for n in range(9)],
    ]
