"""Tests for cross-job invariants on the edge-case dataset."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridfence.analysis.audits import broken_links, position_conflicts
from gridfence.functions.boxes import BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.jobs.enrich import enrich
from gridfence.operators.groups import box_report, captures_inside, group_totals
from gridfence.operators.pending import missing_captures, pending_pairs, size_next_run
from gridfence.sources.inputs import read_hierarchy
from gridfence.sources.warehouse import Warehouse
from tests.tables import rows


@pytest.fixture(scope="module")
def fleet(spark, odd_dir):
    return read_hierarchy(spark, odd_dir)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_enrichment_matches_dry_run_and_is_idempotent(spark, odd_dir):
    warehouse = Warehouse.in_scratch(spark, odd_dir)
    before = warehouse.read("captures")
    dry_run = size_next_run(before).first()
    first_run = enrich(warehouse)
    after = warehouse.read("captures")
    assert first_run.coords_processed == dry_run.convertible_pairs
    assert first_run.captures_updated == dry_run.captures_to_update
    assert first_run.missing_after == missing_captures(after).count()
    preserved_columns = ["capture_id", "device_id", *PAIR_COLUMNS]
    assert rows(after, *preserved_columns) == rows(before, *preserved_columns)
    assert (
        position_conflicts(after)
        .join(pending_pairs(before).filter(on_grid()), PAIR_COLUMNS)
        .isEmpty()
    )
    second_run = enrich(warehouse)
    assert (second_run.coords_processed, second_run.coords_failed) == (
        0,
        first_run.coords_failed,
    )
    assert warehouse.table("captures").version == 1


def test_grouped_and_orphaned_captures_sum_to_total(fleet):
    grouped_count = total(group_totals(*fleet), "capture_count")
    assert (
        grouped_count + total(broken_links(*fleet), "lost_captures")
        == fleet[-1].count()
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.floats(50, 54), st.floats(-4, 0), st.floats(0.01, 2))
def test_widening_box_preserves_groups_and_totals(fleet, south, west, margin):
    box = BoundingBox(south + 2, south, west, west + 2)
    report = rows(box_report(*fleet, box))
    assert set(report) <= set(rows(box_report(*fleet, box.widened(margin))))
    assert {row[:1] for row in report} == set(
        rows(captures_inside(*fleet, box), "group_id")
    )
