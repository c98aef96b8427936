"""Tests for the physical plan properties that the package relies on at scale."""

import pytest

from gridfence.functions.boxes import LONDON
from gridfence.functions.replies import is_accepted
from gridfence.operators.updates import PositionUpdates
from gridfence.plans import enrichment, geofences, lookups, places, reports, steps
from gridfence.session import BROADCAST_BYTES, overridden


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_report_scans_captures_once_with_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(steps.box_report(spark, small_dir))
    assert plan.count("captures.parquet") == 1
    assert (
        "ReadSchema: struct<device_id:bigint,latitude:double,longitude:double>" in plan
    )


def test_bounding_box_filter_is_pushed_down(spark, small_dir, plan_of):
    for query in (reports.captures_in_box, steps.groups_in_box):
        assert "GreaterThanOrEqual(latitude,51.2868)" in plan_of(
            query(spark, small_dir)
        )


def test_filter_does_not_duplicate_projection_or_add_python_udf(
    spark, small_dir, plan_of
):
    converted_df = enrichment.grid_to_wgs84(spark, small_dir)
    filtered_plan = plan_of(converted_df.filter(LONDON.holds()))
    assert filtered_plan.count("SIN(") == plan_of(converted_df).count("SIN(") > 0
    assert "Python" not in filtered_plan


def test_reply_json_is_parsed_once(spark, small_dir, plan_of):
    accepted_df = lookups.parse_lookup_replies(spark, small_dir).filter(is_accepted())
    assert plan_of(accepted_df).count("from_json") == 1


def test_large_geofence_table_uses_equi_join(spark, small_dir, as_if_large, plan_of):
    plan = plan_of(geofences.geofence_usage(spark, small_dir))
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    for query in (
        geofences.top_groups_per_geofence,
        places.sample_pairs_for_spot_check,
    ):
        lines = plan_of(query(spark, small_dir)).splitlines()
        assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_tagging_with_few_geofences_avoids_shuffle(spark, small_dir, plan_of):
    plan = plan_of(geofences.tag_captures_with_geofence(spark, small_dir))
    assert "hashpartitioning" not in plan and "from_json" not in plan


def test_position_updates_above_broadcast_threshold_use_shuffled_hash_join(
    spark, plan_of
):
    captures_df = spark.range(1000).selectExpr(
        "id AS capture_id", "id % 100 easting", "7L northing"
    )
    positions_df = spark.range(100).selectExpr(
        "id AS easting", "7L AS northing", "1D AS latitude", "2D AS longitude"
    )
    with overridden(
        spark, {BROADCAST_BYTES.key: 2000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        updated_df = PositionUpdates(positions_df).write_to(captures_df)
        plan = plan_of(updated_df)
        assert updated_df.filter("latitude = 1 AND longitude = 2").count() == 1000
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
