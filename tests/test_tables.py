"""Tests for versioned tables, input schemas and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from gridfence.sources import tables
from gridfence.sources.inputs import SchemaError
from gridfence.sources.scratch import materialize, new_scratch_location, scratch_scope
from gridfence.sources.tables import DatePartitionedTable, KeyedTable, Table
from gridfence.sources.versions import find_superseded_paths
from gridfence.sources.warehouse import Warehouse
from tests.tables import rows


def test_replace_and_append(spark, folder):
    table = Table(folder, "id bigint")
    assert rows(table.read()) == []
    table.append(spark.range(1))
    table.replace(spark.range(1, 3))
    table.append(spark.range(3, 4))
    assert rows(Table(folder).read()) == [(1,), (2,), (3,)]
    assert rows(table.last_appended()) == [(3,)]


def test_table_can_be_replaced_by_query_over_itself(spark, folder):
    table = Table(folder)
    table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert rows(table.read()) == [(10,), (11,)]


def test_uncommitted_write_is_not_visible(spark, folder):
    table = Table(folder)
    table.replace(spark.range(1))
    with pytest.raises(KeyboardInterrupt), table.versions.commit() as version:
        spark.range(5, 9).write.parquet(version.folder.path)
        raise KeyboardInterrupt
    assert rows(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert rows(table.read()) == [(0,), (1,)]


def test_only_versions_before_last_replace_are_superseded(spark, folder):
    table = Table(folder / "nested" / "table", "id bigint")
    for write in (table.replace, table.append, table.replace, table.append):
        write(spark.range(1))
    names = [Path(location.path).name for location in find_superseded_paths(folder)]
    assert names == ["v000002-added", "v000001"]


def test_batch_replay_is_idempotent(spark, folder):
    table = Table(folder, "id bigint")
    table.append(spark.range(1), batch_id=0)
    table.append(spark.range(1, 2), batch_id=1)
    assert rows(table.append(spark.range(7, 9), batch_id=1)) == [(1,)]
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.read(before_batch=1)) == [(0,)]
    with pytest.raises(RuntimeError, match="another stream checkpoint"):
        table.append(spark.range(1), batch_id=0)


def test_compaction_preserves_upsert_semantics(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = KeyedTable(folder, "key string, age int", ["key"], newest_by=["age"])
    batches = [
        [("a", 2, False), ("b", 1, False), (None, 1, False)],
        [("a", 1, False), ("b", 1, True)],
        [(None, 5, False), ("c", 1, False)],
        [("a", 0, False)],
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = spark.createDataFrame(
            batch, "key string, age int, withdrawn boolean"
        )
        table.upsert(changes_df, batch_id)
    assert rows(table.read()) == [(None, 5), ("a", 2), ("c", 1)]
    assert rows(table.read(before_batch=3)) == rows(table.read())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_preserves_original_input_rows(spark, warehouse_with, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    warehouse = warehouse_with(devices=[(0, 7)])
    for device_id in (1, 2, 3):
        warehouse.table("devices").append(
            spark.sql(f"SELECT {device_id}L device_id, 7L group_id")
        )
    assert rows(warehouse.read("devices"), "device_id") == [(0,), (1,), (2,), (3,)]


def test_counts_are_incremented_once_per_batch(spark, folder):
    table = KeyedTable(folder, "id bigint, hits bigint", ["id"])
    for batch_id, key_count in [(0, 1), (1, 2), (1, 2)]:
        table.add_counts(spark.range(key_count).withColumn("hits", lit(3)), batch_id)
    assert rows(table.read()) == [(0, 6), (1, 3)]


def test_replace_dates_overwrites_only_specified_partitions(spark, folder):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    schema = "on date, value int"
    table = DatePartitionedTable(folder, schema, "on")
    table.replace_dates(
        spark.createDataFrame([(day1, 1), (day2, 1), (day3, 1)], schema)
    )
    table.replace_dates(spark.createDataFrame([(day2, 2)], schema), [day2, day3])
    assert rows(table.read()) == [(day1, 1), (day2, 2)]
    replaced_paths = [folder / f"v000001-added/day={day}" for day in (day2, day3)]
    assert list(find_superseded_paths(folder)) == replaced_paths


def test_only_position_columns_are_optional_in_inputs(warehouse_with):
    warehouse = warehouse_with(captures=[(1, 2, 3, 4)], devices=[(1,)])
    assert warehouse.read("captures").columns == [
        "capture_id",
        "device_id",
        "easting",
        "northing",
    ]
    with pytest.raises(SchemaError, match="devices has no column group_id"):
        warehouse.read("devices")


def test_input_is_cast_to_declared_types_and_keeps_extra_columns(spark, tmp_path):
    source_df = spark.createDataFrame(
        [(1, 2, "spare")], "device_id int, group_id int, note string"
    )
    source_df.write.parquet(str(tmp_path / "devices.parquet"))
    devices_df = Warehouse.in_scratch(spark, str(tmp_path)).read("devices")
    assert devices_df.dtypes == [
        ("device_id", "bigint"),
        ("group_id", "bigint"),
        ("note", "string"),
    ]
    assert rows(devices_df) == [(1, 2, "spare")]


def test_supplied_dataframe_must_match_declared_types(spark, empty_dir):
    invalid_df = spark.sql(
        "SELECT 1L capture_id, 1L device_id, 0.5D easting, 1L northing"
    )
    with pytest.raises(SchemaError, match="captures.easting must be a bigint"):
        Warehouse.in_scratch(spark, empty_dir, captures=invalid_df)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert Path(inner_path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(inner_path).exists()
    assert outer_df.count() == 3


def test_scratch_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(sparkContext=context, conf={}))
