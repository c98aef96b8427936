"""Tests for importing tables from SQLite files."""

import sqlite3
from contextlib import closing

import pytest

from gridfence.jobs.ingest import import_table
from gridfence.sources.inputs import SchemaError
from gridfence.sources.sqlite import SqliteTable
from tests.odd_tables import MAX_BIGINT, EDGE_CASE_NAMES
from tests.tables import rows


@pytest.fixture
def stored(tmp_path):
    """Return a writer for a table whose name needs quoting and whose first column is the rowid."""

    def write_table(columns, records):
        path = tmp_path / "old data?.db"
        with closing(sqlite3.connect(path)) as connection, connection:
            connection.execute(
                f"CREATE TABLE [a `b`] (id INTEGER PRIMARY KEY, {columns})"
            )
            placeholders = ", ?" * len(columns.split(","))
            connection.executemany(
                f"INSERT INTO [a `b`] VALUES (?{placeholders})", records
            )
        return SqliteTable(path, "a `b`")

    return write_table


@pytest.mark.parametrize(
    "ids", [[], [5], range(-3, 40), [-MAX_BIGINT - 1, 0, MAX_BIGINT]], ids=str
)
def test_imports_each_row_exactly_once_and_unchanged(warehouse_with, stored, ids):
    groups = [
        (group_id, EDGE_CASE_NAMES[group_id % len(EDGE_CASE_NAMES)]) for group_id in ids
    ]
    warehouse = warehouse_with()
    row_count = import_table(
        warehouse, "device_groups", stored("name", groups), {"group_id": "id"}
    )
    assert row_count == len(groups)
    assert rows(warehouse.read("device_groups")) == groups


def test_dynamically_typed_values_are_cast_to_declared_types(warehouse_with, stored):
    # The unparseable easting is synthetic test data.
    source = stored(
        "device_id, easting, northing, latitude", [(1, None, "12 m", -7.9, 51)]
    )
    warehouse = warehouse_with()
    import_table(warehouse, "captures", source, {"capture_id": "id"})
    assert rows(warehouse.read("captures")) == [(1, None, None, -7, 51.0)]


def test_missing_column_raises_schema_error(warehouse_with, stored):
    with pytest.raises(SchemaError, match="devices has no column device_id"):
        import_table(warehouse_with(), "devices", stored("group_id", []))
