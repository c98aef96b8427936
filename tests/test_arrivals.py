"""Tests for captures that arrive in the input after a job has saved the table."""

import pyarrow.parquet as pq
import pytest

from gridfence.sources.warehouse import Warehouse
from tests.tables import CAMDEN, make_arrow_table, rows
from tests.work_done import work_done


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), str(tmp_path / "store"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes one device's captures to an input file named by device ID."""
    folder = tmp_path / "captures.parquet"
    folder.mkdir()

    def add_file(device_id, capture_ids):
        captures = make_arrow_table(
            "captures", [(n, device_id, *CAMDEN, None, None) for n in capture_ids]
        )
        pq.write_table(captures, folder / f"{device_id}.parquet")

    return add_file


def save(warehouse):
    warehouse.table("captures").update(
        lambda stored_df: stored_df.limit(0), lambda new_df: new_df, "stored"
    )


def test_new_ids_are_checked_against_stored_ids_only_once(spark, warehouse, land):
    land(1, range(0, 2000, 2))
    save(warehouse)
    land(2, range(1, 2000, 2))
    warehouse.read("captures")
    with work_done(spark) as metrics:
        assert warehouse.read("captures").count() == 2000
    assert metrics.read == 2000


@pytest.mark.parametrize("large", [False, True])
def test_reads_include_new_files_and_writes_regardless_of_ids(
    request, warehouse, land, large
):
    if large:
        request.getfixturevalue("as_if_large")

    def read_captures():
        return rows(warehouse.read("captures"), "device_id", "capture_id")

    land(1, [1, 5, None])
    save(warehouse)
    expected = [(1, None), (1, 1), (1, 5)]
    land(2, [])
    assert read_captures() == expected
    land(3, [None, 2, 2, 9])
    expected += [(3, None), (3, 2), (3, 2), (3, 9)]
    assert read_captures() == expected
    land(4, [5, 5, 7])
    assert read_captures() == [*expected, (4, 7)]
    save(warehouse)
    land(5, [7, 8])
    assert read_captures() == [*expected, (4, 7), (5, 8)]
