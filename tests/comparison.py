"""Compare Spark results with DuckDB's over the same Parquet tables."""

import math
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridfence.sources.inputs import SCHEMAS

DEGREE_TOLERANCE = 2e-9
METRE_TOLERANCE = 1e-3


def iter_queries_with_sql(module: ModuleType) -> Iterator[tuple[Callable, str]]:
    """Yield a (query function, SQL statement) pair for each `*_SQL` constant in the module."""
    for name, sql in vars(module).items():
        if name.endswith("_SQL"):
            yield getattr(module, name.removesuffix("_SQL").lower()), sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL result, ignoring row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(name, row[name], expected_row[name]) for name in row
        ), (row, expected_row)


def _values_match(column: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    tolerance = METRE_TOLERANCE if column.endswith("_m") else DEGREE_TOLERANCE
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
