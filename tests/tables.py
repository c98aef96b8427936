"""Small handwritten test tables and helpers to write and read them."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridfence.session import (
    BROADCAST_BYTES,
    EDGES_PER_TASK,
    HOT_KEY_ROWS,
    MAX_INLINE_FENCES,
)
from gridfence.sources.inputs import SCHEMAS
from gridfence.sources.location import Location

LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 5,
    MAX_INLINE_FENCES.key: 0,
    EDGES_PER_TASK.key: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

CAMDEN = (529_000, 184_000)
GREENWICH = (538_900, 177_300)
LEEDS = (430_000, 433_500)
CARDIFF = (318_000, 176_500)

# "Thames" has captures only in London, "Northern" only outside it, and "Roaming" has both.
FLEET_TABLES = {
    "device_groups": [(1, "Thames"), (2, "Northern"), (3, "Roaming"), (4, "Unused")],
    "devices": [(10, 1), (11, 1), (12, 1), (20, 2), (30, 3), (31, 3)],
    "captures": [
        (1, 10, *CAMDEN, None, None),
        (2, 10, *CAMDEN, None, None),
        (3, 11, *GREENWICH, None, None),
        (4, 20, *LEEDS, None, None),
        (5, 20, *LEEDS, None, None),
        (6, 30, *CAMDEN, None, None),
        (7, 31, *CARDIFF, None, None),
        (8, 31, *LEEDS, None, None),
    ],
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on the first day of the feed."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(table_name: str, records: list[tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Short records omit trailing columns."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    columns = columns[: len(records[0])] if records else columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    arrow_table = df.select(*(columns or df.columns)).toArrow()
    records = [tuple(record.values()) for record in arrow_table.to_pylist()]
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def read_export_bytes(folder: Location) -> bytes:
    """Concatenate an export's CSV part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(folder.path).glob("*.csv"))
    )
