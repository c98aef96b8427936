"""Parallel SQLite table reader for importing an existing database into a warehouse."""

import math
import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

_BYTES_PER_TASK = 128 * 1024 * 1024
_ROWS_PER_BATCH = 10_000

# SQLite is dynamically typed, so any column can hold any value. Integer casts truncate
# fractions, and text in a numeric field is read as null.
_NUMERIC_VALUE_SQL = (
    "CASE WHEN typeof({column}) IN ('integer', 'real') THEN {column} END"
)
_CASTS = {
    LongType(): f"CAST({_NUMERIC_VALUE_SQL} AS INTEGER)",
    DoubleType(): f"CAST({_NUMERIC_VALUE_SQL} AS REAL)",
    StringType(): "CAST({column} AS TEXT)",
}


@dataclass(frozen=True)
class SqliteTable:
    """A table in a SQLite database file.

    The file must be at the same absolute path on all executors and have no concurrent writers.
    """

    database: Path
    name: str

    def columns(self) -> list[str]:
        """Return the table's column names."""
        with self._connect() as connection:
            cursor = connection.execute(
                f"SELECT * FROM {_quote_identifier(self.name)} WHERE false"
            )
            return [column[0] for column in cursor.description]

    def read(
        self, spark: SparkSession, schema: StructType, source_columns: Mapping[str, str]
    ) -> DataFrame:
        """Read one rowid range per task. `source_columns` maps schema fields to SQLite columns."""
        table = _quote_identifier(self.name)
        with self._connect() as connection:
            min_rowid, max_rowid = (
                connection.execute(f"SELECT {agg_func}(rowid) FROM {table}").fetchone()[
                    0
                ]
                or 0
                for agg_func in ("min", "max")
            )
        num_tasks = math.ceil(self.database.stat().st_size / _BYTES_PER_TASK)
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        starts = range(
            min_rowid, max_rowid + 1, (max_rowid - min_rowid) // num_tasks + 1
        )
        select_list = ", ".join(
            _CASTS[field.dataType].format(
                column=_quote_identifier(source_columns[field.name])
            )
            for field in schema
        )
        query = f"SELECT {select_list} FROM {table} WHERE rowid BETWEEN ? AND ?"
        arrow_schema = to_arrow_schema(schema)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with self._connect() as connection:
                for start in (
                    starts[i] for batch in batches for i in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(
                        query, (start, min(start + starts.step - 1, max_rowid))
                    )
                    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        return spark.range(0, len(starts), 1, len(starts)).mapInArrow(
            read_ranges, schema
        )

    def _connect(self) -> closing[sqlite3.Connection]:
        return closing(sqlite3.connect(f"{self.database.as_uri()}?mode=ro", uri=True))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
