"""Access to the input and output tables used by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfence.sources.input_table import InputFiles, InputTable, SuppliedInput
from gridfence.sources.inputs import SCHEMAS, check_input
from gridfence.sources.location import Location
from gridfence.sources.scratch import new_scratch_location
from gridfence.sources.tables import Table


class Warehouse:
    """Read-only input tables and a store for all job outputs.

    When a job modifies an input table such as `captures`, the new version is written to the store.
    Later jobs read that version together with any input rows that have arrived since. Pass
    DataFrames as keyword arguments to use other Spark sources instead of the input Parquet files.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, store_dir: str, **inputs: DataFrame
    ) -> None:
        self.spark = spark
        self.store = Location(spark, store_dir)
        self._input_dir = input_dir
        self._inputs = {name: SuppliedInput(df) for name, df in inputs.items()}
        self._compared = {name: {} for name in SCHEMAS}
        for name, df in inputs.items():
            check_input(name, df.schema)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, input_dir: str, **inputs: DataFrame
    ) -> Warehouse:
        """Create a warehouse with an empty store in scratch space for a one-off run."""
        return cls(spark, input_dir, new_scratch_location(spark).path, **inputs)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the table with the given name."""
        if name not in SCHEMAS:
            return Table(self.store / name, schema)
        source = self._inputs.get(name) or InputFiles(self.spark, self._input_dir, name)
        return InputTable(
            self.store / name, source, SCHEMAS[name].split()[0], self._compared[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read an input table, including all committed changes and new input rows."""
        return self.table(name).read()
