"""Adapt a per-pair Python function to the converter interface."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridfence.converters.base import Converter
from gridfence.functions.grid import PAIR_COLUMNS

PairFunction = Callable[[int, int], tuple[float, float] | None]


def function_converter(convert: PairFunction) -> Converter:
    """Wrap `convert(easting, northing) -> (latitude, longitude)`, which runs on the executors.

    An exception fails only the pair that raised it, and becomes that pair's error.
    """

    def try_convert(easting: int, northing: int) -> dict:
        try:
            position = convert(easting, northing)
            if position is None:
                return {}
            latitude, longitude = (
                None if value is None else float(value) for value in position
            )
            return {"latitude": latitude, "longitude": longitude}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def converter(pairs: DataFrame) -> DataFrame:
        result_schema = StructType.fromDDL(
            "latitude double, longitude double, error string"
        )
        arrow_schema = to_arrow_schema(result_schema)

        def convert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (extend_batch(batch, try_convert, arrow_schema) for batch in batches)

        return pairs.mapInArrow(
            convert_partition, StructType([*pairs.schema, *result_schema])
        )

    return converter


def extend_batch(
    batch: pa.RecordBatch, compute: Callable[[int, int], dict], result_schema: pa.Schema
) -> pa.RecordBatch:
    """Call `compute` once for each row's pair, and append the results as columns."""
    results = list(map(compute, *[batch[name].to_pylist() for name in PAIR_COLUMNS]))
    columns = batch.columns + pa.RecordBatch.from_pylist(results, result_schema).columns
    return pa.record_batch(columns, names=batch.schema.names + result_schema.names)
