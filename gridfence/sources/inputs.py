"""Input table schemas, readers and schema validation."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridfence.functions.positions import POSITION_COLUMNS

SCHEMAS = {
    "device_groups": "group_id bigint, name string",
    "devices": "device_id bigint, group_id bigint",
    "captures": (
        "capture_id bigint, device_id bigint, easting bigint, northing bigint, "
        "latitude double, longitude double"
    ),
    "capture_uploads": (
        "upload_id bigint, capture_id bigint, device_id bigint, easting bigint, northing bigint, "
        "captured_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "capture_lines": "line_id bigint, file_name string, line string",
    "lookup_replies": (
        "reply_id bigint, easting bigint, northing bigint, requested_at timestamp_ltz, "
        "http_status int, elapsed_ms int, body string"
    ),
    "position_fixes": (
        "fix_id bigint, easting bigint, northing bigint, latitude double, longitude double, "
        "issued_at timestamp_ltz"
    ),
    "geofences": (
        "fence_id bigint, name string, north double, south double, west double, east double"
    ),
}
HIERARCHY_TABLES = ("device_groups", "devices", "captures")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(table_name: str, columns: list[str], required: list[str]) -> None:
    """Raise `SchemaError` if any required column is missing."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{table_name} has no column {', '.join(missing)}")


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the file or folder `<data_dir>/<name>.parquet`, using its declared schema by default."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_hierarchy(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the `device_groups`, `devices` and `captures` tables, in that order."""
    return [read_input(spark, data_dir, name) for name in HIERARCHY_TABLES]


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the merged schema of an input table's files, with the declared types applied.

    Jobs read their inputs with this schema so they can preserve undeclared columns when rewriting
    a table and distinguish a missing position column from an all-null one.
    """
    declared_fields = {field.name: field for field in StructType.fromDDL(SCHEMAS[name])}
    file_schema = (
        spark.read.option("mergeSchema", True)
        .parquet(f"{data_dir}/{name}.parquet")
        .schema
    )
    return StructType(
        [declared_fields.get(field.name.lower(), field) for field in file_schema]
    )


def check_input(name: str, schema: StructType) -> None:
    """Validate `schema` against the declared schema. Only position columns are optional."""
    expected = StructType.fromDDL(SCHEMAS[name])
    require_columns(
        name,
        schema.names,
        [col for col in expected.names if col not in POSITION_COLUMNS],
    )
    for field in expected:
        if field.name in schema.names and schema[field.name].dataType != field.dataType:
            raise SchemaError(
                f"{name}.{field.name} must be a {field.dataType.simpleString()}"
            )


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as run metrics, without a Python worker."""
    fields = StructType.fromDDL(schema)
    if records:
        return spark.createDataFrame(
            pa.Table.from_pylist(records).select(fields.names), fields
        )
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)
