"""Migrate a captures table from any earlier schema to the current one."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from gridfence.operators.pending import absent_position_columns, with_position_columns
from gridfence.sources.warehouse import Warehouse


def migrate(warehouse: Warehouse, table: str = "captures") -> bool:
    """Add any missing position columns to a table and return whether the schema changed.

    Existing rows are not rewritten. An empty append records the new schema for later readers.
    """
    existing_df = warehouse.read(table)
    if not absent_position_columns(existing_df):
        return False
    warehouse.table(table).append(with_position_columns(existing_df).filter(lit(False)))
    return True


def migrate_catalog_table(spark: SparkSession, table: str) -> bool:
    """Add any missing position columns to a Spark catalog table and return whether it changed."""
    missing_columns = absent_position_columns(spark.table(table))
    if missing_columns:
        columns_ddl = ", ".join(f"{name} DOUBLE" for name in missing_columns)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
            args={"name": table},
        )
    return bool(missing_columns)
