"""Jobs that ingest databases, text exports, uploads and manual fixes into the warehouse."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gridfence.jobs import with_own_scratch
from gridfence.jobs.history import FIX, STORED, UPLOAD, keeping_history
from gridfence.operators.lines import FIELDS, LOADED, mark_repeated_ids, parse_lines
from gridfence.operators.pending import with_position_columns
from gridfence.operators.updates import (
    CHANGED,
    INSERTED,
    UNCHANGED,
    PositionUpdates,
    find_existing_captures,
    apply_upserts,
    get_changed_captures,
    fix_rejection_reason,
    newest_uploads,
    compute_upserts,
    get_latest_valid_fixes,
)
from gridfence.sources.inputs import SCHEMAS, check_input
from gridfence.sources.scratch import materialize
from gridfence.sources.sqlite import SqliteTable
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINE_SCHEMA = "capture_id bigint, device_id bigint, easting bigint, northing bigint"


def loaded_captures(warehouse: Warehouse) -> Table:
    """Return the table of typed captures parsed from text, each with its source line ID."""
    return warehouse.table("loaded_captures", f"line_id bigint, {_LINE_SCHEMA}")


def quarantined_lines(warehouse: Warehouse) -> Table:
    """Return the table of rejected lines, each with its file, raw text and rejection reason."""
    schema = (
        f"line_id bigint, file_name string, line string, outcome string, {_LINE_SCHEMA}"
    )
    return warehouse.table("quarantined_lines", schema)


def import_table(
    warehouse: Warehouse,
    name: str,
    source: SqliteTable,
    column_mapping: Mapping[str, str] | None = None,
) -> int:
    """Import a SQLite table as the warehouse input table `name` and return the row count.

    `column_mapping` maps target column names to source column names where they differ.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    source_columns = source.columns()
    target_to_source = {column: column for column in expected_schema.names} | dict(
        column_mapping or {}
    )
    schema = StructType(
        [
            field
            for field in expected_schema
            if target_to_source[field.name] in source_columns
        ]
    )
    check_input(name, schema)
    source_df = source.read(warehouse.spark, schema, target_to_source)
    row_count = warehouse.table(name).replace(source_df).count()
    log.info("imported %d rows as %s", row_count, name)
    return row_count


@with_own_scratch
def load_capture_lines(warehouse: Warehouse) -> dict[str, int]:
    """Incrementally load unprocessed lines and return their counts by outcome."""
    loaded_table = loaded_captures(warehouse)
    quarantine_table = quarantined_lines(warehouse)
    processed_ids_df = (
        loaded_table.read()
        .select("line_id")
        .union(quarantine_table.read().select("line_id"))
    )
    new_lines_df = warehouse.read("capture_lines").join(
        processed_ids_df, "line_id", "left_anti"
    )
    classified_df = mark_repeated_ids(
        materialize(parse_lines(new_lines_df)), loaded_table.read()
    )
    # Write captures first so that, if the job fails between the two writes, a rerun classifies
    # the remaining lines the same way.
    loaded_table.append(classified_df.filter(col("outcome") == LOADED))
    quarantine_table.append(classified_df.filter(col("outcome") != LOADED))
    counts = _count_by(classified_df, "outcome")
    log.info("lines by outcome: %s", counts)
    return counts


@with_own_scratch
@keeping_history
def merge_uploads(warehouse: Warehouse) -> dict[str, int]:
    """Upsert the upload feed into the captures table and return capture counts by change type.

    New and moved captures get a null position, which the next enrichment run populates.
    """
    table = warehouse.table("captures")
    captures_df = with_position_columns(table.read())
    latest_uploads_df = materialize(newest_uploads(warehouse.read("capture_uploads")))
    upserts_df = materialize(compute_upserts(captures_df, latest_uploads_df))
    counts = {INSERTED: 0, CHANGED: 0, UNCHANGED: 0} | _count_by(upserts_df, "change")
    if counts[INSERTED] or counts[CHANGED]:
        table.update(
            lambda target_df: get_changed_captures(target_df, upserts_df),
            lambda target_df: apply_upserts(target_df, upserts_df),
            UPLOAD,
        )
    log.info("uploaded captures: %s", counts)
    return counts


@with_own_scratch
@keeping_history
def append_new_captures(warehouse: Warehouse, offered: DataFrame | None = None) -> None:
    """Insert new captures without a position, leaving existing captures unchanged.

    `offered` must have one row per capture, like `loaded_captures`. It defaults to the upload feed.
    """
    table = warehouse.table("captures")
    source = STORED
    if offered is None:
        offered = materialize(newest_uploads(warehouse.read("capture_uploads")))
        source = UPLOAD
    existing_df = find_existing_captures(table.read(), offered)
    inserts_df = offered.select(*FIELDS).join(existing_df, "capture_id", "left_anti")
    table.update(
        lambda df: df.limit(0), lambda df: df.unionByName(inserts_df, True), source
    )


@with_own_scratch
@keeping_history
def apply_fixes(warehouse: Warehouse) -> int:
    """Apply each pair's latest valid fix and return the number of captures that have a fix.

    A capture keeps its `fix_id` for as long as it has that fix's position. Invalid fixes are
    written to the `unusable_fixes` table with their rejection reason.
    """
    fixes_df = warehouse.read("position_fixes")
    rejected_df = fixes_df.withColumn("problem", fix_rejection_reason()).filter(
        col("problem").isNotNull()
    )
    warehouse.table("unusable_fixes").replace(rejected_df)
    table = warehouse.table("captures")
    updates = PositionUpdates(materialize(get_latest_valid_fixes(fixes_df)))
    table.update(updates.altered, updates.write_and_mark, FIX)
    fixed_count = table.read().filter(col("fix_id").isNotNull()).count()
    log.info("fixes updated %d captures", fixed_count)
    return fixed_count


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(df.groupBy(column).count().collect())
