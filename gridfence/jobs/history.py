"""Track each capture's coordinate pair and position history, including each position's source.

Once initialised, the history is appended to by every job that modifies captures. It is derived
from committed rows, so if a job is interrupted before recording its changes, the next job catches
up. Jobs flag the rows they modify, which avoids comparing every rewritten row with the history.

The stored `version_no` only defines order. `capture_versions` renumbers versions consecutively.
"""

import functools
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lead, lit, shiftright, struct

from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.operators.pending import with_position_columns
from gridfence.operators.updates import (
    MODIFIED_COLUMN,
    MERGED_UPLOAD_ID_COLUMN,
    find_existing_captures,
    newest_uploads,
    with_fix_column,
)
from gridfence.sources.tables import Table
from gridfence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STORED = "stored"
FIX = "fix"
UPLOAD = "upload"
CONVERTER = "converter"

_TRACKED_COLUMNS = [*PAIR_COLUMNS, *POSITION_COLUMNS]
_HISTORY_SCHEMA = (
    "capture_id bigint, version_no int, source string, easting bigint, northing bigint, "
    "latitude double, longitude double, fix_id bigint, upload_id bigint"
)
# Commit metadata key listing the input files and overwrites already recorded in the history.
_ORIGINS_KEY = "origins"
_BLOCK_BITS = 12


def start_history(warehouse: Warehouse) -> None:
    """Initialise the history from a snapshot of the captures, or catch it up if it exists."""
    history_table = _history_table(warehouse)
    captures_table = warehouse.table("captures")
    if history_table.version:
        return _catch_up(warehouse)
    snapshot_df = _with_provenance(
        with_position_columns(captures_table.read()), STORED, warehouse
    )
    origins = captures_table.stored_origins() | captures_table.arrival_origins()
    _append_versions(history_table, snapshot_df, captures_table.version, origins)


def keeping_history(job: Callable) -> Callable:
    """Decorate a job to record its changes in the history, if one has been initialised.

    The job must take a warehouse as its first argument.
    """

    @functools.wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        _catch_up(warehouse)
        result = job(warehouse, *args, **kwargs)
        _catch_up(warehouse)
        return result

    return wrapper


def capture_versions(warehouse: Warehouse) -> DataFrame:
    """Return every version of every capture, with its source and an `is_current` flag."""
    history_df, version_window = _partition_by_capture(_history_table(warehouse).read())
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_current = col("version_no") == F.max("version_no").over(unbounded_window)
    version_exprs = {
        "version_no": dense_rank().over(version_window),
        "is_current": is_current,
    }
    return history_df.withColumns(version_exprs)


def lost_fixes(warehouse: Warehouse) -> DataFrame:
    """Return each capture's manual fixes that were later overwritten by an upload or converter."""
    updates_df, version_window = _partition_by_capture(
        _history_table(warehouse).read().filter(col("version_no") > 1)
    )
    return (
        updates_df.withColumn("replaced_by", lead("source").over(version_window))
        .filter((col("source") == FIX) & col("replaced_by").isin(UPLOAD, CONVERTER))
        .select("capture_id", "fix_id", "replaced_by")
    )


def report_lost_fixes(warehouse: Warehouse) -> int:
    """Save the overwritten fixes to the `lost_fixes` table and return the row count."""
    count = warehouse.table("lost_fixes").replace(lost_fixes(warehouse)).count()
    log.log(
        logging.WARNING if count else logging.INFO, "%d captures have lost a fix", count
    )
    return count


def _history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("position_history", _HISTORY_SCHEMA)


def _partition_by_capture(history_df: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the history repartitioned by ID block, and a per-capture window, oldest version first.

    Captures with nearby IDs tend to be similar, so co-locating them improves compression.
    """
    id_block = shiftright("capture_id", _BLOCK_BITS)
    return history_df.repartition(id_block), Window.partitionBy(
        id_block, "capture_id"
    ).orderBy("version_no")


def _catch_up(warehouse: Warehouse) -> None:
    """Append any unrecorded updates to the history, followed by newly landed captures."""
    history_table = _history_table(warehouse)
    if not history_table.version:
        return
    captures_table = warehouse.table("captures")
    recorded_origins = _recorded_origins(history_table)
    # Modified flags are relative to the stored rows, so they only apply if those are all recorded.
    can_use_flags = captures_table.stored_origins() <= recorded_origins
    for version, source, written_df in captures_table.updates_after(
        history_table.last_batch_id
    ):
        if can_use_flags and MODIFIED_COLUMN in written_df.columns:
            changed_df = _marked_or_changed_captures(written_df, history_table.read())
        else:
            # Rows the job only copied may also be new to the history, and have no upload ID.
            changed_df = _changed_captures(
                written_df.drop(MERGED_UPLOAD_ID_COLUMN), history_table.read()
            )
        _append_versions(
            history_table, _with_provenance(changed_df, source, warehouse), version
        )
    if new_origins := captures_table.arrival_origins() - recorded_origins:
        changed_df = _changed_captures(captures_table.arrivals(), history_table.read())
        _append_versions(
            history_table,
            _with_provenance(changed_df, STORED, warehouse),
            None,
            new_origins,
        )


def _append_versions(
    history_table: Table,
    versions_df: DataFrame,
    batch_id: int | None,
    origins: Iterable[str] = (),
) -> None:
    """Append capture versions with a `version_no` higher than all existing ones."""
    numbered_df = versions_df.withColumn("version_no", lit(history_table.version + 1))
    recorded_origins = _recorded_origins(history_table).union(origins)
    history_table.append(
        numbered_df, batch_id, {_ORIGINS_KEY: sorted(recorded_origins)}
    )


def _recorded_origins(history_table: Table) -> set[str]:
    append_metadata = (
        version.notes
        for version in history_table.versions.newest_first()
        if version.added
    )
    return set(next(append_metadata, {}).get(_ORIGINS_KEY, []))


def _marked_or_changed_captures(
    captures: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Like `_changed_captures`, but only look up captures whose modified flag is null."""
    modified_df = captures.filter(col(MODIFIED_COLUMN))
    unflagged_df = captures.filter(col(MODIFIED_COLUMN).isNull())
    return (
        modified_df
        if unflagged_df.isEmpty()
        else modified_df.unionByName(_changed_captures(unflagged_df, history_df))
    )


def _changed_captures(captures: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return captures that are new or differ from their latest recorded version."""
    version_struct = struct("version_no", struct(*_TRACKED_COLUMNS).alias("values"))
    prior_versions_df = find_existing_captures(history_df, captures)
    latest_df = prior_versions_df.groupBy("capture_id").agg(
        F.max(version_struct).alias("_last")
    )
    return (
        with_position_columns(captures)
        .join(latest_df, "capture_id", "left")
        .filter(~struct(*_TRACKED_COLUMNS).eqNullSafe(col("_last.values")))
        .drop("_last")
    )


def _with_provenance(
    versions_df: DataFrame, source: str, warehouse: Warehouse
) -> DataFrame:
    """Add `source` and the originating `fix_id` or `upload_id` to new versions."""
    fix_id = col("fix_id") if source == FIX else lit(None).alias("fix_id")
    columns = ["capture_id", lit(source).alias("source"), *_TRACKED_COLUMNS, fix_id]
    if MERGED_UPLOAD_ID_COLUMN in versions_df.columns:
        return versions_df.select(
            *columns, col(MERGED_UPLOAD_ID_COLUMN).alias("upload_id")
        )
    annotated_df = with_fix_column(versions_df).select(*columns)
    if source != UPLOAD:
        return annotated_df.withColumn("upload_id", lit(None))
    latest_uploads_df = newest_uploads(warehouse.read("capture_uploads")).select(
        "capture_id", "upload_id"
    )
    return annotated_df.join(latest_uploads_df, "capture_id", "left")
