"""Updates and upserts to the captures table, expressed as joins that produce its next version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from gridfence.functions.grid import PAIR_COLUMNS, has_pair
from gridfence.functions.positions import (
    POSITION_COLUMNS,
    has_finite_position,
    is_position_missing,
)
from gridfence.operators.pending import with_position_columns
from gridfence.operators.sequence import top_n_per_group
from gridfence.operators.skew import (
    BROADCAST,
    HotKeys,
    broadcast_if_small,
    choose_join_hint,
    matching,
    salted_join,
)
from gridfence.sources.scratch import materialize

UPLOADED_COLUMNS = ["device_id", *PAIR_COLUMNS]

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"

# Flags whether an update changed a row's coordinate pair or position; null if unknown.
MODIFIED_COLUMN = "_gridfence_altered"
# Holds the ID of the upload that a merged row came from.
MERGED_UPLOAD_ID_COLUMN = "_gridfence_upload_id"


def with_fix_column(captures: DataFrame) -> DataFrame:
    """Add a null `fix_id` column if absent. It identifies the fix that set a capture's position."""
    if "fix_id" in captures.columns:
        return captures
    return captures.withColumn("fix_id", lit(None).cast("bigint"))


class PositionUpdates:
    """Position updates for all captures with a matching coordinate pair, populated or not.

    `positions` must have one row per pair, no null positions, and a `fix_id` for manual fixes. Its
    size is measured once. If it has a `capture_count` column, that is used to detect hot pairs.
    Captures are the streamed side of the join, and are sorted only if a partition of `positions`
    is too large to hash.

    Pass the full target table as `all_captures` if few existing positions will be overwritten.
    Those updates are then identified first, and if they can be broadcast, only captures with a
    missing position are shuffled.
    """

    def __init__(
        self, positions: DataFrame, all_captures: DataFrame | None = None
    ) -> None:
        self._is_fix = "fix_id" in positions.columns
        values = struct(*POSITION_COLUMNS, *["fix_id"] * self._is_fix)
        self._lookup = positions.select(*PAIR_COLUMNS, values.alias("_new"))
        self._method = choose_join_hint(self._lookup)
        self._is_small = self._method == BROADCAST
        use_counts = "capture_count" in positions.columns and not self._is_small
        self._hot = (
            HotKeys.find(positions, PAIR_COLUMNS, "capture_count")
            if use_counts
            else None
        )
        self._for_filled = None
        if all_captures is not None and not (self._is_small or self._is_fix):
            overwrites = materialize(self._overwriting(all_captures))
            self._for_filled = overwrites, choose_join_hint(overwrites)

    def altered(self, captures: DataFrame) -> DataFrame:
        """Return the captures that `write_to` would modify."""
        joined = self._joined(captures)
        values = self._values(joined)
        return joined.filter(struct(*values) != struct(*values.values())).drop("_new")

    def write_to(self, captures: DataFrame) -> DataFrame:
        """Apply the new positions. A capture moved from a fix's position loses that `fix_id`."""
        return self.write_and_mark(captures).drop(MODIFIED_COLUMN)

    def write_and_mark(self, captures: DataFrame) -> DataFrame:
        """Apply the new positions as in `write_to`, and add `MODIFIED_COLUMN`."""
        joined = self._joined(captures)
        values = self._values(joined)
        position_changed = struct(*POSITION_COLUMNS) != struct(
            *map(values.get, POSITION_COLUMNS)
        )
        return joined.withColumns(values | {MODIFIED_COLUMN: position_changed}).drop(
            "_new"
        )

    def _joined(self, captures: DataFrame) -> DataFrame:
        captures = with_position_columns(captures)
        captures = with_fix_column(captures) if self._is_fix else captures
        if self._for_filled is None:
            return self._join(captures, self._lookup, self._method)
        pending = self._join(
            captures.filter(is_position_missing()), self._lookup, self._method
        )
        return pending.union(
            self._join(captures.filter(~is_position_missing()), *self._for_filled)
        )

    def _join(
        self, captures: DataFrame, lookup: DataFrame, join_hint: str
    ) -> DataFrame:
        if join_hint == BROADCAST:
            joined = captures.join(broadcast(lookup), PAIR_COLUMNS, "left")
        else:
            joined = salted_join(
                captures, lookup, PAIR_COLUMNS, "left", join_hint, self._hot
            )
        return joined.select(*captures.columns, "_new")

    def _overwriting(self, captures: DataFrame) -> DataFrame:
        """Return the new positions that differ from at least one stored position for their pair."""
        populated = with_position_columns(captures).filter(~is_position_missing())
        bounds = [
            struct(*[agg(name).alias(name) for name in POSITION_COLUMNS])
            for agg in (F.min, F.max)
        ]
        ranges = populated.groupBy(*PAIR_COLUMNS).agg(
            bounds[0].alias("_least"), bounds[1].alias("_greatest")
        )
        differs = (col("_least") != col("_new")) | (col("_greatest") != col("_new"))
        return (
            ranges.join(self._lookup.hint(self._method), PAIR_COLUMNS)
            .filter(differs)
            .select(*PAIR_COLUMNS, "_new")
        )

    def _values(self, joined: DataFrame) -> dict[str, Column]:
        update = col("_new")
        values = {name: coalesce(update[name], name) for name in POSITION_COLUMNS}
        if self._is_fix:
            values["fix_id"] = coalesce(update["fix_id"], "fix_id")
        elif "fix_id" in joined.columns:
            position_unchanged = struct(*POSITION_COLUMNS) == struct(*values.values())
            values["fix_id"] = when(position_unchanged, col("fix_id"))
        return values


def fix_rejection_reason() -> Column:
    """Return the rejection reason for a manual fix, or null if it is valid."""
    return when(~has_pair(), "null_coordinate").when(
        ~has_finite_position(), "not_finite"
    )


def get_latest_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each coordinate pair, breaking ties by highest `fix_id`."""
    latest_first = [col("issued_at").desc_nulls_last(), col("fix_id").desc()]
    latest_fixes = top_n_per_group(
        fixes.filter(fix_rejection_reason().isNull()),
        PAIR_COLUMNS,
        latest_first,
        1,
        "_place",
    )
    return latest_fixes.select(*PAIR_COLUMNS, *POSITION_COLUMNS, "fix_id")


def newest_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by `capture_id`, keeping the one with the highest `upload_id`."""
    return uploads.groupBy("capture_id").agg(
        F.max("upload_id").alias("upload_id"),
        *[max_by(name, "upload_id").alias(name) for name in UPLOADED_COLUMNS],
    )


def find_existing_captures(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored rows whose `capture_id` appears in `incoming`.

    IDs mostly increase, so few incoming IDs are at or below the stored maximum. Even for a large
    feed, those can usually be broadcast, which avoids shuffling the stored table.
    """
    max_stored_id = stored.agg(F.max("capture_id")).collect()[0][0]
    return matching(
        stored, incoming.filter(col("capture_id") <= max_stored_id).select("capture_id")
    )


def compute_upserts(captures: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Return the upserted capture row for each upload, with its change type in `change`.

    A capture keeps its position and `fix_id` only if its coordinate pair is unchanged. Rows include
    `MERGED_UPLOAD_ID_COLUMN` and `MODIFIED_COLUMN`; the latter is null for duplicate stored IDs.
    """
    rows_per_id = count("*").over(Window.partitionBy("capture_id"))
    stored = materialize(
        find_existing_captures(captures, latest_uploads).withColumn(
            "_copies", rows_per_id
        )
    )
    incoming = latest_uploads.select(
        "capture_id", struct("upload_id", *UPLOADED_COLUMNS).alias("_new")
    )
    is_unchanged = {
        name: col(name).eqNullSafe(col("_new")[name]) for name in UPLOADED_COLUMNS
    }
    same_pair = is_unchanged["easting"] & is_unchanged["northing"]
    change_type = (
        when(col("_copies").isNull(), INSERTED)
        .when(same_pair & is_unchanged["device_id"], UNCHANGED)
        .otherwise(CHANGED)
    )
    values = {name: col("_new")[name] for name in UPLOADED_COLUMNS}
    pair_dependent_columns = {*POSITION_COLUMNS, "fix_id"}.intersection(
        captures.columns
    )
    values |= {name: when(same_pair, col(name)) for name in pair_dependent_columns}
    metadata_columns = {
        MODIFIED_COLUMN: when(col("_copies").isNull(), True).when(
            col("_copies") == 1, ~same_pair
        ),
        MERGED_UPLOAD_ID_COLUMN: when(
            col("capture_id").isNotNull(), col("_new.upload_id")
        ),
    }
    return (
        incoming.join(broadcast_if_small(stored), "capture_id", "left")
        .withColumns({**values, **metadata_columns, "change": change_type})
        .select(*captures.columns, *metadata_columns, "change")
    )


def get_changed_captures(captures: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the existing captures that `upserts`, the output of `compute_upserts`, would change."""
    return matching(captures, _changed_ids(upserts))


def apply_upserts(captures: DataFrame, upserts: DataFrame) -> DataFrame:
    """Apply the output of `compute_upserts` to `captures`, joining only against changed IDs.

    Unchanged captures have `MODIFIED_COLUMN` set to false.
    """
    unchanged = captures.join(
        broadcast_if_small(_changed_ids(upserts)), "capture_id", "left_anti"
    )
    upserted = upserts.filter(col("change") != UNCHANGED).drop("change")
    flagged_unchanged = with_position_columns(unchanged).withColumn(
        MODIFIED_COLUMN, lit(False)
    )
    return upserted.unionByName(flagged_unchanged, allowMissingColumns=True)


def _changed_ids(upserts: DataFrame) -> DataFrame:
    return upserts.filter(col("change") == CHANGED).select("capture_id")
