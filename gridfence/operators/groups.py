"""Roll captures up to devices and groups: ownership, totals and the group report.

Captures are pre-aggregated per device before any join, so a skewed device or group contributes
only one row per task to each shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from gridfence.functions.boxes import BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS, on_grid
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

REPORT_COLUMNS = ["group_id", "group_name", "device_count", "capture_count"]
REPORT_ORDER = ["group_name", "group_id"]


def group_names(groups: DataFrame) -> DataFrame:
    """Select each `group_id` with its name aliased as `group_name`."""
    return groups.select("group_id", col("name").alias("group_name"))


def with_group_id(df: DataFrame, devices: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `group_id` of each row's device; an inner join drops rows of unknown devices."""
    return lookup_join(df, devices.select("device_id", "group_id"), ["device_id"], how)


def owned_devices(groups: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the devices whose group exists."""
    return lookup_join(devices, groups.select("group_id"), ["group_id"], "left_semi")


def devices_per_group(devices: DataFrame) -> DataFrame:
    """Return the `device_count` for each non-null `group_id` in `devices`."""
    return devices.groupBy("group_id").agg(count("*").alias("device_count")).dropna()


def count_by_device(captures: DataFrame, **conditions: Column) -> DataFrame:
    """Return the `capture_count` per `device_id`, plus a count for each named condition."""
    return captures.groupBy("device_id").agg(
        count("*").alias("capture_count"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def count_by_group(
    devices: DataFrame, captures: DataFrame, **conditions: Column
) -> DataFrame:
    """Return `device_count`, `idle_devices` and the sums of `count_by_device` per `group_id`.

    No captures are dropped: those of unknown devices are counted under a null `group_id`.
    """
    known_devices = devices.select("device_id", "group_id", lit(True).alias("_known"))
    return (
        known_devices.join(count_by_device(captures, **conditions), "device_id", "full")
        .groupBy("group_id")
        .agg(
            count("_known").alias("device_count"),
            count_if(col("capture_count").isNull()).alias("idle_devices"),
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ["capture_count", *conditions]
            ],
        )
    )


def join_group_counts(groups: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Return one row per group with its name and counts, filling missing counts with 0."""
    count_columns = [name for name in group_counts.columns if name != "group_id"]
    return (
        group_names(groups)
        .join(group_counts, "group_id", "left")
        .fillna(0, count_columns)
    )


def group_totals(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count every group's devices, idle devices and captures, defaulting to 0."""
    return join_group_counts(groups, count_by_group(devices, captures))


def box_report(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, box: BoundingBox
) -> DataFrame:
    """Return the groups with a capture in the box. Their totals are not filtered by the box."""
    matched_groups = count_by_group(devices, captures, inside=box.holds()).filter(
        col("inside") > 0
    )
    return group_names(groups).join(matched_groups, "group_id").select(*REPORT_COLUMNS)


def group_ids_in_box(
    devices: DataFrame, captures: DataFrame, box: BoundingBox
) -> DataFrame:
    """Return each distinct `group_id` of devices seen in the box. Only captures inside are read."""
    device_ids = captures.filter(box.holds()).select("device_id").distinct()
    return (
        devices.join(device_ids, "device_id", "left_semi")
        .select("group_id")
        .dropna()
        .distinct()
    )


def groups_in_box(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, box: BoundingBox
) -> DataFrame:
    """Return the groups with a capture in the box, without the cost of the report's totals."""
    group_ids = group_ids_in_box(devices, captures, box)
    return group_names(groups).join(group_ids, "group_id", "left_semi")


def captures_inside(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, box: BoundingBox
) -> DataFrame:
    """Return the captures in the box that belong to a group, with the group's id and name."""
    captures_in_box = captures.filter(box.holds()).select(
        "capture_id", "device_id", "latitude", "longitude"
    )
    device_groups = lookup_join(devices, group_names(groups), ["group_id"])
    return lookup_join(captures_in_box, device_groups, ["device_id"]).select(
        "capture_id", "device_id", "group_id", "group_name", "latitude", "longitude"
    )


def pairs_by_group(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return the `capture_count` per existing group and distinct on-grid pair."""
    device_pair_counts = materialize(
        captures.filter(on_grid()).groupBy("device_id", *PAIR_COLUMNS).count()
    )
    return (
        with_group_id(device_pair_counts, owned_devices(groups, devices))
        .groupBy("group_id", *PAIR_COLUMNS)
        .agg(F.sum("count").alias("capture_count"))
    )


def capture_state(box: BoundingBox) -> Column:
    """Build a struct of the capture fields that affect the report. Newer versions sort higher."""
    return struct(
        "upload_id", "device_id", box.holds().eqNullSafe(True).alias("inside")
    )


def net_changes_by_device(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each device's `capture_count` and `inside_captures` deltas from capture changes.

    Each change has two `capture_state` columns: `before` (null for a new capture) and `after`.
    """
    signed_states = [
        struct(f"{state}.device_id", f"{state}.inside", lit(sign).alias("sign"))
        for state, sign in (("before", -1), ("after", 1))
    ]
    return (
        changes.select(*extra_keys, inline(array(*signed_states)))
        .filter(col("device_id").isNotNull())
        .groupBy("device_id", *extra_keys)
        .agg(
            F.sum("sign").alias("capture_count"),
            F.sum(col("sign") * col("inside").cast("int")).alias("inside_captures"),
        )
    )
