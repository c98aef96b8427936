"""Queries over many bounding boxes at once, each computed in one pass over the captures."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit, min_by, when, zeroifnull

from gridfence.functions.boxes import BoundingBox
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.operators.bands import array_literal, with_containing_boxes
from gridfence.operators.fences import (
    BOUNDS,
    VALID,
    fence_status,
    join_fences,
    valid_fences,
)
from gridfence.operators.groups import REPORT_COLUMNS, group_names, count_by_group
from gridfence.operators.sequence import top_n_per_group
from gridfence.operators.skew import lookup_join
from gridfence.session import MAX_INLINE_FENCES
from gridfence.sources.scratch import materialize


def fence_usage(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, fences: DataFrame
) -> DataFrame:
    """Return each fence's status and, if valid, its capture, device and group counts."""
    count_columns = ["captures_inside", "devices_inside", "groups_inside"]
    usage = (
        _counts_by_fence_and_group(devices, captures, fences)
        .join(
            groups.select("group_id", lit(1).alias("groups_inside")), "group_id", "left"
        )
        .groupBy("fence_id")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    is_valid = col("status") == VALID
    return (
        fences.select("fence_id", fence_status().alias("status"))
        .join(usage, "fence_id", "left")
        .withColumns({name: when(is_valid, zeroifnull(name)) for name in count_columns})
    )


def groups_by_fence(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, fences: DataFrame
) -> DataFrame:
    """Build the group report for every valid fence, with each group's `captures_inside` count."""
    totals = group_names(groups).join(count_by_group(devices, captures), "group_id")
    return (
        _counts_by_fence_and_group(devices, captures, fences)
        .join(totals, "group_id")
        .select("fence_id", *REPORT_COLUMNS, "captures_inside")
    )


def busiest_groups(
    groups: DataFrame,
    devices: DataFrame,
    captures: DataFrame,
    fences: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Return each fence's top groups by captures inside, with that share of each group's total."""
    fence_groups = groups_by_fence(groups, devices, captures, fences)
    ranked = top_n_per_group(
        fence_groups,
        ["fence_id"],
        [desc("captures_inside"), "group_id"],
        count,
        "rank_no",
    )
    inside_share = col("captures_inside") / col("capture_count")
    return ranked.select(
        "fence_id",
        "rank_no",
        "group_id",
        "captures_inside",
        inside_share.alias("inside_share"),
    )


def tag_with_smallest_fence(captures: DataFrame, fences: DataFrame) -> DataFrame:
    """Tag each capture with its smallest containing fence and the number of containing fences.

    Small fence sets are inlined in the query plan to avoid shuffling captures; larger ones are joined.
    """
    positions = captures.select("capture_id", *POSITION_COLUMNS)
    max_inline = MAX_INLINE_FENCES.get(captures.sparkSession)
    fence_rows = (
        valid_fences(fences)
        .orderBy(_fence_area_sort_key())
        .select("fence_id", *BOUNDS)
        .take(max_inline + 1)
    )
    can_inline = len(fence_rows) <= max_inline
    tagged = (
        _tag_by_expression(positions, fence_rows)
        if can_inline
        else _tag_by_join(positions, fences)
    )
    fence_names = fences.select("fence_id", col("name").alias("fence_name"))
    return lookup_join(tagged, fence_names, ["fence_id"], "left").select(
        "capture_id",
        "fence_id",
        "fence_name",
        zeroifnull("fence_count").alias("fence_count"),
    )


def _fence_area_sort_key() -> Column:
    return expr("struct((north - south) * (east - west), fence_id)")


def _tag_by_expression(positions: DataFrame, fences_by_area: list[Row]) -> DataFrame:
    boxes = [BoundingBox(*bounds) for _, *bounds in fences_by_area]
    fence_ids = array_literal([fence.fence_id for fence in fences_by_area], "bigint")
    return with_containing_boxes(positions, boxes).select(
        "capture_id",
        get(fence_ids, "first_box").alias("fence_id"),
        col("box_count").alias("fence_count"),
    )


def _tag_by_join(positions: DataFrame, fences: DataFrame) -> DataFrame:
    smallest_fence_id = min_by("fence_id", _fence_area_sort_key()).alias("fence_id")
    position_tags = (
        join_fences(positions.select(*POSITION_COLUMNS).distinct(), fences)
        .groupBy(*POSITION_COLUMNS)
        .agg(smallest_fence_id, F.count("*").alias("fence_count"))
    )
    return lookup_join(positions, materialize(position_tags), POSITION_COLUMNS, "left")


def _counts_by_fence_and_group(
    devices: DataFrame, captures: DataFrame, fences: DataFrame
) -> DataFrame:
    """Count captures and known devices per fence and `group_id`, which is null for orphans.

    Captures are pre-aggregated, so the device join sees at most one row per device and fence.
    """
    known_devices = devices.select("device_id", "group_id", lit(True).alias("known"))
    return (
        join_fences(captures.select("device_id", *POSITION_COLUMNS), fences)
        .groupBy("fence_id", "device_id")
        .count()
        .join(known_devices, "device_id", "left")
        .groupBy("fence_id", "group_id")
        .agg(
            F.sum("count").alias("captures_inside"),
            F.count("known").alias("devices_inside"),
        )
    )
