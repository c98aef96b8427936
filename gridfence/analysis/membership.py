"""Explain which groups appear in a bounding box's report, and how sensitive that result is."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridfence.converters.base import (
    Converter,
    convert_pairs,
    local_converter,
    succeeded,
)
from gridfence.functions.boxes import BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS, is_position_missing
from gridfence.operators.groups import join_group_counts, group_names, count_by_group
from gridfence.operators.pending import distinct_pending_pairs
from gridfence.operators.updates import PositionUpdates
from gridfence.sources.scratch import materialize


def report_status(
    groups: DataFrame, devices: DataFrame, captures: DataFrame, box: BoundingBox
) -> DataFrame:
    """Classify each group as 'listed', 'undecided' (missing positions), 'elsewhere' or 'unused'."""
    group_counts = count_by_group(
        devices,
        captures,
        inside_captures=box.holds(),
        outside_captures=~is_position_missing() & ~box.holds(),
        missing_captures=is_position_missing(),
    )
    status = (
        when(col("inside_captures") > 0, "listed")
        .when(col("missing_captures") > 0, "undecided")
        .when(col("outside_captures") > 0, "elsewhere")
        .otherwise("unused")
    )
    count_columns = ["inside_captures", "outside_captures", "missing_captures"]
    return join_group_counts(groups, group_counts).select(
        "group_id", status.alias("status"), *count_columns
    )


def borderline_groups(
    groups: DataFrame,
    devices: DataFrame,
    captures: DataFrame,
    box: BoundingBox,
    margin_degrees: float = 0.001,
) -> DataFrame:
    """Find groups with captures within the margin of the box's boundary but none further inside."""
    group_counts = count_by_group(
        devices,
        captures.filter(box.widened(margin_degrees).holds()),
        inside_captures=box.holds(),
        well_inside=box.widened(-margin_degrees).holds(),
    )
    return (
        group_counts.filter((col("capture_count") > 0) & (col("well_inside") == 0))
        .join(groups, "group_id", "left_semi")
        .select(
            "group_id",
            col("capture_count").alias("near_captures"),
            "inside_captures",
            (col("inside_captures") > 0).alias("listed"),
        )
    )


def changes_from_enrichment(
    groups: DataFrame,
    devices: DataFrame,
    captures: DataFrame,
    box: BoundingBox,
    converter: Converter = local_converter,
) -> DataFrame:
    """Return the groups that the next enrichment run would add to or remove from the report."""
    converted = convert_pairs(distinct_pending_pairs(captures), converter).filter(
        succeeded()
    )
    updates = PositionUpdates(
        materialize(converted.select(*PAIR_COLUMNS, *POSITION_COLUMNS))
    )
    enriched = updates.write_to(captures.withColumn("was_inside", box.holds()))
    group_counts = count_by_group(
        devices, enriched, inside_before=col("was_inside"), inside_after=box.holds()
    )
    absent_before = col("inside_before") == 0
    absent_after = col("inside_after") == 0
    change_type = when(absent_before, "entered").otherwise("left").alias("movement")
    return (
        group_names(groups)
        .join(group_counts.filter(absent_before != absent_after), "group_id")
        .select("group_id", "group_name", change_type, "inside_before", "inside_after")
    )
