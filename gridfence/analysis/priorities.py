"""Prioritize pair lookups, since the rate-limited service converts under a million per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    sequence,
)

from gridfence.functions.boxes import BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS, has_pair, on_grid
from gridfence.functions.projection import with_wgs84
from gridfence.operators.groups import group_ids_in_box, owned_devices, with_group_id
from gridfence.operators.pending import missing_captures
from gridfence.sources.scratch import materialize


def lookup_budget(captures: DataFrame, pairs_per_second: float = 10) -> DataFrame:
    """Estimate lookup hours and captures enriched at each threshold of pending captures per pair.

    Returns one row per power-of-two threshold, `min_captures`, up to the largest per-pair count.
    """
    per_pair = (
        missing_captures(captures).filter(has_pair()).groupBy(*PAIR_COLUMNS).count()
    )
    log2_histogram = per_pair.groupBy((length(F.bin("count")) - 1).alias("band")).agg(
        count("*").alias("pairs"), F.sum("count").alias("captures")
    )
    return (
        log2_histogram.withColumn("reached", explode(sequence(lit(0), "band")))
        .groupBy(expr("shiftleft(1L, reached)").alias("min_captures"))
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum("captures").alias("captures_filled"),
        )
        .withColumn("hours_needed", col("pair_count") / (3600 * pairs_per_second))
    )


def deciding_pairs(
    groups: DataFrame,
    devices: DataFrame,
    captures: DataFrame,
    box: BoundingBox,
    margin_degrees: float = 0.001,
) -> DataFrame:
    """Find pending pairs whose conversion could add an unlisted group to the report.

    The local converter gives an approximate position, and the margin allows for small differences
    from the service's result.
    """
    listed_groups = group_ids_in_box(devices, captures, box)
    unlisted_groups = materialize(
        groups.select("group_id").join(listed_groups, "group_id", "left_anti")
    )
    pending = (
        missing_captures(captures)
        .filter(on_grid())
        .groupBy("device_id", *PAIR_COLUMNS)
        .count()
    )
    pending_near_box = materialize(
        with_wgs84(pending).filter(box.widened(margin_degrees).holds())
    )
    return (
        with_group_id(pending_near_box, owned_devices(unlisted_groups, devices))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count_distinct("group_id").alias("groups_waiting"),
            F.sum("count").alias("captures_waiting"),
        )
    )
