"""Predict the group that owns a device from the other devices used in the same locations.

Every grid cell that a device visited, at two resolutions, votes for the group with the most other
devices there, weighted by that device count. A device's own label is excluded from every count,
so the accuracy on labelled devices is a leave-one-out estimate without label leakage.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from gridfence.functions.grid import cell_code, on_grid
from gridfence.operators.groups import owned_devices, with_group_id
from gridfence.operators.sequence import top_n_per_group
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

log = logging.getLogger(__name__)

_CELL_SIZES_M = (250, 1_000)
_CELL_KEYS = ["cell_m", "cell"]


def suggest_groups(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return each known device with an on-grid capture, its group if it exists, and the prediction."""
    labels = devices.select("device_id").join(
        owned_devices(groups, devices), "device_id", "left"
    )
    cells = [
        struct(lit(size).alias("cell_m"), cell_code(size).alias("cell"))
        for size in _CELL_SIZES_M
    ]
    device_cells = (
        captures.filter(on_grid()).select("device_id", inline(array(*cells))).distinct()
    )
    visits = materialize(with_group_id(materialize(device_cells), labels))
    top_vote = min_by("vote", struct(-col("weight"), "vote"))
    predictions = materialize(
        _with_leave_one_out_votes(visits)
        .groupBy("device_id", "group_id", "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("device_id", "group_id")
        .agg(top_vote.alias("predicted_group_id"))
    )
    log.info("accuracy on labelled devices: %s", accuracy(predictions))
    return predictions


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled devices whose group was predicted correctly."""
    is_correct = col("predicted_group_id").eqNullSafe(col("group_id")).cast("double")
    return (
        predictions.filter(col("group_id").isNotNull())
        .agg(avg(is_correct))
        .collect()[0][0]
    )


def _with_leave_one_out_votes(visits: DataFrame) -> DataFrame:
    """Return each visit's cell `vote` and `weight`, which is 0 with no other labelled device there.

    Excluding one device from a cell can only promote the runner-up, so the top two groups
    determine every vote exactly, however many groups use the cell.
    """
    group_counts = (
        visits.filter(col("group_id").isNotNull())
        .groupBy(*_CELL_KEYS, "group_id")
        .count()
    )
    top_groups = top_n_per_group(
        group_counts, _CELL_KEYS, [desc("count"), "group_id"], 2, "place"
    )
    top_two_by_cell = materialize(
        top_groups.groupBy(*_CELL_KEYS).agg(
            *[
                F.max(when(col("place") == rank, col(name))).alias(f"{name}_{rank}")
                for rank in (1, 2)
                for name in ("group_id", "count")
            ]
        )
    )
    first_group = col("group_id_1")
    second_group = col("group_id_2")
    first_count, second_count = (
        zeroifnull(count) - (group == col("group_id")).eqNullSafe(True).cast("int")
        for group, count in ((first_group, "count_1"), (second_group, "count_2"))
    )
    second_wins = (second_count > first_count) | (
        (second_count == first_count) & (second_group < first_group)
    )
    weight = greatest(first_count, second_count)
    vote = (
        when(weight == 0, None).when(second_wins, second_group).otherwise(first_group)
    )
    return lookup_join(visits, top_two_by_cell, _CELL_KEYS, "left").select(
        "device_id", "group_id", vote.alias("vote"), weight.alias("weight")
    )
