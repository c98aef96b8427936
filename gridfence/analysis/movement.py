"""Trajectory analysis over each device's captures, ordered by capture id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sqrt, struct

from gridfence.functions.grid import (
    PAIR_COLUMNS,
    decode_pair,
    on_grid,
    encode_pair,
    squared_distance,
)
from gridfence.operators.sequence import with_run_numbers, with_row_numbers


def strays(captures: DataFrame, jump_m: int = 1000, rest_m: int = 50) -> DataFrame:
    """Find outliers: captures over `jump_m` from both neighbours, which are at most `rest_m` apart."""
    is_stationary = (
        squared_distance(_decode_pair_column("previous"), _decode_pair_column("next"))
        <= rest_m**2
    )
    return (
        _build_device_tracks(captures)
        .filter(
            is_stationary
            & _exceeds_distance("previous", jump_m)
            & _exceeds_distance("next", jump_m)
        )
        .select(
            "capture_id",
            "device_id",
            *PAIR_COLUMNS,
            sqrt(
                squared_distance(struct(*PAIR_COLUMNS), _decode_pair_column("previous"))
            ).alias("jump_m"),
        )
    )


def stays(captures: DataFrame, step_m: int = 5) -> DataFrame:
    """Sessionize each device's captures into stays, splitting on steps longer than `step_m`."""
    has_moved = _exceeds_distance("previous", step_m)
    first_pair = decode_pair(min_by("code", "capture_id"))
    return (
        with_run_numbers(
            _encode_captures(captures),
            ["device_id"],
            ["capture_id"],
            col("code"),
            has_moved,
        )
        .groupBy("device_id", col("run_no").alias("stay_no"))
        .agg(
            F.min("capture_id").alias("first_capture_id"),
            F.max("capture_id").alias("last_capture_id"),
            count("*").alias("capture_count"),
            *[first_pair[axis].alias(axis) for axis in PAIR_COLUMNS],
        )
    )


def _encode_captures(captures: DataFrame) -> DataFrame:
    """Select on-grid captures with a device id, encoding each pair as a single `code` column."""
    valid_captures = captures.filter(col("device_id").isNotNull() & on_grid())
    return valid_captures.select(
        "device_id", "capture_id", encode_pair(*map(col, PAIR_COLUMNS)).alias("code")
    )


def _build_device_tracks(captures: DataFrame) -> DataFrame:
    """Order each device's on-grid captures and add the previous and next encoded pairs."""
    ordered = with_row_numbers(
        _encode_captures(captures), ["device_id"], ["capture_id"], adjacent=col("code")
    )
    return ordered.withColumns(
        {axis: _decode_pair_column("code")[axis] for axis in PAIR_COLUMNS}
    )


def _decode_pair_column(column_name: str) -> Column:
    return decode_pair(col(column_name))


def _exceeds_distance(neighbour_column: str, threshold_m: int) -> Column:
    return (
        squared_distance(
            _decode_pair_column("code"), _decode_pair_column(neighbour_column)
        )
        > threshold_m**2
    )
