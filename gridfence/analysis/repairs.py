"""Suggest and preview corrections for captures that enrichment can't fix automatically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from gridfence.functions.grid import (
    MAX_NORTHING,
    PAIR_COLUMNS,
    decode_pair,
    on_grid,
    encode_pair,
    pair_struct,
    squared_distance,
)
from gridfence.functions.positions import POSITION_COLUMNS, great_circle_m
from gridfence.functions.projection import with_wgs84
from gridfence.operators.sequence import with_row_numbers
from gridfence.operators.updates import fix_rejection_reason, get_latest_valid_fixes

_NO_CODE = -1


def pair_repairs(captures: DataFrame, rest_m: int = 50) -> DataFrame:
    """Suggest a corrected coordinate pair for each off-grid capture that has a device id.

    These captures fail every enrichment run, so they block a strict report indefinitely. Repairs
    are inferred from the device's previous and next captures. `repair` is 'swapped' or 'negated'
    if reversing that error puts the pair within `rest_m` of either neighbour, 'at_rest' if the
    neighbours are within `rest_m` of each other, and 'none' otherwise.
    """
    device_captures = captures.select("capture_id", "device_id", *PAIR_COLUMNS).dropna(
        subset="device_id"
    )
    pair_code = when(on_grid(), encode_pair(*map(col, PAIR_COLUMNS))).otherwise(
        _NO_CODE
    )
    off_grid = with_row_numbers(
        device_captures, ["device_id"], ["capture_id"], adjacent=pair_code
    ).filter(~on_grid())
    neighbours = {
        name: when(col(name) != _NO_CODE, decode_pair(col(name)))
        for name in ("previous", "next")
    }
    easting, northing = (
        when(col(axis).between(-MAX_NORTHING, MAX_NORTHING), col(axis))
        for axis in PAIR_COLUMNS
    )
    corrected_pairs = {
        "swapped": pair_struct(northing, easting),
        "negated": pair_struct(F.abs(easting), F.abs(northing)),
    }

    def is_near(left_column: str, right_column: str) -> Column:
        return squared_distance(col(left_column), col(right_column)) <= rest_m**2

    def build_repair(repair_type: str, pair_column: str) -> Column:
        return struct(lit(repair_type).alias("repair"), col(pair_column).alias("pair"))

    best_repair = coalesce(
        *[
            when(
                is_near(repair, "previous") | is_near(repair, "next"),
                build_repair(repair, repair),
            )
            for repair in corrected_pairs
        ],
        when(is_near("previous", "next"), build_repair("at_rest", "previous")),
    )
    return (
        off_grid.withColumns(neighbours | corrected_pairs)
        .withColumn("best", best_repair)
        .select(
            *device_captures.columns,
            coalesce("best.repair", lit("none")).alias("repair"),
            *[
                col("best.pair")[axis].alias(f"repaired_{axis}")
                for axis in PAIR_COLUMNS
            ],
        )
    )


def fix_preview(captures: DataFrame, fixes: DataFrame) -> DataFrame:
    """Dry-run manual fixes so that mistakes are caught before they overwrite captures.

    `verdict` is the fix's rejection reason, 'superseded' (by a later fix), 'no_captures' or
    'applies'. `offset_m` is the distance between a valid fix and the local conversion of its pair.
    """
    capture_counts = captures.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("capture_count")
    )
    latest_fixes = get_latest_valid_fixes(fixes).join(
        capture_counts, PAIR_COLUMNS, "left"
    )
    affected_counts = latest_fixes.select(
        "fix_id", zeroifnull("capture_count").alias("reach")
    )
    status = coalesce(
        "problem",
        when(col("reach").isNull(), "superseded")
        .when(col("reach") == 0, "no_captures")
        .otherwise("applies"),
    )
    fix_position = when(fix_rejection_reason().isNull(), struct(*POSITION_COLUMNS))
    checked_fixes = fixes.select(
        "fix_id",
        *PAIR_COLUMNS,
        fix_rejection_reason().alias("problem"),
        fix_position.alias("given"),
    )
    return with_wgs84(checked_fixes.join(affected_counts, "fix_id", "left")).select(
        "fix_id",
        status.alias("verdict"),
        zeroifnull("reach").alias("captures_updated"),
        great_circle_m(col("given"), struct(*POSITION_COLUMNS)).alias("offset_m"),
    )
