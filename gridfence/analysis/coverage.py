"""Spatial distribution of captures and missing positions across the grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from gridfence.functions.grid import (
    PAIR_COLUMNS,
    SQUARE_COLUMNS,
    cell_code,
    snap_to_grid,
    decode_pair,
    on_grid,
    encode_pair,
    square_origin,
    squared_distance,
)
from gridfence.functions.positions import has_finite_position, is_position_missing
from gridfence.operators.sequence import top_n_per_group
from gridfence.sources.scratch import materialize

CELL_SIZES_M = [1_000, 10_000, 100_000]

_CELL_COLUMNS = ["cell_m", "cell_easting", "cell_northing"]


def density_grid(captures: DataFrame) -> DataFrame:
    """Return exact counts of captures, missing positions, pairs and devices per cell of each size.

    Both distinct counts are pre-aggregated at the finest resolution before exploding to all sizes.
    """
    on_grid_captures = captures.filter(on_grid())
    finest_cell = [
        snap_to_grid(axis, CELL_SIZES_M[0]).alias(axis) for axis in PAIR_COLUMNS
    ]
    sums = [
        F.sum(name).alias(name)
        for name in ("capture_count", "missing_captures", "pair_count")
    ]
    per_pair = on_grid_captures.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("capture_count"),
        count_if(is_position_missing()).alias("missing_captures"),
        lit(1).alias("pair_count"),
    )
    totals = (
        _explode_cell_sizes(per_pair.groupBy(*finest_cell).agg(*sums))
        .groupBy(*_CELL_COLUMNS)
        .agg(*sums)
    )
    device_counts = (
        _explode_cell_sizes(
            on_grid_captures.select(*finest_cell, "device_id").distinct()
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(count_distinct("device_id").alias("device_count"))
    )
    return totals.join(device_counts, _CELL_COLUMNS)


def nearest_known_pairs(captures: DataFrame, radius_m: int = 10) -> DataFrame:
    """For each pair with no finite position, find the nearest pair within `radius_m` that has one.

    The search circle overlaps at most four cells and coordinates are whole metres, so the number
    of candidates per pair is bounded by the area of those cells, regardless of density.
    """
    cell_size_m = 2 * radius_m + 1
    pairs = materialize(
        captures.filter(on_grid())
        .groupBy(*PAIR_COLUMNS)
        .agg(bool_or(has_finite_position()).alias("known"))
    )
    known_pairs = pairs.filter("known").select(
        cell_code(cell_size_m).alias("near_cell"), struct(*PAIR_COLUMNS).alias("near")
    )
    probes = pairs.filter(~col("known"))
    for axis in PAIR_COLUMNS:
        cell_range = [
            floor((col(axis) + offset) / cell_size_m)
            for offset in (-radius_m, radius_m)
        ]
        probes = probes.withColumn(f"cell_{axis}", explode(sequence(*cell_range)))
    in_cell = encode_pair(col("cell_easting"), col("cell_northing")) == col("near_cell")
    distance_sq = squared_distance(struct(*PAIR_COLUMNS), col("near"))
    near_easting, near_northing = (col("near")[axis] for axis in PAIR_COLUMNS)
    # Order by distance, easting, then northing. A single numeric key avoids a sort-based aggregate.
    sort_key = (distance_sq * cell_size_m + near_easting) * cell_size_m + near_northing
    return (
        probes.join(known_pairs, in_cell & (distance_sq <= radius_m**2), "left")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            decode_pair(
                min_by(encode_pair(near_easting, near_northing), sort_key)
            ).alias("near")
        )
        .select(
            *PAIR_COLUMNS,
            near_easting.alias("near_easting"),
            near_northing.alias("near_northing"),
            sqrt(distance_sq).alias("distance_m"),
        )
    )


def spot_check_sample(
    captures: DataFrame, per_square: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of the distinct pairs in each 100 km square.

    Pairs are ranked by a seeded hash, so row order and duplicates don't affect the sample.
    """
    pairs = (
        captures.filter(on_grid())
        .select(*PAIR_COLUMNS)
        .distinct()
        .select(*square_origin(), *PAIR_COLUMNS)
    )
    pair_counts = pairs.groupBy(*SQUARE_COLUMNS).agg(count("*").alias("square_pairs"))
    pair_hash = xxhash64(lit(seed), *PAIR_COLUMNS)
    sample = top_n_per_group(
        pairs, SQUARE_COLUMNS, [pair_hash, *PAIR_COLUMNS], per_square, "draw_no"
    )
    return sample.join(pair_counts, SQUARE_COLUMNS).select(
        *SQUARE_COLUMNS, "draw_no", *PAIR_COLUMNS, "square_pairs"
    )


def _explode_cell_sizes(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("cell_m", explode(lit(CELL_SIZES_M)))
    return exploded.withColumns(
        {f"cell_{axis}": snap_to_grid(axis, col("cell_m")) for axis in PAIR_COLUMNS}
    )
