"""Connected-component clustering of nearby coordinate pairs and of groups that share a pair."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
)

from gridfence.functions.barrier import pushdown_barrier
from gridfence.functions.grid import (
    PAIR_COLUMNS,
    cell_code,
    decode_pair,
    on_grid,
    encode_pair,
    squared_distance,
)
from gridfence.operators.components import connected_components
from gridfence.operators.groups import pairs_by_group
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

_BLOCK_CELLS = 6


def sites(captures: DataFrame, reach_m: int = 50) -> DataFrame:
    """Assign each distinct pair to a site by single-linkage clustering within `reach_m`.

    The grid is split into cells small enough that all pairs in a cell are connected. Cells are the
    graph nodes, so graph size scales with area covered rather than density. A cell's pairs fit in
    one row because coordinates are whole metres: at most 1,296 for the default `reach_m`.
    """
    cell_size_m = math.floor(reach_m / math.sqrt(2)) + 1
    cells = materialize(
        captures.filter(on_grid())
        .groupBy(*PAIR_COLUMNS)
        .count()
        .groupBy(cell_code(cell_size_m).alias("node"))
        .agg(
            collect_list(struct(*PAIR_COLUMNS)).alias("pairs"),
            struct(*[F.min(axis).alias(axis) for axis in PAIR_COLUMNS]).alias("low"),
            struct(*[F.max(axis).alias(axis) for axis in PAIR_COLUMNS]).alias("high"),
            F.min(encode_pair(*map(col, PAIR_COLUMNS))).alias("first_pair"),
            F.sum("count").alias("capture_count"),
        )
    )
    labelled_cells = _with_component(
        cells, _adjacent_cell_edges(cells, _BLOCK_CELLS * cell_size_m, reach_m)
    )
    site_totals = materialize(
        labelled_cells.groupBy("component").agg(
            F.min("first_pair").alias("site"),
            F.sum(size("pairs")).alias("site_pairs"),
            F.sum("capture_count").alias("site_captures"),
        )
    )
    site = decode_pair(col("site"))
    return lookup_join(
        labelled_cells.select("component", "pairs"), site_totals, ["component"]
    ).select(
        inline("pairs"),
        *[site[axis].alias(f"site_{axis}") for axis in PAIR_COLUMNS],
        "site_pairs",
        "site_captures",
    )


def clusters_by_shared_marks(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Assign each group to a cluster of groups transitively connected by identical pairs.

    The placeholder (0, 0) is excluded. Each group at a coordinate pair is linked to the lowest
    group id at that pair, which connects them all with one edge per group.
    """
    nonzero_captures = captures.filter((col("easting") != 0) | (col("northing") != 0))
    group_pairs = materialize(
        pairs_by_group(groups, devices, nonzero_captures).select(
            "group_id", *PAIR_COLUMNS
        )
    )
    shared_pairs = materialize(
        group_pairs.groupBy(*PAIR_COLUMNS)
        .agg(F.min("group_id").alias("b"), count("*").alias("groups"))
        .filter(col("groups") > 1)
        .drop("groups")
    )
    edges = lookup_join(
        group_pairs.withColumnRenamed("group_id", "a"), shared_pairs, PAIR_COLUMNS
    ).filter("a != b")
    labelled_groups = _with_component(
        groups.select(col("group_id").alias("node")), edges
    )
    cluster_totals = materialize(
        labelled_groups.groupBy("component").agg(
            F.min("node").alias("cluster_id"), count("*").alias("cluster_groups")
        )
    )
    return lookup_join(labelled_groups, cluster_totals, ["component"]).select(
        col("node").alias("group_id"), "cluster_id", "cluster_groups"
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected `component`; an isolated node is its own component."""
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _adjacent_cell_edges(
    cells: DataFrame, block_size_m: int, reach_m: int
) -> DataFrame:
    """Return one edge for any two cells that contain pairs within `reach_m` of each other.

    The join key is a block spanning a fixed number of cells. Each left cell is replicated to every
    block within `reach_m`, except westwards, where the other cell's replication covers the match.
    """
    geometry = struct("pairs", "low", "high")
    left, right = col("here"), col("there")

    def explode_blocks(axis: str, lower_margin_m: int) -> Column:
        bounds = (left["low"][axis] - lower_margin_m, left["high"][axis] + reach_m)
        return explode(sequence(*[floor(bound / block_size_m) for bound in bounds]))

    left_cells = (
        cells.select(col("node").alias("a"), geometry.alias("here"))
        .withColumn("easting", explode_blocks("easting", 0))
        .withColumn("northing", explode_blocks("northing", reach_m))
    )
    block_columns = [
        floor(col("low")[axis] / block_size_m).alias(axis) for axis in PAIR_COLUMNS
    ]
    right_cells = cells.select(
        col("node").alias("b"), geometry.alias("there"), *block_columns
    )
    return (
        left_cells.join(right_cells, PAIR_COLUMNS)
        .filter((col("a") < col("b")) & _extents_within_distance(left, right, reach_m))
        .select(
            "a",
            "b",
            pushdown_barrier(
                ours=_pairs_near_cell(left, right, reach_m),
                theirs=_pairs_near_cell(right, left, reach_m),
            ),
        )
        .filter(
            exists(
                "ours",
                lambda left_pair: exists(
                    "theirs",
                    lambda right_pair: squared_distance(left_pair, right_pair)
                    <= reach_m**2,
                ),
            )
        )
    )


def _pairs_near_cell(cell: Column, other: Column, reach_m: int) -> Column:
    """Filter a cell's pairs to those within `reach_m` of the other cell's bounding box."""

    def is_near(pair: Column) -> Column:
        return _extents_within_distance(
            struct(pair.alias("low"), pair.alias("high")), other, reach_m
        )

    return F.filter(cell["pairs"], is_near)


def _extents_within_distance(left: Column, right: Column, reach_m: int) -> Column:
    """Check whether two bounding boxes (`low` and `high` corners) are at most `reach_m` apart."""
    dx, dy = (
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0),
        )
        for axis in PAIR_COLUMNS
    )
    return dx * dx + dy * dy <= reach_m**2
