"""Prune scans of a large table to the ranges that can contain a given set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

_MAX_BLOCKS = 4096
_MAX_RANGES = 64
_BLOCK_BITS_STEP = 6

Ranges = list[tuple[int, int]]


def compute_covering_ranges(
    df: DataFrame, column: str | Column, block_bits: int = 0
) -> Ranges:
    """Return a few inclusive ranges that together cover every value of an integer expression.

    Values are collected in blocks of 2 ** `block_bits`, or larger if there are too many blocks.
    The blocks are then merged into ranges, split only at the widest gaps.
    """
    while True:
        distinct_blocks = (
            df.select(shiftright(column, block_bits).alias("block")).dropna().distinct()
        )
        blocks = [
            block for (block,) in distinct_blocks.orderBy("block").take(_MAX_BLOCKS + 1)
        ]
        if len(blocks) <= _MAX_BLOCKS:
            break
        block_bits += _BLOCK_BITS_STEP
    gaps = sorted((b - a, a, b) for a, b in zip(blocks, blocks[1:]) if b - a > 1)
    bounds = [bound for _, *gap in gaps[1 - _MAX_RANGES :] for bound in gap]
    bounds = sorted(blocks[:1] + bounds + blocks[-1:])
    return [
        (a << block_bits, (b + 1 << block_bits) - 1)
        for a, b in zip(bounds[::2], bounds[1::2])
    ]


def overlaps_ranges(
    ranges: Ranges, column: str, end_column: str | None = None
) -> Column:
    """Return whether `column`, or the interval from it to `end_column`, overlaps any range.

    The predicate is pushed down to the scan, which skips files and pages using their statistics.
    """
    predicates = [
        f"{end_column or column} >= {low} AND {column} <= {high}"
        for low, high in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter that matches every stored row whose id is in `df`, and possibly others."""
    return overlaps_ranges(compute_covering_ranges(df, column, block_bits=8), column)
