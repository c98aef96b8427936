"""Match positions against a short list of bounding boxes using column expressions, without a join.

The box edges split each axis into bands. Each band lies within a fixed set of boxes, stored as a
bitset. The boxes that contain a position are the intersection of the bitsets of its two bands.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, lit, when

from gridfence.functions.barrier import pushdown_barrier
from gridfence.functions.boxes import BoundingBox

_WORD_BITS = 63


def with_containing_boxes(df: DataFrame, boxes: Sequence[BoundingBox]) -> DataFrame:
    """Add the number (`box_count`) and lowest index (`first_box`) of boxes containing each position."""
    offsets = range(0, len(boxes) + 1, _WORD_BITS)
    with_bitsets = _with_span_bitset(
        df, "latitude", [(box.south, box.north) for box in boxes], offsets
    )
    with_bitsets = _with_span_bitset(
        with_bitsets, "longitude", [(box.west, box.east) for box in boxes], offsets
    )
    words = [f"(_latitude_set[{i}] & _longitude_set[{i}])" for i in range(len(offsets))]
    count_sql = " + ".join(f"bit_count({word})" for word in words)
    lowest_bit_sql = " ".join(
        f"WHEN {word} > 0 THEN {offset} + bit_count(({word} & -{word}) - 1)"
        for offset, word in zip(offsets, words)
    )
    match_columns = pushdown_barrier(
        box_count=expr(f"coalesce({count_sql}, 0L)"),
        first_box=expr(f"CASE {lowest_bit_sql} END"),
    )
    return with_bitsets.select(*df.columns, match_columns)


def array_literal(items: list, item_type: str) -> Column:
    """Build a large array from a single literal; `lit` would create one expression per item."""
    return from_json(lit(json.dumps(items)), f"array<{item_type}>")


def _with_span_bitset(
    df: DataFrame, axis: str, spans: list[tuple[float, float]], offsets: range
) -> DataFrame:
    """Add the bitset of spans that contain each row's value, using a binary search for its band."""
    edges = {
        edge for low, high in spans for edge in (low, math.nextafter(high, math.inf))
    }
    # Spark sorts NaN above infinity, so it gets the last band, which is outside every span.
    band_starts = [*sorted(edges | {-math.inf}), math.nan]
    bitsets = [
        sum(
            1 << index
            for index, (low, high) in enumerate(spans)
            if low <= start <= high
        )
        for start in band_starts
    ]
    bitset_words = [
        [(bits >> offset) % 2**_WORD_BITS for offset in offsets] for bits in bitsets
    ]
    value = col(axis)
    band = col("_band")
    starts_array = array_literal(band_starts, "double")
    df = df.withColumn("_band", when(value.isNotNull(), 0))
    for power in reversed(range(len(band_starts).bit_length())):
        candidate = band + 2**power
        should_advance = get(starts_array, candidate) <= value
        df = df.withColumn("_band", when(should_advance, candidate).otherwise(band))
    return df.withColumn(
        f"_{axis}_set", get(array_literal(bitset_words, "array<bigint>"), band)
    )
