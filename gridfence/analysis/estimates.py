"""Data profiling with bounded-size sketches, avoiding the full shuffle of an exact aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    zeroifnull,
)

from gridfence.functions.clock import utc_date
from gridfence.functions.grid import (
    PAIR_COLUMNS,
    has_pair,
    on_grid,
    encode_pair,
    square_origin,
)
from gridfence.operators.groups import count_by_device
from gridfence.operators.pending import missing_captures
from gridfence.operators.skew import hash_bucket, count_rows_per_bucket

# HyperLogLog with 2^14 registers: 16 kB at most, and a standard error of 0.8%.
_SKETCH_BITS = 14


def pending_pairs_by_square(captures: DataFrame) -> DataFrame:
    """Count captures missing a position per 100 km square and estimate the conversions needed."""
    pair_sketch = hll_sketch_agg(encode_pair(*map(col, PAIR_COLUMNS)), _SKETCH_BITS)
    return (
        missing_captures(captures)
        .filter(on_grid())
        .groupBy(*square_origin())
        .agg(
            count("*").alias("missing_captures"),
            hll_sketch_estimate(pair_sketch).alias("pending_pairs"),
        )
    )


def hot_pairs(captures: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return exact counts for heavy hitters: pairs in over 1/`one_in` of captures with a pair.

    The first pass counts rows per hash bucket. A pair can only exceed the threshold if its bucket
    does, so the second pass shuffles a small fraction of the distinct pairs.
    """
    captures_with_pair = captures.filter(has_pair())
    num_buckets = 8 * one_in
    bucket_sizes = count_rows_per_bucket(captures_with_pair, PAIR_COLUMNS, num_buckets)
    total = sum(bucket_sizes.values())
    hot_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size * one_in > total
    ]
    return (
        captures_with_pair.filter(
            hash_bucket(PAIR_COLUMNS, num_buckets).isin(hot_buckets)
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("capture_count"))
        .filter(col("capture_count") * one_in > total)
        .withColumn("total_captures", lit(total).cast("bigint"))
    )


def repeat_quantiles(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Estimate percentiles of captures per pair, device and group, within 0.01% rank error."""
    percentiles = [25, 50, 75, 90, 99]
    per_pair = (
        captures.filter(has_pair())
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("capture_count"))
    )
    per_device = devices.join(count_by_device(captures), "device_id", "left")
    group_totals = per_device.groupBy("group_id").agg(
        F.sum("capture_count").alias("capture_count")
    )
    per_group = groups.join(group_totals, "group_id", "left")

    def label_counts(measure: str, df: DataFrame) -> DataFrame:
        return df.select(lit(measure), zeroifnull("capture_count")).toDF("measure", "n")

    return (
        label_counts("pair", per_pair)
        .union(label_counts("device", per_device))
        .union(label_counts("group", per_group))
        .groupBy("measure")
        .agg(
            count("*").alias("population"),
            percentile_approx("n", [pct / 100 for pct in percentiles]).alias(
                "quantiles"
            ),
        )
        .select("*", posexplode("quantiles").alias("place", "capture_count"))
        .withColumn("pct", get(lit(percentiles), "place"))
        .select("measure", "pct", "population", "capture_count")
    )


def daily_device_sketches(uploads: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of uploading devices for each UTC received date."""
    return uploads.groupBy(utc_date("received_at").alias("received_date")).agg(
        hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices")
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct devices from the daily sketches.

    The window contains one sketch per calendar day, regardless of upload volume.
    """
    date_window = Window.orderBy(unix_date("received_date"))

    def estimate_devices_since(start_offset: int) -> Column:
        merged = hll_union_agg("devices").over(
            date_window.rangeBetween(start_offset, Window.currentRow)
        )
        return hll_sketch_estimate(merged)

    return sketches.select(
        "received_date",
        hll_sketch_estimate("devices").alias("devices_day"),
        estimate_devices_since(-6).alias("devices_week"),
        estimate_devices_since(Window.unboundedPreceding).alias("devices_to_date"),
    )
