"""Data quality checks for issues in stored tables that distort reports without failing a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from gridfence.functions.grid import PAIR_COLUMNS, has_pair, on_grid
from gridfence.functions.positions import (
    POSITION_COLUMNS,
    max_degree_difference,
    has_finite_position,
    is_finite,
    is_position_missing,
)
from gridfence.functions.projection import with_wgs84
from gridfence.functions.text import name_key
from gridfence.operators.groups import count_by_device
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize


def broken_links(
    groups: DataFrame, devices: DataFrame, captures: DataFrame
) -> DataFrame:
    """Find captures and devices with null or dangling foreign keys, and count the captures lost.

    Unknown device ids are derived from the per-device counts. There are far fewer of them than
    devices, so they can usually be joined to the captures without a shuffle.
    """
    device_counts = materialize(count_by_device(captures))
    unknown_devices = device_counts.join(devices, "device_id", "left_anti")
    unknown_devices = materialize(
        unknown_devices.select("device_id", lit(True).alias("unknown"))
    )
    no_device = col("device_id").isNull()
    no_group = col("group_id").isNull()
    orphan_captures = (
        lookup_join(
            captures.select("capture_id", "device_id"),
            unknown_devices,
            ["device_id"],
            "left",
        )
        .filter(no_device | col("unknown"))
        .select(
            when(no_device, "capture_no_device").otherwise("capture_unknown_device"),
            "capture_id",
            "device_id",
            lit(1).cast("bigint"),
        )
    )
    orphan_devices = (
        lookup_join(devices, groups.select("group_id"), ["group_id"], "left_anti")
        .join(device_counts, "device_id", "left")
        .select(
            when(no_group, "device_no_group").otherwise("device_unknown_group"),
            "device_id",
            "group_id",
            zeroifnull("capture_count"),
        )
    )
    violations = orphan_captures.union(orphan_devices)
    return violations.toDF("problem", "row_id", "missing_id", "lost_captures")


def wrong_positions(
    captures: DataFrame, tolerance_degrees: float = 0.0002
) -> DataFrame:
    """Find captures whose stored position doesn't match their pair, and classify the error.

    The projection is cheaper than a shuffle, so it runs per row rather than per distinct pair.
    """
    enriched = captures.filter(~is_position_missing())
    enriched = enriched.select(
        "capture_id", *PAIR_COLUMNS, struct(*POSITION_COLUMNS).alias("stored")
    )
    stored = col("stored")
    expected = struct(*POSITION_COLUMNS)
    swapped = struct(
        stored["longitude"].alias("latitude"), stored["latitude"].alias("longitude")
    )
    error_type = (
        when(
            ~(is_finite(stored["latitude"]) & is_finite(stored["longitude"])),
            "not_finite",
        )
        .when(~on_grid(), "unconvertible")
        .when(max_degree_difference(stored, expected) <= tolerance_degrees, None)
        .when(max_degree_difference(swapped, expected) <= tolerance_degrees, "swapped")
        .otherwise("mismatch")
    )
    expected_columns = [
        col(axis).alias(f"expected_{axis}") for axis in POSITION_COLUMNS
    ]
    return (
        with_wgs84(enriched)
        .select("capture_id", error_type.alias("problem"), *expected_columns)
        .filter(col("problem").isNotNull())
    )


def position_conflicts(captures: DataFrame) -> DataFrame:
    """Return coordinate pairs with conflicting positions, each with its most frequent position."""
    frequency_sort_key = struct(
        (-col("count")).alias("negated_count"), *POSITION_COLUMNS
    )
    return (
        captures.filter(has_pair() & has_finite_position())
        .groupBy(*PAIR_COLUMNS, *POSITION_COLUMNS)
        .count()
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("position_count"),
            F.sum("count").alias("capture_count"),
            F.min(frequency_sort_key).alias("majority"),
        )
        .filter(col("position_count") > 1)
        .select(
            *PAIR_COLUMNS,
            "position_count",
            "capture_count",
            "majority.latitude",
            "majority.longitude",
            (col("capture_count") + col("majority.negated_count")).alias(
                "dissenting_captures"
            ),
        )
    )


def lookalike_names(groups: DataFrame) -> DataFrame:
    """Find groups with duplicate names after normalizing case and whitespace."""
    name_counts = materialize(
        groups.groupBy("name")
        .agg(
            count("*").alias("identical_groups"),
            F.min("group_id").alias("first_group_id"),
        )
        .withColumn("name_key", name_key(col("name")))
    )
    duplicate_keys = materialize(
        name_counts.groupBy("name_key")
        .agg(
            F.sum("identical_groups").alias("similar_groups"),
            F.min("first_group_id").alias("first_group_id"),
        )
        .filter(col("similar_groups") > 1)
    )
    duplicate_names = lookup_join(
        name_counts.drop("first_group_id"), duplicate_keys, ["name_key"]
    )
    return lookup_join(groups, duplicate_names, ["name"]).select(
        "group_id", "name_key", "similar_groups", "identical_groups", "first_group_id"
    )
