"""Low-cost approximate table profiling using sketches."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.analysis import estimates
from gridfence.analysis.service import daily_latency
from gridfence.jobs.sketches import device_sketches, update_device_sketches
from gridfence.plans.shared_sql import HAS_PAIR
from gridfence.sources.inputs import read_hierarchy, read_input
from gridfence.sources.warehouse import Warehouse


def approx_pending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of coordinate pairs pending conversion in each 100 km grid square."""
    return estimates.pending_pairs_by_square(read_input(spark, data_dir, "captures"))


def approx_repeat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the capture count per coordinate pair, device and group."""
    return estimates.repeat_quantiles(*read_hierarchy(spark, data_dir))


def approx_hot_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinate pairs with over 0.1% of captures, such as stations and placeholders."""
    return estimates.hot_pairs(read_input(spark, data_dir, "captures"))


APPROX_HOT_COORDINATES_SQL = f"""
SELECT easting, northing, count(*) AS capture_count,
       (sum(count(*)) OVER ())::bigint AS total_captures
FROM captures WHERE {HAS_PAIR} GROUP BY easting, northing
QUALIFY 1000 * capture_count > total_captures
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative counts of distinct devices with uploads."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    update_device_sketches(warehouse)
    return estimates.active_devices(device_sketches(warehouse).read())


def approx_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily lookup latency percentiles by response type, to tune timeouts and rate limits."""
    return daily_latency(read_input(spark, data_dir, "lookup_replies"))
