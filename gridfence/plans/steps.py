"""Individual steps of the enrichment and report jobs, for inspecting each in isolation."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from gridfence.converters.base import convert_pairs, succeeded
from gridfence.converters.catalog import create_converter
from gridfence.functions.boxes import LONDON, BoundingBox
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.jobs.enrich import enrich, run_log
from gridfence.jobs.report import COLUMN_TITLES, report_inputs
from gridfence.operators import groups, pending
from gridfence.operators.lines import FIELDS, parse_lines
from gridfence.plans.shared_sql import (
    HAS_PAIR,
    IN_LONDON,
    MISSING_POSITION,
    ON_GRID,
    PENDING_PAIRS_CTE,
    TYPED_LINES_CTE,
    london_report_cte,
    owned,
    projected,
)
from gridfence.sources.inputs import HIERARCHY_TABLES, read_hierarchy, read_input
from gridfence.sources.warehouse import Warehouse


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls for each declared column of the groups, devices and captures tables."""

    def profile_table(name: str) -> DataFrame:
        df = read_input(spark, data_dir, name)
        null_counts = [
            count_if(col(column).isNull()).alias(column) for column in df.columns
        ]
        counts = df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), *null_counts
        )
        return counts.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )

    return functools.reduce(DataFrame.union, map(profile_table, HIERARCHY_TABLES))


INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"""FROM (UNPIVOT (
        SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*))
        FROM {name}
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)"""
    for name in HIERARCHY_TABLES
)


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the text exports into typed values or an error, before deduplication."""
    parsed = parse_lines(read_input(spark, data_dir, "capture_lines"))
    return parsed.select("line_id", "outcome", *FIELDS)


TYPED_LINES_SQL = f"WITH {TYPED_LINES_CTE} FROM typed_lines"


def unenriched_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures with a null latitude or longitude."""
    return pending.missing_captures(read_input(spark, data_dir, "captures"))


UNENRICHED_CAPTURES_SQL = f"FROM captures WHERE {MISSING_POSITION}"


def missing_capture_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captures without a position, as used by the report's completeness check."""
    return pending.count_missing_positions(read_input(spark, data_dir, "captures"))


MISSING_CAPTURE_COUNT_SQL = (
    f"SELECT count(*) AS missing_captures FROM captures WHERE {MISSING_POSITION}"
)


def pairs_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pending pairs without reading already enriched captures."""
    return pending.distinct_pending_pairs(read_input(spark, data_dir, "captures"))


PAIRS_TO_CONVERT_SQL = f"WITH {PENDING_PAIRS_CTE} SELECT easting, northing FROM pending"


def converted_pairs(
    spark: SparkSession, data_dir: str, converter: str = "local"
) -> DataFrame:
    """Convert each pending pair with a built-in converter and return its position or error."""
    pair_converter = create_converter(converter, Warehouse.in_scratch(spark, data_dir))
    outcomes = convert_pairs(pairs_to_convert(spark, data_dir), pair_converter)
    return outcomes.select(*PAIR_COLUMNS, *POSITION_COLUMNS, "error")


CONVERTED_PAIRS_SQL = f"""
WITH {PENDING_PAIRS_CTE}, {projected("pending")}
SELECT easting, northing, latitude, longitude,
       CASE WHEN NOT {HAS_PAIR} THEN 'null_coordinate' WHEN NOT {ON_GRID} THEN 'off_grid'
       END AS error
FROM pending LEFT JOIN projected USING (easting, northing)
"""


def unconvertible_pairs(
    spark: SparkSession, data_dir: str, converter: str = "local"
) -> DataFrame:
    """Return the pending pairs that fail conversion, each with its error."""
    return (
        converted_pairs(spark, data_dir, converter)
        .filter(~succeeded())
        .drop(*POSITION_COLUMNS)
    )


UNCONVERTIBLE_PAIRS_SQL = f"""
SELECT easting, northing, error FROM ({CONVERTED_PAIRS_SQL}) WHERE error IS NOT NULL
"""


def enrichment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one enrichment run's counts of converted pairs, updated captures and failed pairs."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    enrich(warehouse)
    return (
        run_log(warehouse)
        .read()
        .select("coords_processed", "captures_updated", "coords_failed")
    )


ENRICHMENT_COUNTS_SQL = f"""
WITH {PENDING_PAIRS_CTE}
SELECT count(*) FILTER ({ON_GRID}) AS coords_processed,
       coalesce(sum(capture_count) FILTER ({ON_GRID}), 0)::bigint AS captures_updated,
       count(*) FILTER (NOT {ON_GRID}) AS coords_failed
FROM pending
"""


def positions_in_box(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Filter captures to the bounding box, regardless of device, via Parquet predicate pushdown."""
    return read_input(spark, data_dir, "captures").filter(box.holds())


POSITIONS_IN_BOX_SQL = f"FROM captures WHERE {IN_LONDON}"


def capture_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture from a known device with that device's group ID."""
    _, devices, captures = read_hierarchy(spark, data_dir)
    return groups.with_group_id(captures.select("device_id", "capture_id"), devices)


CAPTURE_OWNERS_SQL = """
SELECT device_id, capture_id, group_id FROM captures JOIN devices USING (device_id)
"""


def group_ids_in_box(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Return distinct group IDs of devices seen in the bounding box, including orphaned IDs."""
    _, devices, captures = read_hierarchy(spark, data_dir)
    return groups.group_ids_in_box(devices, captures, box)


GROUP_IDS_IN_BOX_SQL = f"""
SELECT DISTINCT group_id FROM captures JOIN devices USING (device_id)
WHERE {IN_LONDON} AND group_id IS NOT NULL
"""


def groups_in_box(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Return the groups listed in the report, without their totals."""
    return groups.groups_in_box(*read_hierarchy(spark, data_dir), box)


GROUPS_IN_BOX_SQL = f"""
SELECT DISTINCT group_id, name AS group_name FROM {owned("captures")} WHERE {IN_LONDON}
"""


def devices_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by group ID."""
    return groups.devices_per_group(read_input(spark, data_dir, "devices"))


DEVICES_PER_GROUP_SQL = """
SELECT group_id, count(*) AS device_count FROM devices WHERE group_id IS NOT NULL GROUP BY ALL
"""


def captures_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures by their device's group ID."""
    _, devices, captures = read_hierarchy(spark, data_dir)
    return (
        groups.count_by_group(devices, captures)
        .select("group_id", "capture_count")
        .dropna()
    )


CAPTURES_PER_GROUP_SQL = """
SELECT group_id, count(capture_id) AS capture_count
FROM devices LEFT JOIN captures USING (device_id) WHERE group_id IS NOT NULL GROUP BY ALL
"""


def box_report(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Build the report with group IDs, sorted by group name, without exporting it."""
    tables = report_inputs(Warehouse.in_scratch(spark, data_dir))
    return groups.box_report(*tables, box).orderBy(*groups.REPORT_ORDER)


BOX_REPORT_SQL = (
    f"WITH {london_report_cte('captures')} FROM report ORDER BY group_name, group_id"
)


def titled_report(
    spark: SparkSession, data_dir: str, box: BoundingBox = LONDON
) -> DataFrame:
    """Return the sorted report with the export's columns and headers, for use with another sink."""
    return (
        box_report(spark, data_dir, box)
        .select(*COLUMN_TITLES)
        .toDF(*COLUMN_TITLES.values())
    )


TITLED_REPORT_SQL = f"""
SELECT group_name AS "Group Name", device_count AS "Devices", capture_count AS "Captures"
FROM ({BOX_REPORT_SQL})
"""
