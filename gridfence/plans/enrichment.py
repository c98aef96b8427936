"""Enrichment queries using in-Spark converters, covering individual steps and the scheduled job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridfence.converters.base import local_converter, succeeded
from gridfence.functions.grid import PAIR_COLUMNS, has_pair
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.functions.projection import with_wgs84
from gridfence.jobs.enrich import EnrichmentJob, coordinate_cache, enrich, run_log
from gridfence.jobs.ingest import append_new_captures
from gridfence.operators import pending
from gridfence.plans.shared_sql import (
    ENRICHED_CAPTURES_CTE,
    HAS_PAIR,
    MISSING_POSITION,
    LATEST_UPLOADS_CTE,
    ON_GRID,
    PENDING_PAIRS_CTE,
    projected,
)
from gridfence.sources.inputs import read_input
from gridfence.sources.warehouse import Warehouse


def enrich_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job with the local converter and return the saved captures."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    enrich(warehouse)
    return warehouse.read("captures")


ENRICH_CAPTURES_SQL = f"WITH {ENRICHED_CAPTURES_CTE} FROM enriched"


def enrich_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop enrichment halfway, resume, and return each converted pair with the run that saved it."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    interrupted_job = EnrichmentJob(warehouse)
    batch_size = max(1, math.ceil(interrupted_job.pending_count / 2))
    interrupted_job.convert_batches(
        local_converter, save_every=batch_size, stop_after=1
    )
    enrich(warehouse)
    converted = interrupted_job.outcomes().filter(succeeded())
    grouped_captures = warehouse.read("captures").groupBy(
        *PAIR_COLUMNS, *POSITION_COLUMNS
    )
    return grouped_captures.agg(count("*").alias("captures_updated")).join(
        converted.select(*PAIR_COLUMNS, col("run_no").alias("saved_in_run")),
        PAIR_COLUMNS,
    )


def enrich_scheduled_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of three enrichment runs, with new captures appended after the first."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    enrich(warehouse)
    append_new_captures(warehouse)
    enrich(warehouse)
    enrich(warehouse)
    count_columns = [
        "coords_processed",
        "captures_updated",
        "coords_failed",
        "missing_after",
    ]
    return run_log(warehouse).read().select("run_no", *count_columns, "exit_status")


ENRICH_SCHEDULED_RERUNS_SQL = f"""
WITH {LATEST_UPLOADS_CTE}, arrivals AS (FROM newest_uploads ANTI JOIN captures USING (capture_id)),
every_row AS (
    SELECT easting, northing, 1 AS first_run, {MISSING_POSITION} AS came_missing FROM captures
    UNION ALL SELECT easting, northing, 2, true FROM arrivals
), by_run AS (
    SELECT run_no, easting, northing, {ON_GRID} AS converts, count(*) AS total,
           count(*) FILTER (came_missing AND (run_no = first_run OR NOT {ON_GRID})) AS missing
    FROM (SELECT *, unnest(range(first_run, 4)) AS run_no FROM every_row)
    GROUP BY ALL HAVING missing > 0
)
SELECT run_no::int AS run_no, count(*) FILTER (converts) AS coords_processed,
       coalesce(sum(total) FILTER (converts), 0)::bigint AS captures_updated,
       count(*) FILTER (NOT converts) AS coords_failed,
       coalesce(sum(missing) FILTER (NOT converts), 0)::bigint AS missing_after,
       (coords_failed > 0)::int AS exit_status
FROM range(1, 4) runs(run_no) LEFT JOIN by_run USING (run_no) GROUP BY run_no
"""


def enrich_with_coordinate_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich captures, then uploads, and return the coordinate cache with cache hits flagged."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    enrich(warehouse, use_cache=True)
    uploads_job = EnrichmentJob(warehouse, "capture_uploads", use_cache=True)
    uploads_job.run(local_converter)
    uploads_job.publish()
    cache_hits = (
        uploads_job.outcomes()
        .filter("cached")
        .select(*PAIR_COLUMNS, col("cached").alias("reused"))
    )
    return (
        coordinate_cache(warehouse)
        .read()
        .join(cache_hits, PAIR_COLUMNS, "left")
        .fillna(False, ["reused"])
    )


ENRICH_WITH_COORDINATE_CACHE_SQL = f"""
WITH needed AS (
    SELECT easting, northing, 1 AS run_no FROM captures WHERE {MISSING_POSITION}
    UNION SELECT easting, northing, 2 FROM capture_uploads
), {projected("needed")}
SELECT easting, northing, latitude, longitude, min(run_no) AS added_in_run, count(*) = 2 AS reused
FROM needed JOIN projected USING (easting, northing) GROUP BY ALL
"""


def enrich_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the workload of the next enrichment run without converting or writing anything."""
    return pending.size_next_run(read_input(spark, data_dir, "captures"))


ENRICH_DRY_RUN_SQL = f"""
WITH {PENDING_PAIRS_CTE},
updated AS (FROM captures SEMI JOIN pending USING (easting, northing) WHERE {ON_GRID})
SELECT *, missing_captures - pending_pairs AS calls_saved FROM (
    SELECT (SELECT count(*) FROM captures) AS capture_count,
           (SELECT count(*) FROM captures WHERE {MISSING_POSITION}) AS missing_captures,
           (SELECT count(*) FROM pending) AS pending_pairs,
           (SELECT count(*) FROM pending WHERE {ON_GRID}) AS convertible_pairs,
           (SELECT count(*) FROM updated) AS captures_to_update,
           (SELECT count(*) FROM updated WHERE NOT {MISSING_POSITION}) AS filled_overwritten
)
"""


def pending_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinate pairs pending conversion, with their capture counts."""
    return pending.pending_pairs(read_input(spark, data_dir, "captures"))


PENDING_COORDINATES_SQL = f"WITH {PENDING_PAIRS_CTE} FROM pending"


def grid_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the captures' distinct coordinate pairs to WGS84 degrees; off-grid pairs get nulls."""
    pairs = (
        read_input(spark, data_dir, "captures").filter(has_pair()).select(*PAIR_COLUMNS)
    )
    return with_wgs84(pairs.distinct())


GRID_TO_WGS84_SQL = f"""
WITH pairs AS (SELECT DISTINCT easting, northing FROM captures WHERE {HAS_PAIR}),
{projected("pairs")}
FROM pairs LEFT JOIN projected USING (easting, northing)
"""
