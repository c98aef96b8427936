"""Queries that ingest new data into the captures table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridfence.jobs import ingest
from gridfence.jobs.enrich import enrich
from gridfence.jobs.history import capture_versions, report_lost_fixes, start_history
from gridfence.operators.lines import FIELDS, LOADED
from gridfence.plans.shared_sql import (
    MISSING_POSITION,
    LATEST_UPLOADS_CTE,
    TYPED_LINES_CTE,
    LATEST_VALID_FIXES_CTE,
    captures_with_positions_sql,
    projected,
)
from gridfence.sources.warehouse import Warehouse


def load_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports and return each line's outcome from the typed and quarantine tables."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    ingest.load_capture_lines(warehouse)
    loaded = ingest.loaded_captures(warehouse).read().withColumn("outcome", lit(LOADED))
    quarantined = ingest.quarantined_lines(warehouse).read()
    return quarantined.select("line_id", "outcome", *FIELDS).unionByName(loaded)


LOAD_CAPTURE_FILES_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT * REPLACE (
    if(outcome = 'loaded' AND line_id > min(line_id) OVER (PARTITION BY capture_id),
       'repeated_id', outcome) AS outcome)
FROM typed_lines
"""


def merge_uploads_into_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload feed into the captures table and return the saved captures."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    ingest.merge_uploads(warehouse)
    return warehouse.read("captures")


MERGE_UPLOADS_INTO_CAPTURES_SQL = f"""
WITH {LATEST_UPLOADS_CTE}
FROM captures ANTI JOIN newest_uploads USING (capture_id)
UNION ALL
SELECT u.capture_id, u.device_id, u.easting, u.northing, c.latitude, c.longitude
FROM newest_uploads u LEFT JOIN captures c ON u.capture_id = c.capture_id
 AND u.easting IS NOT DISTINCT FROM c.easting AND u.northing IS NOT DISTINCT FROM c.northing
"""


def apply_position_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual position fixes and return the saved captures with their `fix_id`."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    ingest.apply_fixes(warehouse)
    return warehouse.read("captures")


APPLY_POSITION_FIXES_SQL = f"""
WITH {LATEST_VALID_FIXES_CTE}, fixed AS ({captures_with_positions_sql("winners")})
SELECT fixed.*, fix_id FROM fixed LEFT JOIN winners USING (easting, northing)
"""


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's version history after applying fixes, merging uploads and enriching."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    start_history(warehouse)
    for job in (ingest.apply_fixes, ingest.merge_uploads, enrich):
        job(warehouse)
    report_lost_fixes(warehouse)
    return capture_versions(warehouse)


POSITION_HISTORY_SQL = f"""
WITH {LATEST_VALID_FIXES_CTE}, {LATEST_UPLOADS_CTE}, fixed AS ({captures_with_positions_sql("winners")}), merged AS (
    FROM fixed ANTI JOIN newest_uploads USING (capture_id)
    UNION ALL BY NAME
    SELECT u.capture_id, u.easting, u.northing, c.latitude, c.longitude, upload_id
    FROM newest_uploads u LEFT JOIN fixed c ON u.capture_id = c.capture_id
     AND u.easting IS NOT DISTINCT FROM c.easting AND u.northing IS NOT DISTINCT FROM c.northing
), waiting AS (FROM merged WHERE {MISSING_POSITION}), {projected("waiting")}, states AS (
    SELECT *, 1 AS step FROM captures
    UNION ALL BY NAME
    SELECT fixed.*, fix_id, 2 AS step FROM fixed JOIN winners USING (easting, northing)
    UNION ALL BY NAME SELECT *, 3 AS step FROM merged
    UNION ALL BY NAME
    SELECT capture_id, p.*, 4 AS step FROM merged JOIN projected p USING (easting, northing)
), changes AS (
    FROM (SELECT *, struct_pack(easting, northing, latitude, longitude) AS held FROM states)
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY capture_id ORDER BY step)
)
SELECT capture_id, (row_number() OVER steps)::int AS version_no,
       ['stored', 'fix', 'upload', 'converter'][step] AS source, easting, northing, latitude,
       longitude, fix_id, upload_id, lead(step) OVER steps IS NULL AS is_current
FROM changes WINDOW steps AS (PARTITION BY capture_id ORDER BY step)
"""
