"""Service-based enrichment and service quality metrics, computed from recorded responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gridfence.analysis.priorities import deciding_pairs, lookup_budget
from gridfence.analysis.service import agreement_by_square, failure_impact
from gridfence.converters.base import convert_pairs, succeeded
from gridfence.converters.catalog import create_converter
from gridfence.converters.journal import ServiceJournal
from gridfence.converters.recorded import RecordedService
from gridfence.converters.service import RetryPolicy, ServiceConverter, look_up
from gridfence.functions.boxes import LONDON
from gridfence.functions.grid import PAIR_COLUMNS, has_pair
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.functions.replies import with_outcome
from gridfence.jobs.enrich import EnrichmentJob, enrich, enrich_until_stable, run_log
from gridfence.operators.pending import distinct_pending_pairs, with_capture_count
from gridfence.plans.shared_sql import (
    HAS_PAIR,
    IN_LONDON,
    CLASSIFIED_REPLIES_CTE,
    MISSING_POSITION,
    PENDING_PAIRS_CTE,
    captures_with_positions_sql,
    distance_metres_sql,
    owned,
    projected,
)
from gridfence.sources.inputs import read_hierarchy, read_input
from gridfence.sources.warehouse import Warehouse


def _recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_input(spark, data_dir, "lookup_replies"))


def parse_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded response into an outcome and, if successful, a position."""
    parsed = with_outcome(read_input(spark, data_dir, "lookup_replies"))
    return parsed.select("reply_id", *PAIR_COLUMNS, "outcome", *POSITION_COLUMNS)


PARSE_LOOKUP_REPLIES_SQL = f"""
WITH {CLASSIFIED_REPLIES_CTE} SELECT reply_id, easting, northing, outcome, latitude, longitude FROM judged
"""


def lookup_with_retries(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Look up each pending pair and return its attempt count, backoff time and final response."""
    policy = RetryPolicy(max_attempts)
    pairs = distinct_pending_pairs(
        read_input(spark, data_dir, "captures").filter(has_pair())
    )
    responses = look_up(pairs, _recorded_service(spark, data_dir), policy)
    return responses.select(
        *PAIR_COLUMNS, "attempts", "wait_seconds", "outcome", *POSITION_COLUMNS
    )


_LOOKUP_RESULTS_CTE = f"""{PENDING_PAIRS_CTE}, {CLASSIFIED_REPLIES_CTE}, last_attempts AS (
    SELECT easting, northing, least(request_no, 3) AS request_no
    FROM pending LEFT JOIN first_ok USING (easting, northing)
), looked_up AS (
    SELECT easting, northing, request_no::int AS attempts, [0, 1, 3][request_no] AS wait_seconds,
           if({HAS_PAIR}, coalesce(outcome, 'no_reply'), 'null_coordinate') AS outcome,
           latitude, longitude
    FROM last_attempts LEFT JOIN judged USING (easting, northing, request_no)
)"""

LOOKUP_WITH_RETRIES_SQL = f"WITH {_LOOKUP_RESULTS_CTE} FROM looked_up WHERE {HAS_PAIR}"


def enrich_via_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job once against the service and return the saved captures."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    enrich(warehouse, ServiceConverter(_recorded_service(spark, data_dir)))
    return warehouse.read("captures")


ENRICH_VIA_SERVICE_SQL = f"""
WITH {_LOOKUP_RESULTS_CTE} {captures_with_positions_sql("looked_up")}
"""


def service_run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one service run's audit log: each failed request with its cause and response."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    journal = ServiceJournal(warehouse)
    enrich(warehouse, create_converter("replay", warehouse, journal=journal))
    journal.load_audit()
    audit = journal.audit.read().drop("run_no")
    return audit.withColumn("wait_seconds", col("wait_seconds").cast("int"))


def enrich_service_then_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich via the service with a local fallback; return each pending pair with its converter."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    client = _recorded_service(spark, data_dir)

    def run_enrichment(name: str) -> DataFrame:
        job = EnrichmentJob(warehouse)
        summary = job.run(create_converter(name, warehouse, client))
        job.publish()
        outcomes = job.outcomes().filter(col("run_no") == summary.run_no)
        return outcomes.withColumn(
            "converter", when(succeeded(), name).otherwise("none")
        )

    outcomes = (
        run_enrichment("service").filter(succeeded()).union(run_enrichment("local"))
    )
    columns = [*PAIR_COLUMNS, "converter", *POSITION_COLUMNS]
    converted = outcomes.filter(succeeded()).select(*columns)
    failed = outcomes.filter(~succeeded()).select(
        *columns, lit(0).alias("captures_updated")
    )
    return failed.union(with_capture_count(converted, warehouse.read("captures")))


ENRICH_SERVICE_THEN_LOCAL_SQL = f"""
WITH {_LOOKUP_RESULTS_CTE}, {projected("pending")}
SELECT easting, northing,
       CASE WHEN s.outcome = 'ok' THEN 'service' WHEN l.latitude IS NOT NULL THEN 'local'
            ELSE 'none' END AS converter,
       coalesce(s.latitude, l.latitude) AS latitude,
       coalesce(s.longitude, l.longitude) AS longitude,
       if(converter = 'none', 0, capture_count) AS captures_updated
FROM pending LEFT JOIN looked_up s USING (easting, northing)
LEFT JOIN projected l USING (easting, northing)
"""


def service_reruns_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun service enrichment until a run has no conversions or no failures; return the log."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    client = _recorded_service(spark, data_dir)
    policy = RetryPolicy()
    # A pair that is still pending has exhausted its retries in every previous run.
    enrich_until_stable(
        warehouse,
        lambda num_runs: ServiceConverter(
            client, policy, num_runs * policy.max_attempts
        ),
    )
    count_columns = [
        "request_count",
        "coords_processed",
        "captures_updated",
        "coords_failed",
    ]
    return run_log(warehouse).read().select("run_no", *count_columns, "missing_after")


SERVICE_RERUNS_UNTIL_STABLE_SQL = f"""
WITH {PENDING_PAIRS_CTE}, {CLASSIFIED_REPLIES_CTE}, fates AS (
    SELECT *, (request_no + 2) // 3 AS success_run
    FROM pending LEFT JOIN first_ok USING (easting, northing)
), run_numbers AS (
    SELECT unnest(range(1, coalesce(max(success_run), 0) + 2)) AS run_no FROM fates
), runs AS (
    SELECT run_no::int AS run_no,
           coalesce(sum(least(request_no - 3 * (run_no - 1), 3)) FILTER ({HAS_PAIR}), 0)::bigint
               AS request_count,
           count(*) FILTER (success_run = run_no) AS coords_processed,
           sum(if(success_run = run_no, capture_count, 0))::bigint AS captures_updated,
           count(capture_count) - coords_processed AS coords_failed,
           coalesce(sum(if(success_run = run_no, 0, missing_captures)), 0)::bigint AS missing_after
    FROM run_numbers LEFT JOIN fates ON coalesce(success_run, run_no) >= run_no GROUP BY run_no
)
FROM runs
WHERE run_no <= (SELECT min(run_no) FROM runs WHERE coords_processed = 0 OR coords_failed = 0)
"""


def lookup_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a service run's failed pairs, affected captures and affected groups by cause."""
    groups, devices, captures = read_hierarchy(spark, data_dir)
    converter = ServiceConverter(_recorded_service(spark, data_dir))
    outcomes = convert_pairs(distinct_pending_pairs(captures), converter)
    return failure_impact(groups, devices, captures, outcomes)


LOOKUP_FAILURE_IMPACT_SQL = f"""
WITH {_LOOKUP_RESULTS_CTE}
SELECT outcome AS reason, count(DISTINCT [c.easting, c.northing]) AS failed_pairs,
       count(*) AS missing_captures, count(DISTINCT g.group_id) AS groups_affected
FROM (FROM captures WHERE {MISSING_POSITION}) c
JOIN looked_up l
  ON c.easting IS NOT DISTINCT FROM l.easting AND c.northing IS NOT DISTINCT FROM l.northing
LEFT JOIN devices d USING (device_id) LEFT JOIN device_groups g ON d.group_id = g.group_id
WHERE outcome <> 'ok' GROUP BY ALL
"""


def converter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distances between service and local converter positions per 100 km square."""
    return agreement_by_square(read_input(spark, data_dir, "lookup_replies"), LONDON)


CONVERTER_AGREEMENT_SQL = f"""
WITH {CLASSIFIED_REPLIES_CTE}, {projected("first_ok")}, gaps AS (
    SELECT easting, northing, s.inside <> l.inside AS disagrees,
           {distance_metres_sql("s", "l")} AS gap
    FROM (SELECT *, {IN_LONDON} AS inside FROM first_ok) s
    JOIN (SELECT *, {IN_LONDON} AS inside FROM projected) l USING (easting, northing)
)
SELECT easting // 100000 * 100000 AS square_easting, northing // 100000 * 100000 AS square_northing,
       count(*) AS pair_count, median(gap) AS median_gap_m, max(gap) AS max_gap_m,
       count(*) FILTER (gap > 25) AS far_pairs, count(*) FILTER (disagrees) AS box_disagreements
FROM gaps GROUP BY ALL
"""


def lookup_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate captures enriched against lookup hours, taking the most frequent pairs first."""
    return lookup_budget(read_input(spark, data_dir, "captures"))


LOOKUP_BUDGET_CURVE_SQL = f"""
WITH {PENDING_PAIRS_CTE}
SELECT 1::bigint << power AS min_captures, count(*) AS pair_count,
       sum(missing_captures)::bigint AS captures_filled, count(*) / 36000 AS hours_needed
FROM (SELECT *, unnest(range(62)) AS power FROM pending WHERE {HAS_PAIR})
WHERE missing_captures >= min_captures GROUP BY min_captures
"""


def report_priority_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending pairs to prioritise because they may add a group to the London report."""
    return deciding_pairs(*read_hierarchy(spark, data_dir), LONDON)


REPORT_PRIORITY_PAIRS_SQL = f"""
WITH waiting AS (FROM captures WHERE {MISSING_POSITION}), {projected("waiting")}, near AS (
    FROM projected
    WHERE latitude BETWEEN 51.2858e0 AND 51.6929e0 AND longitude BETWEEN -0.5114e0 AND 0.3350e0
)
SELECT easting, northing, count(DISTINCT group_id) AS groups_waiting, count(*) AS captures_waiting
FROM {owned("waiting")} SEMI JOIN near USING (easting, northing)
WHERE group_id NOT IN (SELECT group_id FROM {owned("captures")} WHERE {IN_LONDON}) GROUP BY ALL
"""
