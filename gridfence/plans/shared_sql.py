"""DuckDB SQL fragments shared by multiple queries."""

ON_GRID = (
    "coalesce(easting BETWEEN 0 AND 700000 AND northing BETWEEN 0 AND 1300000, false)"
)
HAS_PAIR = "(easting IS NOT NULL AND northing IS NOT NULL)"
MISSING_POSITION = "(latitude IS NULL OR longitude IS NULL)"
HAS_FINITE_POSITION = "coalesce(isfinite(latitude) AND isfinite(longitude), false)"
IN_LONDON = (
    "coalesce(latitude BETWEEN 51.2868e0 AND 51.6919e0"
    " AND longitude BETWEEN -0.5104e0 AND 0.3340e0, false)"
)
IN_FENCE = "(latitude BETWEEN south AND north AND longitude BETWEEN west AND east)"

VALID_FENCES_CTE = """valid_fences AS (
    FROM geofences WHERE north > south AND east > west AND NOT (isnan(north) OR isnan(east))
)"""

LATEST_UPLOADS_CTE = """newest_uploads AS (
    FROM capture_uploads
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY upload_id DESC) = 1
)"""

LATEST_VALID_FIXES_CTE = f"""winners AS (
    FROM position_fixes WHERE {HAS_FINITE_POSITION}
    QUALIFY row_number() OVER (
        PARTITION BY easting, northing ORDER BY issued_at DESC NULLS LAST, fix_id DESC) = 1
)"""

PENDING_PAIRS_CTE = f"""pending AS (
    SELECT easting, northing, count(*) FILTER ({MISSING_POSITION}) AS missing_captures,
           count(*) AS capture_count
    FROM captures GROUP BY ALL HAVING missing_captures > 0
)"""

TYPED_LINES_CTE = r"""fields AS (
    SELECT line_id, list_transform(string_split(line, ','), lambda f: nullif(trim(f, ' '), '')) AS f
    FROM capture_lines WHERE line NOT IN ('', 'capture_id,device_id,easting,northing')
), checked AS MATERIALIZED (
    SELECT line_id,
           CASE WHEN len(f) <> 4 THEN 'field_count' WHEN f[1] IS NULL THEN 'no_id'
                WHEN NOT (regexp_full_match(f[1], '[+-]?\d{1,18}')
                          AND regexp_full_match(f[2], '[+-]?\d{1,18}')
                          AND regexp_full_match(f[3], '[+-]?\d{1,18}(\.\d+)?')
                          AND regexp_full_match(f[4], '[+-]?\d{1,18}(\.\d+)?'))
                THEN 'bad_number' ELSE 'loaded' END AS outcome,
           CASE WHEN outcome = 'loaded'
                THEN list_transform(f, lambda x: try_cast(string_split(x, '.')[1] AS bigint))
           END AS v
    FROM fields
), typed_lines AS (
    SELECT line_id, outcome, v[1] AS capture_id, v[2] AS device_id, v[3] AS easting,
           v[4] AS northing
    FROM checked
)"""

_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"

CLASSIFIED_REPLIES_CTE = f"""reply_objects AS MATERIALIZED (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body
              END AS object
    FROM lookup_replies
), reply_fields AS (
    SELECT *, object ->> 'status' AS status,
           CASE WHEN regexp_full_match(object ->> 'latitude', {_DECIMAL_PATTERN})
                THEN try_cast(object ->> 'latitude' AS double) END AS lat,
           CASE WHEN regexp_full_match(object ->> 'longitude', {_DECIMAL_PATTERN})
                THEN try_cast(object ->> 'longitude' AS double) END AS lon
    FROM reply_objects
), judged AS MATERIALIZED (
    SELECT reply_id, easting, northing, requested_at, elapsed_ms, http_status,
           CASE WHEN http_status IS NULL THEN 'no_reply'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN object IS NULL THEN 'malformed'
                WHEN status IS DISTINCT FROM 'ok' THEN 'refused'
                WHEN isfinite(lat) AND isfinite(lon) THEN 'ok'
                ELSE 'malformed' END AS outcome,
           if(outcome = 'ok', lat, NULL) AS latitude, if(outcome = 'ok', lon, NULL) AS longitude,
           row_number() OVER (PARTITION BY easting, northing ORDER BY reply_id) AS request_no
    FROM reply_fields
), first_ok AS (
    FROM judged WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY easting, northing ORDER BY reply_id) = 1
)"""


def projected(source: str) -> str:
    """Build the `projected` CTE: each distinct on-grid pair in `source` with its position.

    Latitude is computed by fixed-point iteration in both places where Spark uses a closed form.
    """
    return f"""airy AS MATERIALIZED (
    SELECT easting, northing, 6377563.396e0 AS a, 6356256.909e0 AS b, (a - b) / (a + b) AS n,
           sqrt(1 - b * b / a / a) AS e, radians(49) AS origin,
           0.9996012717e0 * a / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 AS b1, n ^ 2 / 48 + n ^ 3 / 15 AS b2,
           17 * n ^ 3 / 480 AS b3, radians(1 / 3600) AS arcsec, 1 - 20.489e-6 AS k,
           1 - (1 - 1 / 298.257223563e0) ^ 2 AS wgs_e2
    FROM (SELECT DISTINCT easting, northing FROM {source} WHERE {ON_GRID})
), on_plane AS MATERIALIZED (
    SELECT *, (easting - 400000) / radius AS eta,
           (northing + 100000) / radius + origin - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * origin)
           + 15 * n ^ 2 / 16 * sin(4 * origin) - 35 * n ^ 3 / 48 * sin(6 * origin) AS xi
    FROM airy
), on_sphere AS MATERIALIZED (
    SELECT *, xi - b1 * sin(2 * xi) * cosh(2 * eta) - b2 * sin(4 * xi) * cosh(4 * eta)
              - b3 * sin(6 * xi) * cosh(6 * eta) AS along,
           eta - b1 * cos(2 * xi) * sinh(2 * eta) - b2 * cos(4 * xi) * sinh(4 * eta)
              - b3 * cos(6 * xi) * sinh(6 * eta) AS across,
           atanh(sin(along) / cosh(across)) AS psi,
           radians(-2) + atan2(sinh(across), cos(along)) AS lam
    FROM on_plane
), on_airy AS MATERIALIZED (
    SELECT *, asin(list_reduce([0e0, 0, 0, 0, 0, 0, 0, 0],
                               lambda s, unused: tanh(psi + e * atanh(e * s)))) AS phi
    FROM on_sphere
), shifted AS MATERIALIZED (
    SELECT easting, northing, wgs_e2, a / sqrt(1 - (e * sin(phi)) ^ 2) AS nu,
           nu * cos(phi) * cos(lam) AS u, nu * cos(phi) * sin(lam) AS v,
           nu * (1 - e * e) * sin(phi) AS w,
           446.448 + k * (u + arcsec * (0.247 * w - 0.842 * v)) AS x,
           -125.157 + k * (v + arcsec * (0.842 * u - 0.150 * w)) AS y,
           542.060 + k * (w + arcsec * (0.150 * v - 0.247 * u)) AS z
    FROM on_airy
), projected AS MATERIALIZED (
    SELECT easting, northing,
           degrees(list_reduce([1e0, 0, 0, 0, 0, 0, 0, 0], lambda t, unused: atan2(
               z + wgs_e2 * 6378137 * sin(t) / sqrt(1 - wgs_e2 * sin(t) ^ 2), sqrt(x * x + y * y)
           ))) AS latitude,
           degrees(atan2(y, x)) AS longitude
    FROM shifted
)"""


def distance_metres_sql(left: str, right: str) -> str:
    """Build a haversine expression for the distance between the positions in two tables' rows."""
    return f"""2 * 6371000 * asin(sqrt(least(1, greatest(0,
        sin(radians({left}.latitude - {right}.latitude) / 2) ^ 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * sin(radians({left}.longitude - {right}.longitude) / 2) ^ 2))))"""


def captures_with_positions_sql(positions_table: str) -> str:
    """Build a SELECT of captures that prefers each pair's position from `positions_table`."""
    return f"""SELECT capture_id, device_id, easting, northing,
           coalesce(p.latitude, c.latitude) AS latitude,
           coalesce(p.longitude, c.longitude) AS longitude
    FROM captures c LEFT JOIN {positions_table} p USING (easting, northing)"""


ENRICHED_CAPTURES_CTE = f"{PENDING_PAIRS_CTE}, {projected('pending')}, enriched AS ({captures_with_positions_sql('projected')})"


def owned(captures_table: str) -> str:
    """Build a clause that joins each row of `captures_table` to its device and group."""
    return f"{captures_table} JOIN devices USING (device_id) JOIN device_groups USING (group_id)"


def totals(captures_table: str) -> str:
    """Build the `totals` CTE: each group's device count and row count in `captures_table`."""
    return f"""totals AS (
    SELECT group_id, name AS group_name,
           (SELECT count(*) FROM devices WHERE group_id = g.group_id) AS device_count,
           (SELECT count(*) FROM {captures_table} JOIN devices USING (device_id)
            WHERE group_id = g.group_id) AS capture_count
    FROM device_groups g
)"""


def london_report_cte(captures_table: str) -> str:
    """Build the `report` CTE: `totals` for groups with a London capture in `captures_table`."""
    return f"""{totals(captures_table)}, report AS (
    FROM totals WHERE group_id IN (SELECT group_id FROM {owned(captures_table)} WHERE {IN_LONDON})
)"""
