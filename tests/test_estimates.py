"""Approximate aggregates match the exact results within their error bounds."""

import pytest

from gridfence.analysis.estimates import active_devices
from gridfence.jobs.sketches import device_sketches, update_device_sketches
from gridfence.plans import estimates
from gridfence.plans.shared_sql import HAS_PAIR, MISSING_POSITION, ON_GRID, totals
from tests.comparison import connect_duckdb
from tests.tables import at, rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def is_quantile(value, values, probability, tolerance):
    lower_rank = sum(x < value for x in values) / len(values)
    upper_rank = sum(x <= value for x in values) / len(values)
    return (
        value in values
        and lower_rank <= probability + tolerance
        and upper_rank >= probability - tolerance
    )


def test_pending_pairs(spark, data_dir):
    exact_sql = f"""
        SELECT easting // 100000 * 100000, northing // 100000 * 100000, count(*),
               count(DISTINCT (easting, northing))
        FROM captures WHERE {MISSING_POSITION} AND {ON_GRID} GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (*row[:3], about(row[3]))
        for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    ]
    assert rows(estimates.approx_pending_pairs(spark, data_dir)) == expected


def test_active_devices(spark, data_dir):
    exact_sql = """
        WITH seen AS (SELECT DISTINCT received_at::date AS day, device_id FROM capture_uploads)
        SELECT today, count(DISTINCT device_id) FILTER (day = today),
               count(DISTINCT device_id) FILTER (day >= today - 6), count(DISTINCT device_id)
        FROM (SELECT DISTINCT day AS today FROM seen) JOIN seen ON day <= today
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (day, *map(about, counts))
        for day, *counts in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    ]
    assert rows(estimates.approx_active_devices(spark, data_dir)) == expected


def test_sketches_update_incrementally(warehouse_with):
    arrivals = [(1, 0), (2, 0), (1, 6), (None, 7), (3, 0)]
    uploads = [
        (index, index, device_id, 0, 0, None, at(1440 * day))
        for index, (device_id, day) in enumerate(arrivals)
    ]
    warehouse = warehouse_with(capture_uploads=uploads)
    for predicate in ("upload_id < 2", "upload_id > 0"):
        update_device_sketches(
            warehouse, warehouse.read("capture_uploads").filter(predicate)
        )
    device_counts = [
        row[1:] for row in rows(active_devices(device_sketches(warehouse).read()))
    ]
    assert device_counts == [(3, 3, 3), (1, 3, 3), (0, 1, 3)]


def test_repeat_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {totals("captures")}, counts(measure, n) AS (
            SELECT 'pair', count(*) FROM captures WHERE {HAS_PAIR} GROUP BY easting, northing
            UNION ALL SELECT 'device', count(capture_id)
                      FROM devices LEFT JOIN captures USING (device_id) GROUP BY device_id
            UNION ALL SELECT 'group', capture_count FROM totals
        )
        SELECT measure, list(n) FROM counts GROUP BY ALL ORDER BY measure
    """
    counts_by_measure = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    result = rows(estimates.approx_repeat_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (measure, pct, len(counts_by_measure[measure]))
        for measure in counts_by_measure
        for pct in (25, 50, 75, 90, 99)
    ]
    assert all(
        is_quantile(count, counts_by_measure[measure], pct / 100, 0.001)
        for measure, pct, _, count in result
    )


def test_lookup_latency(spark, data_dir):
    exact_sql = """
        SELECT requested_at::date,
               CASE WHEN http_status IS NULL THEN 'no_reply'
                    WHEN http_status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'answered' END,
               list(elapsed_ms)
        FROM lookup_replies WHERE elapsed_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2
    """
    result = rows(estimates.approx_lookup_latency(spark, data_dir))
    for row, (day, outcome, latencies) in zip(
        result, connect_duckdb(data_dir).sql(exact_sql).fetchall(), strict=True
    ):
        assert (*row[:3], row[-1]) == (day, outcome, len(latencies), max(latencies))
        for percentile, probability in zip(row[3:6], (0.5, 0.9, 0.99)):
            assert is_quantile(percentile, latencies, probability, 0.002)
