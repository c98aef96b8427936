"""Tests for sites, shared marks, home bases and sampling, using brute-force reference results."""

import random
from collections import Counter

import numpy as np
import pytest

from gridfence.plans import places
from gridfence.plans.shared_sql import ON_GRID, owned
from tests.brute_force import (
    find_connected_components,
    min_mean_distance,
    mean_distance,
)
from tests.comparison import connect_duckdb
from tests.tables import rows, write_tables


def write_group_tables(output_dir, *pairs_by_group):
    """Write input tables with one group and one device per list of coordinate pairs."""
    ids = range(len(pairs_by_group))
    captures = [
        (device_id, *pair)
        for device_id, pairs in zip(ids, pairs_by_group)
        for pair in pairs
    ]
    return write_tables(
        output_dir,
        device_groups=[(group_id, "group") for group_id in ids],
        devices=list(zip(ids, ids)),
        captures=[(n, *capture, None, None) for n, capture in enumerate(captures)],
    )


def check_sites(spark, data_dir):
    counts_sql = f"SELECT (easting, northing), count(*) FROM captures WHERE {ON_GRID} GROUP BY ALL"
    capture_counts = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    edges = [
        (src, dst)
        for src in capture_counts
        for dst in capture_counts
        if (src[0] - dst[0]) ** 2 + (src[1] - dst[1]) ** 2 <= 50**2
    ]
    expected = [
        (*pair, *site[0], len(site), sum(map(capture_counts.get, site)))
        for site in find_connected_components(capture_counts, edges)
        for pair in site
    ]
    assert rows(places.survey_sites(spark, data_dir)) == sorted(expected)


def check_shared_marks(spark, data_dir):
    conn = connect_duckdb(data_dir)
    groups = [
        group for (group,) in conn.sql("SELECT group_id FROM device_groups").fetchall()
    ]
    edges_sql = f"""
        WITH marks AS (
            SELECT DISTINCT group_id, easting, northing FROM {owned("captures")}
            WHERE {ON_GRID} AND easting + northing > 0
        )
        SELECT a.group_id, b.group_id FROM marks a JOIN marks b USING (easting, northing)
    """
    clusters = find_connected_components(groups, conn.sql(edges_sql).fetchall())
    expected = [
        (group, cluster[0], len(cluster)) for cluster in clusters for group in cluster
    ]
    assert rows(places.groups_sharing_marks(spark, data_dir)) == sorted(expected)


def check_home_bases(spark, data_dir):
    pairs_sql = f"SELECT group_id, list([easting, northing]) FROM {owned('captures')} WHERE {ON_GRID}"
    pairs_by_group = dict(
        connect_duckdb(data_dir).sql(f"{pairs_sql} GROUP BY ALL").fetchall()
    )
    bases = rows(places.group_home_base(spark, data_dir))
    assert [base[0] for base in bases] == sorted(pairs_by_group)
    for group, capture_count, *base, distance in bases:
        points = np.array(pairs_by_group[group], dtype=float)
        assert capture_count == len(points)
        assert distance == pytest.approx(
            mean_distance(points, base), rel=1e-9, abs=1e-6
        )
        assert distance <= 1.001 * min_mean_distance(points) + 1


@pytest.mark.parametrize("check", [check_sites, check_shared_marks, check_home_bases])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_matches_brute_force(request, spark, check, tables):
    if tables == "odd_dir":
        request.getfixturevalue("as_if_large")
    check(spark, request.getfixturevalue(tables))


def test_site_clustering_at_distance_threshold(spark, tmp_path):
    rng = random.Random(1)
    at_threshold = [(5000 + 30 * step, 9000 - 40 * step) for step in range(100)]
    over_threshold = [(20_000 + 50 * step, 20_000 + step % 2) for step in range(40)]
    scattered = [(rng.randrange(1500), rng.randrange(1500)) for _ in range(900)]
    dense = [
        (west + x, y)
        for west in (30_000, 30_057, 30_115)
        for x in range(8)
        for y in range(8)
    ]
    check_sites(
        spark,
        write_group_tables(tmp_path, at_threshold, over_threshold, scattered, dense),
    )


def test_long_chain_of_groups_forms_one_cluster(spark, tmp_path):
    chain = [[(step, 1), (step + 1, 1)] for step in range(150)]
    random.Random(2).shuffle(chain)
    isolated = [[(0, 0)], [(0, 0), (-1, 1)], [(-1, 1)], []]
    check_shared_marks(spark, write_group_tables(tmp_path, *chain, *isolated))


@pytest.mark.parametrize("salted", [False, True])
def test_home_bases_for_edge_case_distributions(request, spark, tmp_path, salted):
    if salted:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)

    def make_cluster(easting, northing, spread, count):
        offsets = [(rng.randrange(spread), rng.randrange(spread)) for _ in range(count)]
        return [(easting + dx, northing + dy) for dx, dy in offsets]

    distributions = [
        [(5, 5)] * 3,
        [(0, 0), (700_000, 1_300_000)],
        [(step * 997, step * 1999) for step in range(60)],
        make_cluster(1000, 1000, 9000, 80) + make_cluster(600_000, 900_000, 9000, 80),
        make_cluster(1000, 1000, 5, 81) + make_cluster(600_000, 1000, 5, 80),
        [(300_000, 300_000)] * 100 + make_cluster(0, 0, 700_000, 99),
    ]
    check_home_bases(spark, write_group_tables(tmp_path, *distributions))


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(
    spark, tmp_path_factory
):
    squares = [
        (east * 100_000, north * 100_000) for east in range(7) for north in range(13)
    ]
    pairs = [(east + step, north) for east, north in squares for step in range(40)]
    pairs += [(700_000, 0), (700_000, 1), (None, 0), (-1, 0)]
    distinct_dir = write_group_tables(tmp_path_factory.mktemp("once"), pairs)
    duplicates_dir = write_group_tables(
        tmp_path_factory.mktemp("repeated"), pairs[::-1] + pairs[:10] * 50
    )
    sample = rows(places.sample_pairs_for_spot_check(spark, distinct_dir))
    assert sample == rows(places.sample_pairs_for_spot_check(spark, duplicates_dir))
    assert sample != rows(
        places.sample_pairs_for_spot_check(spark, distinct_dir, seed=1)
    )
    full_strata = [(*square, rank, 40) for square in squares for rank in range(1, 21)]
    assert [(*row[:3], row[5]) for row in sample] == [
        *full_strata,
        (700_000, 0, 1, 2),
        (700_000, 0, 2, 2),
    ]
    assert len({row[3:5] for row in sample} & set(pairs)) == len(sample)
    counts_by_offset = Counter(easting % 100_000 for *_, easting, _, _ in sample)
    assert all(27 <= counts_by_offset[step] <= 64 for step in range(40))
