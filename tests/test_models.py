"""Tests that compare the models with simple baselines and check for label leakage."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from gridfence.converters.catalog import create_converter
from gridfence.jobs.enrich import enrich
from gridfence.models.ownership import accuracy, suggest_groups
from gridfence.models.retries import retry_chances
from gridfence.models.surface import fit_surface, build_training_examples
from gridfence.plans import learning
from gridfence.plans.shared_sql import CLASSIFIED_REPLIES_CTE, ON_GRID, owned, projected
from gridfence.sources.inputs import read_hierarchy, read_input
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.tables import CAMDEN, at, rows, write_tables


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_converter,
        learning.learn_work_areas,
        learning.learn_device_group,
        learning.learn_retry_success,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_learned_converter_approximates_projection(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        WITH {CLASSIFIED_REPLIES_CTE}, {projected("captures")}
        SELECT easting, northing, count(*), p.latitude, p.longitude
        FROM captures JOIN projected p USING (easting, northing)
        ANTI JOIN first_ok USING (easting, northing) GROUP BY ALL ORDER BY ALL
    """
    expected = np.array(connect_duckdb(data_dir).sql(expected_sql).fetchall())
    errors = np.abs(
        np.array(rows(learning.learn_converter(spark, data_dir))) - expected
    )
    assert not errors[:, :3].any()
    assert (errors.max(axis=1) <= 0.002).mean() >= 0.98


def test_saved_model_converts_accurately_despite_training_outliers(warehouse_with):
    # Synthetic replies from a linear mapping; one in fifteen has latitude and longitude swapped.
    rng, replies = random.Random(5), []
    for reply_id in range(300):
        pair = rng.randrange(700_000), rng.randrange(1_300_000)
        position = [50 + pair[1] / 100_000, pair[0] / 100_000][
            :: 1 if reply_id % 15 else -1
        ]
        body = json.dumps(
            {"status": "ok", "latitude": position[0], "longitude": position[1]}
        )
        replies.append((reply_id, *pair, at(0), 200, 1, body))
    warehouse = warehouse_with(
        lookup_replies=replies, captures=[(1, 1, *CAMDEN), (2, 1, -1, 0)]
    )
    surface, held_out_error = fit_surface(
        build_training_examples(warehouse.read("lookup_replies"))
    )
    assert held_out_error < 1e-5
    surface.save(warehouse)
    enrich(warehouse, create_converter("learned", warehouse))
    positions = rows(warehouse.read("captures"), "latitude", "longitude")
    assert positions == [(None, None), pytest.approx((51.84, 5.29), abs=1e-5)]


def test_fit_uses_later_valid_replies(warehouse_with):
    # Synthetic replies from a linear mapping; the first reply for each pair is out of range.
    rng, replies = random.Random(6), []
    for _ in range(200):
        pair = rng.randrange(700_000), rng.randrange(1_300_000)
        for position in [(9000, 9000), (50 + pair[1] / 100_000, pair[0] / 100_000)]:
            body = json.dumps(
                {"status": "ok", "latitude": position[0], "longitude": position[1]}
            )
            replies.append((len(replies), *pair, at(0), 200, 1, body))
    examples = build_training_examples(
        warehouse_with(lookup_replies=replies).read("lookup_replies")
    )
    assert rows(examples, "weight") == [(0.5,)] * 400
    assert fit_surface(examples)[0].terms[0, 0] == pytest.approx((56.5, 3.5), abs=1e-4)


def test_prediction_is_null_without_training_examples(spark, tmp_path):
    data_dir = write_tables(tmp_path, captures=[(1, 1, *CAMDEN, None, None)])
    assert rows(learning.learn_converter(spark, data_dir)) == [(*CAMDEN, 1, None, None)]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_work_areas_converge_and_match_or_beat_densest_squares_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs_sql = f"(SELECT DISTINCT easting, northing FROM captures WHERE {ON_GRID})"
    baseline_sql = f"""
        SELECT avg(easting), avg(northing) FROM {pairs_sql}
        GROUP BY easting // 100000, northing // 100000
        ORDER BY count(*) DESC, easting // 100000, northing // 100000 LIMIT 20
    """
    points, baseline = (
        np.array(connect_duckdb(data_dir).sql(sql).fetchall())
        for sql in (pairs_sql, baseline_sql)
    )

    def squared_distances(centres):
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    areas = rows(learning.learn_work_areas(spark, data_dir))
    centres = [area[1:3] for area in areas]
    assert len(centres) == 20 and centres == sorted(centres)
    assignments = squared_distances(centres).argmin(1)
    cost = squared_distances(centres).min(1).sum()
    cost_at_means = 0
    for index, area in enumerate(areas):
        cluster_points = points[assignments == index]
        (west, south), (east, north) = cluster_points.min(0), cluster_points.max(0)
        assert (area[0], *area[3:]) == (
            index + 1,
            len(cluster_points),
            west,
            east,
            south,
            north,
        )
        cost_at_means += ((cluster_points - cluster_points.mean(0)) ** 2).sum()
    assert 0.99 * cost <= cost_at_means
    assert cost <= squared_distances(baseline).min(1).sum()


def test_one_work_area_per_pair_when_fewer_pairs_than_clusters(spark, tmp_path):
    pairs = [(0, 0), (0, 1), (1, 0), (2, 0), (650_000, 5)]
    data_dir = write_tables(
        tmp_path, captures=[(n, 1, *pair) for n, pair in enumerate(pairs * 2)]
    )
    areas = learning.learn_work_areas(spark, data_dir)
    assert rows(areas, "centre_easting", "centre_northing") == pairs


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_group_accuracy_is_within_tolerance_of_neighbour_vote_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    labels_sql = f"""
        SELECT DISTINCT device_id, g.group_id FROM captures JOIN devices d USING (device_id)
        LEFT JOIN device_groups g ON d.group_id = g.group_id WHERE {ON_GRID}
    """
    baseline_sql = f"""
        WITH visits AS (
            SELECT DISTINCT device_id, group_id, easting // 1000 AS x, northing // 1000 AS y
            FROM {owned("captures")} WHERE {ON_GRID}
        ), guesses AS (
            SELECT a.device_id, a.group_id, b.group_id AS guess, count(DISTINCT b.device_id) AS n
            FROM visits a LEFT JOIN visits b
              ON a.x = b.x AND a.y = b.y AND a.device_id <> b.device_id
            GROUP BY 1, 2, 3
            QUALIFY row_number() OVER (PARTITION BY a.device_id ORDER BY n DESC, guess) = 1
        )
        SELECT avg((guess IS NOT DISTINCT FROM group_id)::int) FROM guesses
    """
    predictions = learning.learn_device_group(spark, data_dir)
    assert_matches_sql(predictions.drop("predicted_group_id"), labels_sql, data_dir)
    assert (
        accuracy(predictions)
        >= connect_duckdb(data_dir).sql(baseline_sql).fetchall()[0][0] - 0.05
    )


def test_group_prediction_does_not_leak_device_label(spark, tmp_path):
    device_rows = [(1, 1), (2, 2), (3, 1), (4, 2), (5, 1)]
    device_eastings = [(1, 0), (2, 0), (3, 5000), (4, 9000), (5, 9000)]
    groups, devices, captures = read_hierarchy(
        spark,
        write_tables(
            tmp_path,
            device_groups=[(1, "one"), (2, "two")],
            devices=device_rows,
            captures=[
                (device_id, device_id, easting, 0)
                for device_id, easting in device_eastings
            ],
        ),
    )
    masked = devices.withColumn(
        "group_id", when(col("device_id") != 1, col("group_id"))
    )
    for df, expected_group in ((devices, 1), (masked, None)):
        predictions = rows(
            suggest_groups(groups, df, captures), "device_id", "predicted_group_id"
        )
        assert predictions == [(1, 2), (2, expected_group), (3, None), (4, 1), (5, 2)]


_LABELS_SQL = f"""
    WITH {CLASSIFIED_REPLIES_CTE}, labels AS (
        SELECT *, lead(outcome = 'ok') OVER (PARTITION BY easting, northing ORDER BY reply_id)
                      AS next_ok
        FROM judged QUALIFY outcome <> 'ok'
    )
"""


def test_retry_brier_score_is_within_tolerance_of_per_status_baseline(
    spark, medium_dir
):
    baseline_sql = f"""{_LABELS_SQL} SELECT avg((next_ok::int - rate) ^ 2) FROM (
        SELECT next_ok, avg(next_ok::int) OVER (PARTITION BY outcome, http_status) AS rate
        FROM labels)
    """
    predictions = learning.learn_retry_success(spark, medium_dir)
    brier_score = predictions.agg(
        avg((col("probability") - col("next_ok").cast("int")) ** 2)
    ).first()
    assert (
        brier_score[0]
        <= connect_duckdb(medium_dir).sql(baseline_sql).fetchall()[0][0] + 0.005
    )


def test_long_failure_streak_outweighs_base_rate(spark, tmp_path):
    # Synthetic replies: 503 errors are transient, except for a few pairs that never succeed.
    ok_body = '{"status": "ok", "latitude": 1, "longitude": 2}'
    attempts = [
        ((easting, 0), status) for easting in range(300) for status in [503] * 4 + [200]
    ]
    attempts += [((easting, 1), 503) for easting in range(5) for _ in range(150)]
    replies = [
        (n, *pair, at(0), status, 1, ok_body)
        for n, (pair, status) in enumerate(attempts)
    ]
    predictions = learning.learn_retry_success(
        spark, write_tables(tmp_path, lookup_replies=replies)
    )
    probability_by_reply = dict(rows(predictions, "reply_id", "probability"))
    assert probability_by_reply[1503] > 0.9 and probability_by_reply[2249] < 0.05


def test_retry_prediction_does_not_leak_future_replies_for_same_pair(
    spark, odd_dir, as_if_large
):
    replies = read_input(spark, odd_dir, "lookup_replies")
    predictions = retry_chances(replies)
    labels_sql = f"{_LABELS_SQL} SELECT reply_id, outcome, next_ok FROM labels"
    assert_matches_sql(predictions.drop("probability"), labels_sql, odd_dir)
    assert all(
        0 <= probability <= 1 for (probability,) in rows(predictions, "probability")
    )
    is_camden = (col("easting") == CAMDEN[0]) & (col("northing") == CAMDEN[1])
    early_reply_ids = replies.filter(is_camden & (col("reply_id") < 1000)).select(
        "reply_id"
    )
    without_future = retry_chances(
        replies.filter(~is_camden | (col("reply_id") < 1000))
    )
    before, after = (
        rows(df.join(early_reply_ids, "reply_id"), "reply_id", "probability")
        for df in (predictions, without_future)
    )
    assert before and before == after
