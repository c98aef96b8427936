"""Tests that compare the skew-handling operators with brute-force implementations."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, spark_partition_id

from gridfence.functions.boxes import BoundingBox
from gridfence.operators.bands import with_containing_boxes
from gridfence.operators.components import connected_components
from gridfence.operators.sequence import with_run_numbers, with_row_numbers
from gridfence.operators.skew import HotKeys, fits_broadcast, lookup_join
from gridfence.session import BROADCAST_BYTES, overridden
from tests.brute_force import find_connected_components
from tests.tables import rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 400 END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "hash(id) AS value")


def get_largest_partition_share(df):
    with overridden(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup = spark.range(450).selectExpr(
        "CAST(id % 300 AS int) AS key", "id AS payload"
    )
    assert rows(lookup_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    lookup = spark.range(400).toDF("key")
    assert get_largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(lookup_join(skewed, lookup, ["key"], "left"))
        < 1 / 4
    )


@pytest.mark.parametrize(
    ("limit", "method"),
    [(6400, "BroadcastHashJoin"), (800, "ShuffledHashJoin"), (799, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_size(
    spark, as_if_large, skewed, capsys, limit, method
):
    lookup = spark.range(400).toDF("key")
    with overridden(spark, {BROADCAST_BYTES.key: limit}):
        joined = lookup_join(skewed, lookup, ["key"], "left")
    joined.explain()
    assert method in capsys.readouterr().out
    assert rows(joined) == rows(skewed.join(lookup, "key", "left"))


def test_salted_join_distributes_duplicate_rows(spark, as_if_large):
    duplicates = spark.range(0, 3000, 1, 40).selectExpr(
        "if(id % 3 = 0, 7, id % 400) AS key"
    )
    assert (
        get_largest_partition_share(
            lookup_join(duplicates, spark.range(400).toDF("key"), ["key"])
        )
        < 1 / 3
    )


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    with overridden(spark, {BROADCAST_BYTES.key: 1000}):
        assert fits_broadcast(spark.range(10).withColumn("name", lit("short")))
        assert not fits_broadcast(spark.range(10).withColumn("name", lit("long" * 50)))
        assert not fits_broadcast(
            spark.range(10).withColumn("items", lit(list(range(50))))
        )


def test_small_tables_have_no_hot_keys(skewed):
    assert not HotKeys.find(skewed, ["key"])


def test_skew_aware_row_numbering_matches_plain_window(as_if_large, skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    expected = skewed.select(
        "id", row_number().over(window), lag("id").over(window), lead("id").over(window)
    )
    numbered = with_row_numbers(skewed, ["key"], ["value", "id"], adjacent=col("id"))
    assert rows(numbered, "id", "row_no", "previous", "next") == rows(expected)
    assert get_largest_partition_share(numbered.filter("row_no > 0")) < 1 / 3


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    path_nodes = rng.sample(range(-(10**15), 10**15), 200)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(node, node + 1) for node in range(200)]
    edges += [(1000, leaf) for leaf in range(1001, 1250)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    edges += [(5000, 5000), (0, 1), (1, 0)]
    components = {}
    labelled = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    for node, component in rows(labelled):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == find_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 200])
def test_containing_boxes_for_positions_on_and_near_boundaries(spark, count):
    rng = random.Random(count)
    bounds = [
        -math.inf,
        -1e300,
        0.0,
        5e-324,
        math.inf,
        *[step / 10 for step in range(1, 9)],
    ]
    spans = [
        (sorted(rng.sample(bounds, 2)), sorted(rng.sample(bounds, 2)))
        for _ in range(count)
    ]
    spans.sort(key=lambda span: span[0][1] - span[0][0])
    boxes = [
        BoundingBox(north, south, west, east) for (south, north), (west, east) in spans
    ]
    adjacent = [
        math.nextafter(bound, side)
        for bound in bounds
        for side in (-math.inf, math.inf)
    ]
    values = [None, math.nan, -0.0, *bounds, *adjacent]
    positions = list(enumerate((lat, lon) for lat in values for lon in values))

    def match_boxes(lat, lon):
        matches = [
            index
            for index, box in enumerate([] if None in (lat, lon) else boxes)
            if box.south <= lat <= box.north and box.west <= lon <= box.east
        ]
        return len(matches), min(matches, default=None)

    df = spark.createDataFrame(
        [(row_id, *position) for row_id, position in positions],
        "id bigint, latitude double, longitude double",
    )
    actual = rows(with_containing_boxes(df, boxes), "id", "box_count", "first_box")
    assert actual == [
        (row_id, *match_boxes(*position)) for row_id, position in positions
    ]


@pytest.mark.usefixtures("as_if_large")
def test_run_numbers_are_continuous_across_hot_key_slices(spark):
    rng, expected = random.Random(3), []
    # Each tuple is (group key, row count, probability that the value changes between rows).
    for key, size, change_prob in [
        (7, 600, 0.3),
        (None, 300, 0.01),
        (8, 300, 0),
        (9, 3, 1),
        (1, 1, 0),
    ]:
        run_no = 1
        for _ in range(size):
            expected.append((len(expected), key, run_no))
            run_no += rng.random() < change_prob
    shuffled = [(index, key, run_no % 2) for index, key, run_no in expected]
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "place int, key int, value int")
    value_changed = col("value") != col("previous")
    numbered = with_run_numbers(df, ["key"], ["place"], col("value"), value_changed)
    assert rows(numbered, "place", "key", "run_no") == expected
