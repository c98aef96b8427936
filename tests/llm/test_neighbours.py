"""Tests that vantage-point tree search is exact at relaxation 1 and prunes more above it."""

import math

import numpy as np
import pytest

from gridfence.llm.neighbours import VectorIndex
from gridfence.llm.queries import nearest_embeddings
from gridfence.llm.vantage_tree import TreeSearch, VantageTree
from tests.llm.corpus import make_dataframe, stored
from tests.tables import rows


def brute_force_neighbours(records, k):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in records
        if vec_id is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    neighbours = []
    for query_id, query in sorted(
        item for item in valid_vectors.items() if item[0] % 20 == 0
    ):
        scores = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1].item(), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        neighbours += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scores[:k])
        ]
    return neighbours


def make_clustered_vectors(count, dimensions=6):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, dimensions))
    vectors = centres[rng.integers(0, 30, count)] + rng.normal(
        0, 0.2, (count, dimensions)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_query_matches_brute_force(spark, corpus_dir):
    result_df = nearest_embeddings(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert rows(result_df) == brute_force_neighbours(
        stored(corpus_dir, "embeddings"), 20
    )


def test_search_is_exact_across_shards_and_blocks_with_varying_norms_and_skew(spark):
    vectors = make_clustered_vectors(1500) * np.random.default_rng(2).uniform(
        0.2, 3, (1500, 1)
    )
    vectors[::3] = vectors[0] * 3
    records = list(enumerate(vectors.astype(np.float32).tolist()))
    embeddings_df = make_dataframe(spark, records, "embeddings")
    index = VectorIndex.build(embeddings_df, shard_rows=600)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.shards == 3
    assert rows(
        index.search(queries_df, 7, block_queries=30)
    ) == brute_force_neighbours(records, 7)
    assert (
        index.recall(queries_df, 7, relaxation=1000)
        < index.recall(queries_df, 7, relaxation=1)
        == 1
    )


def test_relaxation_trades_recall_for_fewer_comparisons():
    vectors = make_clustered_vectors(20_000)
    ids = np.arange(20_000)
    tree = VantageTree.build(ids, vectors)
    exact, relaxed = (
        TreeSearch(tree, ids[:200], vectors[:200], 10, relaxation)
        for relaxation in (1, 2)
    )
    expected_ids = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:11]
    assert np.array_equal(exact.ids, expected_ids)
    assert relaxed.comparisons < 0.8 * exact.comparisons < 0.1 * 200 * 20_000
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(relaxed.ids, expected_ids)
            ]
        )
        > 0.9
    )


def test_rejects_relaxation_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        VectorIndex(spark.range(0), 1).search(spark.range(0), 5, relaxation=0.5)
