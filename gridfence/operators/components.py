"""Connected components by iterative graph contraction.

In each pass, every task contracts its partition's edges into stars, each centred on the node
that ranks first in a new random order. A node that appears in the stars of several tasks links
their centres, and those links are the edges of the next pass. The graph never grows, and it
loses a constant fraction of its nodes per pass on average (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). When adjacent nodes have similar ids, as in a spatial
graph, the first pass contracts nearly the whole graph.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from gridfence.operators.skew import lookup_join
from gridfence.session import EDGES_PER_TASK
from gridfence.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of an undirected graph whose edges are the bigint columns `a` and `b`.

    The result has one row per `node`. Its `component` is an arbitrary representative node,
    shared by all nodes of that component.
    """
    spark = edges.sparkSession
    edges_per_task = EDGES_PER_TASK.get(spark)
    edges = materialize(edges.select("a", "b"))
    num_partitions = max(
        math.ceil(edges.count() / edges_per_task), spark.sparkContext.defaultParallelism
    )
    labels_by_pass = []
    while num_partitions:
        stars = materialize(
            _contract_to_stars(
                edges, num_partitions, edges_per_task, seed=len(labels_by_pass)
            )
        )
        labels = stars.groupBy("node").agg(F.min("centre").alias("component"))
        labels_by_pass.append(labels)
        if num_partitions == 1:
            break
        edges = materialize(
            stars.join(labels, "node")
            .filter(col("centre") != col("component"))
            .select(col("centre").alias("a"), col("component").alias("b"))
            .distinct()
        )
        num_partitions = math.ceil(edges.count() / edges_per_task)
    return functools.reduce(_propagate_labels, reversed(labels_by_pass))


def union_edges(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges from `a` to `b` to a union-find array where each node points to its set's minimum."""
    while (is_disjoint := parent[a] != parent[b]).any():
        a = parent[a[is_disjoint]]
        b = parent[b[is_disjoint]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate the final labels of a later pass to the nodes of the previous pass."""
    final_labels = later.select(
        col("node").alias("component"), col("component").alias("final")
    )
    joined = lookup_join(earlier, final_labels, ["component"], "left")
    return materialize(
        joined.select("node", coalesce("final", "component").alias("component"))
    )


def _contract_to_stars(
    edges: DataFrame, num_partitions: int, edges_per_task: int, seed: int
) -> DataFrame:
    """Range-partition edges by their higher-ranked endpoint and contract each partition to stars."""
    ranked = edges.select(
        "a",
        "b",
        *[xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank") for endpoint in "ab"],
    )
    a_ranks_higher = col("a_rank") > col("b_rank")
    higher_ranked = when(a_ranks_higher, col("a")).otherwise(col("b"))
    lower_ranked = when(a_ranks_higher, col("b")).otherwise(col("a"))

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * edges_per_task:
                yield _find_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_components(pa.Table.from_batches(buffer))

    partitioned = (
        ranked.repartitionByRange(num_partitions, higher_ranked, lower_ranked)
        if num_partitions > 1
        else ranked.coalesce(1)
    )
    return partitioned.mapInArrow(contract_in_chunks, "node bigint, centre bigint")


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in `edges` to the lowest-ranked node reachable through those edges."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.argsort(rank_order)[inverse].reshape(2, -1)
    parent = union_edges(np.arange(len(nodes)), a, b)
    return pa.record_batch({"node": nodes, "centre": nodes[parent]})
