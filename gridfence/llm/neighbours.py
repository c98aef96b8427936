"""Nearest-neighbour search by inner product, using one vantage-point tree per vector shard.

Shards and query blocks are bounded in size. Each (shard, block) pair is searched independently,
and only each shard's top k results per query are passed to the final merge.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from gridfence.llm.vantage_tree import TreeSearch, VantageTree
from gridfence.operators.sequence import top_n_per_group
from gridfence.sources.scratch import materialize

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096

_TREE_SCHEMA = "shard int, dimensions int, place bigint, vec_id bigint, embedding array<double>, radius double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding`, cast to doubles, for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty or all zero, or that contain a
    null, NaN or infinity. Deduplicates by id, keeping the lexicographically greatest vector.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_nonzero = exists(embedding, lambda x: x != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: `trees` is a plain table that can be saved, `shards` is the shard count."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> "VectorIndex":
        """Index all valid vectors, sharding by id so that duplicate vectors can't cause skew."""

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(
                shard["vec_id"].to_numpy(), _embedding_matrix(shard)
            )
            ordered_shard = shard.take(pc.index_in(tree.ids, shard["vec_id"]))
            positions = pa.array(np.arange(len(shard)))
            return ordered_shard.append_column("place", positions).append_column(
                "radius", [tree.radii]
            )

        sharded_vectors, num_shards = _partition_vectors(vectors, shard_rows, "shard")
        trees = sharded_vectors.groupBy("shard", "dimensions").applyInArrow(
            build_tree, _TREE_SCHEMA
        )
        return cls(materialize(trees), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 1.0,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Find the `k` nearest neighbours of each valid query.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the inner product
        in double precision, and ties go to the smaller id. A `relaxation` of 1 gives an exact
        search; higher values prune more and may miss neighbours. Candidates are the vectors with
        the query's dimensionality, excluding the one with its id. If there are fewer than k, all
        are returned. Other columns are ignored, and an empty index or query set gives no rows.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and the relaxation must be at least 1")

        def search_tree(shard: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = block["vec_id"].to_numpy()
            if not (len(shard) and len(block)):
                return _build_results_table(
                    query_ids[:0], np.empty((0, k), np.int64), np.empty((0, k))
                )
            shard = shard.sort_by("place")
            ids = shard["vec_id"].to_numpy()
            radii = shard["radius"].to_numpy()
            tree = VantageTree(ids, _embedding_matrix(shard), radii)
            top_k = TreeSearch(tree, query_ids, _embedding_matrix(block), k, relaxation)
            return _build_results_table(query_ids, top_k.ids, top_k.scores)

        query_blocks, num_blocks = _partition_vectors(queries, block_queries, "block")
        cogroup_keys = ["shard", "block", "dimensions"]
        candidates = (
            self.trees.withColumn("block", _explode_range(num_blocks))
            .groupBy(cogroup_keys)
            .cogroup(
                query_blocks.withColumn("shard", _explode_range(self.shards)).groupBy(
                    cogroup_keys
                )
            )
            .applyInArrow(search_tree, "query_id bigint, vec_id bigint, score double")
        )
        nearest = top_n_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, relaxation: float) -> float:
        """Return recall@k of an approximate search, or 1 if there are no exact neighbours."""
        approximate = self.search(queries, k, relaxation).select(
            "query_id", "vec_id", "rank"
        )
        exact = self.search(queries, k).select("query_id", "vec_id")
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
        return num_found / num_expected if num_expected else 1.0


def _partition_vectors(
    vectors: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash valid vectors by id into groups of about `group_size`. Also return the group count."""
    valid_vectors = materialize(filter_valid_vectors(vectors))
    num_groups = max(1, math.ceil(valid_vectors.count() / group_size))
    group_id = pmod(xxhash64("vec_id"), lit(num_groups)).cast("int")
    return (
        valid_vectors.withColumns(
            {group_col: group_id, "dimensions": size("embedding")}
        ),
        num_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _build_results_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    query_idx, rank_idx = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[query_idx, rank_idx],
            "score": scores[query_idx, rank_idx],
        }
    )
