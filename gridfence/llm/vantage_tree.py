"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the
unit sphere with an extra coordinate, which is zero for queries (Bachrach et al., 2014). After this
transform, a larger inner product means a smaller Euclidean distance.

The tree is stored implicitly, without pointers. Each node is a contiguous range of rows: the
vantage point, then the half of the remaining rows inside its radius, then the half outside it.
"""

from dataclasses import dataclass

import numpy as np

from gridfence.llm.batches import run_starts

LEAF_ROWS = 128

# Floating-point tolerances: absolute for unit-sphere distances, relative for inner products.
_DISTANCE_MARGIN = 1e-6
_SCORE_MARGIN = 1e-10


@dataclass(frozen=True)
class VantageTree:
    """The `ids` and `vectors` of one shard in tree order, and the radius of each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        """Build a tree from vectors with unique IDs. The result is independent of input order."""
        scaled = vectors / _norms(vectors).max()
        points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        order, radii = np.argsort(ids), np.zeros(len(ids))
        nodes = [range(len(ids))]
        for node in nodes:
            if len(node) > LEAF_ROWS:
                members = order[node.start : node.stop]
                node_points = points[members]
                # Use an outlier as the vantage point to maximize the spread of distances.
                vantage = (node_points @ node_points.mean(axis=0)).argmin()
                distances = np.linalg.norm(node_points - node_points[vantage], axis=1)
                distance_order = np.argsort(distances, kind="stable")
                members[:] = members[distance_order]
                inner, outer = _split_node(node)
                radii[node.start] = distances[distance_order[len(inner)]]
                nodes += [inner, outer]
        return cls(ids[order], vectors[order], radii)


class TreeSearch:
    """Finds the top `k` rows of a tree for each query, excluding the row with the query's own ID.

    By the triangle inequality, the distance to a node's boundary is a lower bound on the distance
    to any row on the other side. That subtree is pruned if `relaxation` times the bound exceeds the
    current kth-best distance. Queries traverse the tree as a batch, so each leaf is scored with
    one matrix multiplication.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._own_ids = ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        self._greatest = _norms(queries) * _norms(tree.vectors).max()
        self._home = np.zeros(len(ids), int)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.comparisons = 0

        root = range(len(tree.ids))
        query_idx = np.arange(len(ids))
        self._visit_home(root, query_idx)
        self._visit_rest(root, query_idx)

    def _visit_home(self, node: range, query_idx: np.ndarray) -> None:
        """Search the leaf containing each query to get an initial pruning bound."""
        if len(node) <= LEAF_ROWS:
            self._home[query_idx] = node.start
            self._compare(node, query_idx)
        elif len(query_idx):
            inner, outer = _split_node(node)
            is_outside = self._beyond_radius(node, query_idx) > 0
            self._visit_home(inner, query_idx[~is_outside])
            self._visit_home(outer, query_idx[is_outside])

    def _visit_rest(self, node: range, query_idx: np.ndarray) -> None:
        if len(node) <= LEAF_ROWS:
            self._compare(node, query_idx[self._home[query_idx] != node.start])
        elif len(query_idx):
            self._compare(node[:1], query_idx)
            signed_distance = self._beyond_radius(node, query_idx)
            for child, bound in zip(
                _split_node(node), (signed_distance, -signed_distance)
            ):
                cutoff = (
                    self._distance(self.scores[query_idx, -1], query_idx)
                    + _DISTANCE_MARGIN
                )
                self._visit_rest(
                    child,
                    query_idx[
                        ~((bound - _DISTANCE_MARGIN) * self._relaxation > cutoff)
                    ],
                )

    def _distance(self, scores: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / self._greatest[query_idx], 0))

    def _beyond_radius(self, node: range, query_idx: np.ndarray) -> np.ndarray:
        scores = self._queries[query_idx] @ self._tree.vectors[node.start]
        return self._distance(scores, query_idx) - self._tree.radii[node.start]

    def _compare(self, rows: range, query_idx: np.ndarray) -> None:
        """Select candidates by matmul, whose rounding varies, then rescore deterministically."""
        self.comparisons += len(rows) * len(query_idx)
        queries = self._queries[query_idx]
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        is_not_self = self._own_ids[query_idx, None] != ids
        approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        cutoff = self.scores[query_idx, -1]
        if len(rows) > self._k and np.isinf(cutoff).any():
            cutoff = np.maximum(
                cutoff, np.partition(approx_scores, -self._k, axis=1)[:, -self._k]
            )
        cutoff = cutoff - _SCORE_MARGIN * self._greatest[query_idx]
        query_pos, row_pos = np.nonzero(
            is_not_self & (approx_scores >= cutoff[:, None])
        )
        if len(query_pos):
            scores = np.zeros(len(query_pos))
            for query_coords, vector_coords in zip(queries.T, vectors.T):
                scores += query_coords[query_pos] * vector_coords[row_pos]
            self._keep_best(query_idx[query_pos], ids[row_pos], scores)

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, self._k)])
        ids = np.concatenate([ids, self.ids[updated_idx].ravel()])
        scores = np.concatenate([scores, self.scores[updated_idx].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[run_starts(query_idx[order])[:, None] + np.arange(self._k)]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_k], scores[top_k]


def _split_node(node: range) -> tuple[range, range]:
    middle = (len(node) + 1) // 2
    return node[1:middle], node[middle:]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
