"""Brute-force reference implementations of the package's distributed algorithms."""

from collections.abc import Iterable

import numpy as np


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    component_by_node = {node: [node] for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger += smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return sorted(
        sorted(members)
        for node, members in component_by_node.items()
        if node == members[0]
    )


def mean_distance(points: np.ndarray, centre: Iterable[float]) -> float:
    """Return the mean Euclidean distance from `points` to `centre`."""
    return float(np.hypot(*(points - centre).T).mean())


def min_mean_distance(points: np.ndarray) -> float:
    """Return the minimum mean distance, trying the Weiszfeld estimate and each point as the centre."""
    centre = points.mean(axis=0)
    for _ in range(400):
        weights = 1 / np.maximum(np.hypot(*(points - centre).T), 1e-6)
        centre = weights @ points / weights.sum()
    return min(
        mean_distance(points, candidate)
        for candidate in [centre, *np.unique(points, axis=0)]
    )
