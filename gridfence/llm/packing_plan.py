"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021): enumerate
the combinations of a few lengths that fill a window, solve for the repeat counts that best match
the histogram, round them, and pack the remainder greedily. The cost depends on the window size,
not on the number of documents.
"""

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern of (length, piece count) `runs` and the number of `sequences` using it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence."""
        return sum(length * num_pieces for length, num_pieces in self.runs)


def plan_layouts(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = 3,
    length_classes: int = 256,
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the histogram.

    The solver uses combinations of at most `max_depth` pieces, with lengths rounded up into at most
    `length_classes` buckets. The greedy step has neither limit and fills the gaps left by rounding.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"pieces must have 1 to {window} tokens")
    bucket_width = math.ceil(window / length_classes)
    num_buckets = window // bucket_width
    remaining = Counter(histogram)
    buckets = [
        range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(1, num_buckets + 1)
    ]
    bucket_counts = np.array(
        [sum(remaining[length] for length in bucket) for bucket in buckets], float
    )

    combinations = list(integer_partitions(num_buckets, max_depth, num_buckets))
    packing_matrix = np.zeros((num_buckets, len(combinations)))
    for column, sizes in enumerate(combinations):
        for size in sizes:
            packing_matrix[size - 1, column] += 1
    layouts = []
    for sizes, repeats in zip(
        combinations, np.rint(nonnegative_least_squares(packing_matrix, bucket_counts))
    ):
        layouts += _fill_sequences(
            [buckets[size - 1] for size in sizes], int(repeats), remaining
        )
    return _best_fit_decreasing(layouts, +remaining, window)


def integer_partitions(
    total: int, max_parts: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing partitions of `total` with at most `max_parts` parts <= `max_size`."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_size), math.ceil(total / max_parts) - 1, -1):
            for rest in integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises `||matrix @ x - target||`, using the Lawson-Hanson method.

    The solution has no more non-zero entries than the matrix has rows, so rounding error is small.
    """
    columns = np.ascontiguousarray(matrix.T)
    tolerance = 1e-8 * np.abs(target).max(initial=1)
    passive_set = np.empty(0, int)
    coeffs = np.empty(0)
    for _ in range(10 * len(target)):
        dual = columns @ (target - coeffs @ columns[passive_set])
        dual[passive_set] = 0
        if dual.max() <= tolerance:
            break
        passive_set = np.append(passive_set, dual.argmax())
        coeffs = np.append(coeffs, 0)
        while True:
            basis = columns[passive_set]
            unconstrained = np.linalg.solve(basis @ basis.T, basis @ target)
            if not len(infeasible := np.flatnonzero(unconstrained < 0)):
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop it.
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)
            drop_index = infeasible[step_sizes.argmin()]
            passive_set = np.delete(passive_set, drop_index)
            coeffs = np.delete(coeffs, drop_index)
        coeffs = unconstrained
    solution = np.zeros(len(columns))
    solution[passive_set] = coeffs
    return solution


def _fill_sequences(
    buckets: list[range], repeats: int, remaining: Counter
) -> Iterator[Layout]:
    """Fill up to `repeats` sequences with one piece per bucket, deducting them from `remaining`."""
    while repeats:
        selected = Counter()
        for bucket in buckets:
            length = next(
                (size for size in bucket if remaining[size] > selected[size]), None
            )
            if length is None:
                return
            selected[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in selected.items()}
        )
        repeats -= num_sequences
        yield Layout(tuple(selected.items()), num_sequences)


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter, window: int
) -> list[Layout]:
    """Pack the remaining pieces by best-fit decreasing, updating identical sequences in bulk."""
    insertion_order = itertools.count()
    by_free_space: list[tuple[int, int, Layout]] = []

    def insert_layout(layout: Layout) -> None:
        if layout.sequences:
            bisect.insort(
                by_free_space, (window - layout.tokens, next(insertion_order), layout)
            )

    for layout in [*layouts, Layout((), remaining.total())]:
        insert_layout(layout)
    for length, num_remaining in sorted(remaining.items(), reverse=True):
        while num_remaining:
            free_space, _, layout = by_free_space.pop(
                bisect.bisect_left(by_free_space, (length,))
            )
            num_pieces = min(free_space // length, num_remaining)
            num_sequences = min(layout.sequences, num_remaining // num_pieces)
            insert_layout(Layout((*layout.runs, (length, num_pieces)), num_sequences))
            insert_layout(Layout(layout.runs, layout.sequences - num_sequences))
            num_remaining -= num_pieces * num_sequences
    return [layout for _, _, layout in by_free_space if layout.runs]
