"""Similarity join of 64-bit fingerprints within Hamming distance 4, using Golay fuzzy hashing.

Each fingerprint is split into three segments. With up to four differing bits, either one segment
matches exactly and another differs by at most two bits, or all three differ by at most two.
Segments within two bits share a Golay key, so near-duplicates collide in at least one of 7 tables:

- six keyed by one exact segment and a Golay key of another (33 or 34 bits), and
- one keyed by a Golay key of each segment (36 bits).

The shuffle key, or *route*, is the join key without its last Golay key. Each task appends that
part, joins on the full key and verifies the distance. Keys this long keep random collisions rare
across billions of fingerprints, and only about 34 small rows per fingerprint are shuffled.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    xxhash64,
    zeroifnull,
)

from gridfence.llm.batches import offsets_to_parent_indices, run_starts
from gridfence.llm.golay import INDEX_BITS, nearby_codewords
from gridfence.operators.components import union_edges
from gridfence.operators.skew import lookup_join
from gridfence.sources.scratch import materialize

MAX_DISTANCE = 4
TILE_ROWS = 65_536

# The bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
# Per hash table: the exact-match segment, if any, and the segment that supplies the last Golay key.
_TABLES = [*itertools.permutations(range(3), 2), (None, 2)]
_TABLE_SHIFT = 2 * INDEX_BITS
_ROUTE_BITS = _TABLE_SHIFT + 3
_SAMPLES_PER_TILE = 256


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges `a`, `b` spanning the connected components of distinct, similar fingerprints.

    Tasks merge matching pairs with union-find and emit one edge per fingerprint, so a cluster never
    expands into all its pairs. No task holds much more than `tile_rows` rows of one route.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys cover 0 to {MAX_DISTANCE} differing bits, not {max_distance}"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, tile_fingerprints in _rebatch_by_tile(batches):
            yield _join_and_verify(tiles, tile_fingerprints, max_distance)

    tiled_df = (
        _assign_tiles(fingerprints, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(find_edges, "a bigint, b bigint").distinct()


def compute_routes(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of routes (shuffle keys) and the fingerprints they belong to."""
    segments = _split_segments(fingerprints)
    routes, routed_fingerprints = [], []
    for table_id, (exact_segment, _) in enumerate(_TABLES):
        if exact_segment is None:
            row_indices, first_keys = nearby_codewords(segments[0])
            first_indices, second_keys = nearby_codewords(segments[1][row_indices])
            keys = first_keys[first_indices] << INDEX_BITS | second_keys
            values = fingerprints[row_indices[first_indices]]
        else:
            keys = segments[exact_segment]
            values = fingerprints
        routes.append(table_id << _TABLE_SHIFT | keys)
        routed_fingerprints.append(values)
    return np.concatenate(routes), np.concatenate(routed_fingerprints)


def _split_segments(fingerprints: np.ndarray) -> np.ndarray:
    return np.stack(
        [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]
    )


def _explode_routes(fingerprints: DataFrame) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routes, routed_fingerprints = compute_routes(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch({"route": routes, "fingerprint": routed_fingerprints})

    return fingerprints.select("fingerprint").mapInArrow(
        explode_batches, "route bigint, fingerprint bigint"
    )


def _assign_tiles(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per fingerprint and assigned `tile`. A tile's low bits are its route.

    Most routes map to one tile. A skewed route is split into blocks, with one tile per block pair.
    Skew is detected from a sample, which affects partitioning but not the result.
    """
    sample_modulus = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    )
    skewed_routes = materialize(
        _explode_routes(sample)
        .groupBy("route")
        .agg(ceil(2 * sample_modulus * count("*") / tile_rows).alias("blocks"))
        .filter(col("blocks") > 2)
    )
    num_blocks = col("blocks")
    block = pmod(F.hash("fingerprint"), num_blocks)
    block_pairs = transform(
        array_remove(sequence(lit(0), num_blocks - 1), block),
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    tile = shiftleft(zeroifnull("meeting"), _ROUTE_BITS) + col("route")
    return (
        lookup_join(_explode_routes(fingerprints), skewed_routes, ["route"], "left")
        .select("route", "fingerprint", explode_outer(block_pairs).alias("meeting"))
        .select(tile.alias("tile"), "fingerprint")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup tile-sorted batches into `[tiles, fingerprints]` arrays that never split a tile."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_tiles, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_tiles
    yield buffer


def _join_and_verify(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Self-join on the full key, verify distances, and return edges to each component's minimum."""
    table_ids = (tiles & (1 << _ROUTE_BITS) - 1) >> _TABLE_SHIFT
    last_segments = np.array([last for _, last in _TABLES])[table_ids]
    row_indices, last_keys = nearby_codewords(
        np.choose(last_segments, _split_segments(fingerprints))
    )
    keys = (
        offsets_to_parent_indices(np.append(run_starts(tiles), len(tiles)))[row_indices]
        << INDEX_BITS
        | last_keys
    )
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    node_ids = row_to_node[row_indices[sort_order]]
    bits = nodes.view(np.uint64)[node_ids]
    candidate_counts = (
        np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    )

    parent = np.arange(len(nodes))
    active = np.flatnonzero(candidate_counts)
    for offset in range(1, candidate_counts.max(initial=0) + 1):
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        parent = union_edges(parent, node_ids[matches], node_ids[matches + offset])
        active = active[candidate_counts[active] > offset]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]})
