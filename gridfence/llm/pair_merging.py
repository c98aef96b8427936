"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair until no ranked pair remains.

Ties go to the leftmost pair. A token's rank is also its id.
"""

import heapq

import numpy as np
import pandas as pd

from gridfence.llm.batches import as_bytes, lengths_to_offsets, split_bytes
from gridfence.llm.token_ids import TOKEN_ID_DTYPE

_NO_RANK = np.iinfo(np.int32).max
# Vectorised merging takes one pass per merge, so its cost is quadratic in the piece length.
_SHORT_PIECE_LENGTH = 32


class PairMerger:
    """Encodes pieces of text as token ids using a vocabulary's BPE `ranks`."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_RANK], np.int32)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed token ids. Pieces already in the vocabulary skip merging."""
        encoded: dict[bytes, bytes] = {}
        by_length: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in self._ranks:
                encoded[piece] = self._ranks[piece].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > _SHORT_PIECE_LENGTH:
                encoded[piece] = np.array(
                    self._merge_with_heap(piece), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                by_length.setdefault(len(piece), []).append(piece)
        encoded |= self._merge_side_by_side(by_length)
        return [encoded[piece] for piece in pieces]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._pair_ranks[indices].reshape(left.shape)

    def _merge_side_by_side(
        self, by_length: dict[int, list[bytes]]
    ) -> dict[bytes, bytes]:
        """Run vectorised merges on a matrix with one row per piece, removing one column per pass.

        A piece is added when the matrix width equals its length, and removed once fully merged.
        """
        encoded: dict[bytes, bytes] = {}
        max_width = max(by_length, default=1)
        pieces = np.empty(0, object)
        ids = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_pieces = by_length.get(width, [])
            new_ids = self._byte_ids[
                np.frombuffer(b"".join(new_pieces), np.uint8)
            ].reshape(-1, width)
            pieces = np.concatenate([pieces, np.array(new_pieces, object)])
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])

            done = ranks.min(axis=1) == _NO_RANK
            packed = split_bytes(
                ids[done].astype(TOKEN_ID_DTYPE),
                lengths_to_offsets(np.full(done.sum(), width)),
            )
            encoded.update(zip(pieces[done], as_bytes(packed)))
            pieces = pieces[~done]
            ids, ranks = self._merge_once(ids[~done], ranks[~done])
        return encoded

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's lowest-ranked pair and update the ranks of the two adjacent pairs."""
        rows = np.arange(len(ids))
        best_pair = ranks.argmin(axis=1)
        prefix_mask = np.arange(ranks.shape[1]) < best_pair[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ids[rows, best_pair] = ranks[rows, best_pair]
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pair in (best_pair - 1, best_pair):
            in_bounds = (pair >= 0) & (pair < ranks.shape[1])
            row, left = rows[in_bounds], pair[in_bounds]
            ranks[row, left] = self._rank_of(ids[row, left], ids[row, left + 1])
        return ids, ranks

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in O(n log n) using a heap and a linked list of tokens."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = ends[start]
            if start < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
