"""Shared tokenizer utilities: token ID storage format, vocabulary loading and a piece cache.

A text's `ids` are packed into one binary value of little-endian uint32s, the format that training
data loaders read. Spark can measure, slice and hash it without unpacking.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

from gridfence.llm.batches import as_bytes, split_bytes, flatten_bytes
from gridfence.sources.location import Location

TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache limits per Python worker. Ordinary words hit the entry limit, long blobs the byte limit.
MAX_CACHED_PIECES = 600_000
MAX_CACHED_BYTES = 32 << 20


def token_count(column: str = "ids") -> Column:
    """Return the number of token IDs in a binary column."""
    return (octet_length(column) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of a vocabulary file in `directory`, which defaults to TOKENIZER_DIR.

    A directory without a URI scheme is local to the machine that submits the job.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{directory}/{name}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file. Its content is broadcast, so executors need no access to the file."""
    return Location(spark, path).read_bytes()


class PieceCache:
    """Encodes texts piece by piece, calling `encode_fn` only on cache misses.

    Pieces and their token IDs are stored in two Arrow arrays, using a fifth of a dict's memory.
    Frequent pieces tend to be cached early, so a full cache evicts its newest quarter.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], list[bytes]],
        capacity: int = MAX_CACHED_PIECES,
        max_bytes: int = MAX_CACHED_BYTES,
    ) -> None:
        self._encode = encode_fn
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._pieces)

    def encode(
        self, data: np.ndarray, piece_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        """Return each text's token IDs. Offsets index `data`; pieces must partition each text."""
        dict_encoded = split_bytes(data, piece_offsets).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids, id_offsets = flatten_bytes(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        self._forget_if_full()
        return split_bytes(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _remember(self, unique_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any missing pieces, and return the cache index of each piece."""
        # Build the hash table on the small set of requested pieces instead of the larger cache.
        matches = pc.index_in(self._pieces, unique_pieces)
        indices = np.full(len(unique_pieces), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            new_pieces = unique_pieces.take(misses)
            encoded = pa.array(self._encode(as_bytes(new_pieces)), pa.binary())
            indices[misses] = len(self) + np.arange(len(misses))
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, encoded])
        return indices

    def _forget_if_full(self) -> None:
        cached_bytes = self._pieces.total_values_length + self._ids.total_values_length
        if len(self) > self._capacity or cached_bytes > self._max_bytes:
            end_offsets = (
                flatten_bytes(self._pieces)[1] + flatten_bytes(self._ids)[1]
            )[1:]
            max_entries = int(
                np.searchsorted(end_offsets, self._max_bytes * 3 // 4, side="right")
            )
            num_retained = min(self._capacity * 3 // 4, max_entries)
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )
