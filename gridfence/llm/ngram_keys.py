"""Encode word n-grams as 64-bit keys and serialize arrays of them for shuffling.

Frequent words get small ids. An n-gram of such words is keyed by bit-packing their ids, with the
last word in the lowest bits. Ids are never zero, so a shorter n-gram is simply a smaller number.
Any other word, and any n-gram containing one, gets a negative key: a 63-bit hash of its words. The
number of words is therefore unbounded, and ids only serve to make most keys compress well. Hashed
keys can't be decoded, so n-grams are also represented as token matrices (`spellings`), with one
column per n-gram and shorter n-grams zero-padded at the top.

One Spark row per n-gram would be several times the size of the text, so tasks exchange *payloads*
instead: rows of sorted, compressed arrays.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from gridfence.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    run_starts,
)

# In a payload, HASHED is the placeholder for a word without an id.
START, END, HASHED, FIRST_WORD = 1, 2, 3, 4
# Two ids below this form a *common pair*. Ids are ranked by frequency, so no other pair is hot.
COMMON_IDS = 512
BLOCK_BYTES = 4 << 20

# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT = np.int64(-1 << 63)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


def id_bits(order: int) -> int:
    """Return the number of bits per word id in a key of the given order."""
    return min(63 // order, 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, split them on whitespace, and return the word hashes and text offsets."""
    lowercase = pc.utf8_lower(texts).cast(pa.large_string())
    space, empty = pa.array([" ", ""], lowercase.type)
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(lowercase, empty, space)
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return _hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, text_offsets
    )


class KeyTable:
    """A hash table over unique keys. Several times faster than binary search on large tables."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int) -> None:
        self._keys = pd.Index(keys)
        self._values = np.append(values, values.dtype.type(default))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        return self._values[self._keys.get_indexer(keys)]


@dataclass(frozen=True)
class Vocabulary:
    """The `hashes` of the words that have ids, most frequent first as small ids compress best."""

    hashes: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token keys, with each text wrapped in START and END, and the text offsets."""
        hashes, offsets = hash_words(texts)
        boundary_tokens = np.tile([START, END], len(texts))
        ids = self._ids.look_up(hashes)
        keys = np.where(ids > 0, ids, hashes | _SIGN_BIT)
        tokens = np.insert(keys, np.repeat(offsets, 2)[1:-1], boundary_tokens)
        return tokens, offsets + 2 * np.arange(len(offsets))

    @functools.cached_property
    def _ids(self) -> KeyTable:
        return KeyTable(
            self.hashes, np.arange(len(self.hashes), dtype=np.int32) + FIRST_WORD, 0
        )


def encode_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build the token matrix of the longest n-gram ending at each token, truncated at START."""
    ngrams = np.empty((order, len(tokens)), np.int64)
    ngrams[-1] = tokens
    for position in range(order - 1)[::-1]:
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, offsets[:-1]] = 0
    return ngrams


def pad_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pad n-grams with leading zeros up to the given order."""
    return np.pad(ngrams, [(order - len(ngrams), 0), (0, 0)])


def ngram_keys_for(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Return the key of each n-gram in a token matrix."""
    keys = ngrams[0].copy() if len(ngrams) else np.zeros(ngrams.shape[1], np.int64)
    for tokens in ngrams[1:]:
        keys = _extend_keys(keys, tokens, bits)
    return keys


def ends_in_common_pair(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams whose last two tokens are both among the most frequent."""
    is_frequent = (ngrams[-2:] > 0) & (ngrams[-2:] < COMMON_IDS)
    return is_frequent[0] & is_frequent[-1] & (len(ngrams) > 1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each key."""
    sort_indices = _fast_argsort(keys)
    ranks = np.zeros(len(keys), np.intp)
    ranks[sort_indices[1:]] = np.cumsum(np.diff(keys[sort_indices]) != 0)
    return ranks


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values, or rows of values, per key."""
    sort_indices = _fast_argsort(keys)
    starts = run_starts(keys := keys[sort_indices])
    return keys[starts], np.add.reduceat(values.take(sort_indices, axis=0), starts)


def shards_for_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each key to a shard by hash partitioning."""
    hashes = (keys ^ keys >> 29).view(np.uint64) * _HASH_MULTIPLIER >> 32
    return (hashes * np.uint64(num_shards) >> 32).astype(np.min_scalar_type(num_shards))


def shards_for_ngrams(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each n-gram to a shard by its last two words, or three if it ends in a common pair."""
    partition_keys = ngrams[-1]
    multiplier = _HASH_MULTIPLIER.view(np.int64)
    if len(ngrams) > 1:
        partition_keys = partition_keys * multiplier + ngrams[-2]
    if len(ngrams) > 2:
        partition_keys = partition_keys * multiplier + ngrams[-3] * ends_in_common_pair(
            ngrams
        )
    return shards_for_keys(partition_keys, num_shards)


def indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the ascending indices at which it occurs."""
    sort_indices = np.argsort(shard_ids, kind="stable")
    for indices in np.split(sort_indices, run_starts(shard_ids[sort_indices]))[1:]:
        yield int(shard_ids[indices[0]]), indices


def pack_payload(keys: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
    """Serialize sorted `keys`, delta-encoded, and their `values` into a payload."""
    return {
        "keys": compress_integers(np.diff(keys, prepend=0)),
        "values": compress_integers(values),
    }


def unpack_payload(
    payload: dict, value_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a payload into its keys and values."""
    deltas = decompress_integers(payload["keys"], np.dtype(np.int64))
    return np.cumsum(deltas), decompress_integers(
        payload["values"], np.dtype(value_dtype)
    )


def pack_ngrams(ngrams: np.ndarray, values: np.ndarray) -> dict[str, bytes]:
    """Serialize n-grams and their `values` into a payload. Input order is not preserved.

    The n-grams are sorted by their ids. Each is delta-encoded against the previous one, up to and
    including the first id that differs.
    """
    order = len(ngrams)
    ngrams = np.roll(ngrams, 2, axis=0)
    ids = np.where(ngrams < 0, HASHED, ngrams)
    sort_indices = _fast_argsort(ngram_keys_for(ids, id_bits(order)))
    ids = ids.astype(np.int32).take(sort_indices, axis=1)
    hashes = [
        tokens[sort_indices[word_ids == HASHED]]
        for tokens, word_ids in zip(ngrams, ids)
    ]
    prefix_matches = True
    for word_ids in ids:
        word_ids[1:] -= word_ids[:-1] * prefix_matches
        prefix_matches = prefix_matches & (word_ids[1:] == 0)
    return {
        "keys": compress_integers(np.column_stack(ids)),
        "values": compress_integers(values[sort_indices]),
        "hashes": np.concatenate(hashes).tobytes(),
    }


def unpack_ngrams(payload: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a payload into its token matrix and 64-bit values."""
    ngrams = decompress_integers(
        payload["keys"], np.dtype((np.int32, (order,)))
    ).T.astype(np.int64, "C")
    prefix_differs = False
    for word_ids in ngrams:
        running_sum = np.cumsum(word_ids)
        run_base = np.maximum.accumulate((running_sum - word_ids) * prefix_differs)
        prefix_differs = prefix_differs | (word_ids != 0)
        word_ids[:] = running_sum - run_base
    ngrams[ngrams == HASHED] = np.frombuffer(payload["hashes"], np.int64)
    return np.roll(ngrams, -2, axis=0), decompress_integers(
        payload["values"], np.dtype(np.int64)
    )


def iter_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of the batches as dicts, one at a time."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def compress_integers(items: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them with zstd, skipping all-zero planes."""
    if not len(items):
        return b""
    items = np.ascontiguousarray(items).reshape(len(items), -1)
    plane_mask = (
        np.array([np.bitwise_or.reduce(column) for column in items.T]).view(np.uint8)
        != 0
    )
    plane_mask[0] = True
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        len(items) * int(plane_mask.sum())
    )
    parts = [np.packbits(plane_mask).tobytes()]
    for plane_idx in np.flatnonzero(plane_mask):
        # Flush one block per plane so that each gets its own entropy coding.
        parts.append(stream.compress(items.view(np.uint8)[:, plane_idx].copy()))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def decompress_integers(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of `compress_integers` into an array of `dtype`."""
    if not data:
        return np.empty(0, dtype)
    header_size = (dtype.itemsize + 7) // 8
    plane_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(data[:header_size], np.uint8))
    )
    planes = np.frombuffer(zstandard.decompress(data[header_size:]), np.uint8).reshape(
        len(plane_indices), -1
    )
    items = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
    for plane_idx, plane in zip(plane_indices, planes):
        items[:, plane_idx] = plane
    return np.frombuffer(items, dtype)


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like `np.argsort`, but faster: presorts the keys' high bits packed with their indices."""
    index_mask = (1 << len(keys).bit_length()) - 1
    presort_indices = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return presort_indices[np.argsort(keys[presort_indices], kind="stable")]


def _extend_keys(keys: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one token to each."""
    extended_keys = keys << bits | tokens
    hashed_indices = np.flatnonzero(((keys | tokens) < 0) & (keys != 0))
    extended_keys[hashed_indices] = (
        _splitmix64(_splitmix64(keys[hashed_indices]) + tokens[hashed_indices])
        | _SIGN_BIT
    )
    return extended_keys


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    mixed = numbers.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span from its length, 8-byte chunks and their offsets."""
    chunks = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=1)
    hashes = (
        _splitmix64(chunks[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
        + lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    parent_indices = offsets_to_parent_indices(chunk_offsets)
    spans = long_spans[parent_indices]
    byte_offsets = 8 * (
        np.arange(len(parent_indices)) - chunk_offsets[parent_indices] + 1
    )
    masks = _BYTE_PREFIX_MASKS.take(lengths[spans] - byte_offsets, mode="clip")
    chunk_hashes = _splitmix64(
        _splitmix64(chunks[starts[spans] + byte_offsets] & masks) + byte_offsets
    )
    hashes[long_spans] += np.add.reduceat(chunk_hashes, chunk_offsets[:-1])
    return _splitmix64(hashes)
