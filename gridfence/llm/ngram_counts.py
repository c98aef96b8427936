"""Count the n-grams of a corpus in shards, storing only what a shard can't recompute locally.

Each n-gram has a raw `count` and a Kneser-Ney `adjusted` count. The adjusted count is the number of
distinct preceding words, or the raw count if the n-gram is of the highest order or begins a text.

Only the highest-order n-grams are stored. They are partitioned by their last two words, so a shard
can derive the lower orders and their counts by dropping leading words. To avoid hot shards, n-grams
that end in a common pair are partitioned by the preceding word too. Unigrams and common pairs are
therefore *shared* by many shards, and a zero-count marker row designates one shard as the owner.

Statistics that span shards are *pooled*, i.e. aggregated globally: each shard sends its partial
sums to the reducer for each key and receives the totals. The totals are stored without their keys,
which the shard can recompute.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.pandas.types import from_arrow_schema

from gridfence.llm.batches import (
    WorkerSingleton,
    release_unused_memory,
    run_starts,
    text_chunks,
)
from gridfence.llm.ngram_keys import (
    BLOCK_BYTES,
    START,
    compress_integers,
    ends_in_common_pair,
    decompress_integers,
    hash_words,
    shards_for_ngrams,
    id_bits,
    pack_payload,
    pack_ngrams,
    pad_ngrams,
    iter_payloads,
    dense_ranks,
    indices_by_shard,
    shards_for_keys,
    encode_ngrams,
    ngram_keys_for,
    sum_by_key,
    unpack_payload,
    unpack_ngrams,
)
from gridfence.sources.location import Location

# A shard is stored as one row per `part`: one for its n-grams and one per set of global sums.
SHARD_PARTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "part": pa.string(),
        "keys": pa.binary(),
        "values": pa.binary(),
        "hashes": pa.binary(),
    }
)

_POOLED_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sender": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_SHARDS_PER_TASK = 3
_COUNTS_DTYPE = np.dtype((np.int64, 2))
_TALLY_DTYPE = np.dtype((np.int64, 5))
# Orders whose contexts are aggregated together. Only short contexts depend on the shared counts.
_CONTEXT_PARTS = {"short_contexts": slice(0, 2), "long_contexts": slice(2, None)}


@dataclass(frozen=True)
class OrderCounts:
    """A shard's n-grams of one order. `suffixes` holds indices into the next lower order."""

    keys: np.ndarray
    spellings: np.ndarray
    count: np.ndarray
    adjusted: np.ndarray
    shared: np.ndarray
    owned: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class OrderTallies:
    """Continuation statistics for one order's `contexts` and the shard's owned `shorter` n-grams.

    Each tally summarises the n-grams that extend a context: the number of unpruned n-grams with an
    adjusted count of 1, 2 and 3+, the last group's total excess over 3, and the total adjusted
    count of the pruned n-grams. `counts_of_counts` is the number of n-grams of this order with an
    adjusted count of 1, 2, 3 and 4, across all shards.
    """

    contexts: np.ndarray
    shorter: np.ndarray
    counts_of_counts: list[int]


class ShardCounts:
    """One shard's counts for all `orders` from unigrams up, rebuilt from its stored parts."""

    def __init__(self, parts: Iterable[dict], max_order: int) -> None:
        self._parts = {part["part"]: part for part in parts}
        self._bits = id_bits(max_order)
        self.orders = _count_all_orders(
            *unpack_ngrams(self._parts["ngrams"], max_order)
        )
        if "shared" in self._parts:
            keys = [order.keys[order.shared] for order in self.orders]
            for order, sums in zip(
                self.orders, self._pooled("shared", keys, _COUNTS_DTYPE)
            ):
                order.count[order.shared], order.adjusted[order.shared] = sums.T

    def shared_counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys of shared n-grams and this shard's partial counts for them."""
        for order in self.orders:
            counts = [order.count[order.shared], order.adjusted[order.shared]]
            yield order.keys[order.shared], np.column_stack(counts)

    def own_tallies(
        self, part: str, min_count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys this shard needs totals for and its partial tallies for them."""
        for order in self.orders[_CONTEXT_PARTS[part]]:
            adjusted = order.adjusted * order.owned
            unpruned = (
                adjusted * (order.count >= min_count)
                if len(order.spellings) > 1
                else adjusted
            )
            tally = [
                unpruned == 1,
                unpruned == 2,
                unpruned > 2,
                np.maximum(unpruned - 3, 0),
                adjusted - unpruned,
            ]
            context_keys, lower_keys, order_key = self._tallied_keys(order)
            yield context_keys, np.column_stack(tally)
            yield lower_keys, np.zeros(len(lower_keys), _TALLY_DTYPE)
            yield order_key, np.bincount(np.minimum(adjusted, 5), minlength=6)[None, 1:]

    def tallies(self) -> Iterator[OrderTallies]:
        """Yield the globally aggregated tallies for each order."""
        for part, order_slice in _CONTEXT_PARTS.items():
            key_arrays = [
                keys
                for order in self.orders[order_slice]
                for keys in self._tallied_keys(order)
            ]
            sums = self._pooled(part, key_arrays, _TALLY_DTYPE)
            for _ in self.orders[order_slice]:
                yield OrderTallies(next(sums), next(sums), next(sums)[0, :4].tolist())

    def _tallied_keys(self, order: OrderCounts) -> tuple[np.ndarray, ...]:
        """Return the keys for `OrderTallies`. Unlike n-gram keys, the per-order key ends in 0."""
        num_words = len(order.spellings)
        lower_order = self.orders[num_words - 2]
        lower_keys = lower_order.keys[lower_order.owned & (num_words > 1)]
        context_keys = ngram_keys_for(order.spellings[:-1], self._bits)
        return context_keys, lower_keys, np.array([num_words << self._bits])

    def _pooled(
        self, part: str, key_arrays: list[np.ndarray], dtype: np.dtype
    ) -> Iterator[np.ndarray]:
        sums = decompress_integers(self._parts[part]["values"], dtype)
        ranks = dense_ranks(np.concatenate(key_arrays))
        for indices in np.split(
            ranks, np.cumsum([len(keys) for keys in key_arrays[:-1]], dtype=int)
        ):
            yield sums.take(indices, axis=0)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the hash of each distinct `word` and its `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_chunks(batches, 2 * BLOCK_BYTES):
            hashes, counts = np.unique(hash_words(block["text"])[0], return_counts=True)
            yield pa.record_batch({"word": hashes, "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "word bigint, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`. Ties are kept or dropped together."""
    cumulative_rows = 0
    histogram = df.groupBy("count").agg(F.count("*").alias("rows"))
    for count, num_rows in histogram.orderBy(desc("count")).take(limit + 1):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return df.where(col("count") > count)
    return df


def count_ngrams(
    texts: DataFrame,
    vocabulary: WorkerSingleton,
    max_order: int,
    min_count: int,
    num_shards: int,
    location: Location,
) -> None:
    """Write sharded counts to a new directory. `min_count` pruning never applies to unigrams."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_chunks(batches, BLOCK_BYTES):
            ngrams, counts = _count_longest_ngrams(
                *vocabulary.get().tokens(block["text"]), max_order
            )
            payloads = [
                pack_ngrams(ngrams.take(indices, axis=1), counts[indices])
                | {"shard": shard}
                for shard, indices in indices_by_shard(
                    shards_for_ngrams(ngrams, num_shards)
                )
            ]
            yield pa.RecordBatch.from_pylist(payloads, SHARD_PARTS_SCHEMA)

    def merge_counts(shard: int, payloads: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        unpacked = map(
            np.hstack, zip(*(unpack_ngrams(payload, max_order) for payload in payloads))
        )
        merged = pack_ngrams(*_sum_by_ngram(*unpacked)) | {
            "shard": shard,
            "part": "ngrams",
        }
        yield pa.RecordBatch.from_pylist([merged], SHARD_PARTS_SCHEMA)

    def store_global_sums(part: str, shards_df: DataFrame) -> DataFrame:
        def compute_partial_sums(
            parts: Iterator[dict],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            shard = ShardCounts(parts, max_order)
            return (
                shard.shared_counts()
                if part == "shared"
                else shard.own_tallies(part, min_count)
            )

        sums_df = _sum_across_shards(
            shards_df,
            compute_partial_sums,
            _COUNTS_DTYPE if part == "shared" else _TALLY_DTYPE,
            num_shards,
        )
        return (location / part).store(sums_df.withColumn("part", lit(part)))

    payloads_df = texts.mapInArrow(
        count_partition, from_arrow_schema(SHARD_PARTS_SCHEMA)
    )
    ngrams_df = (location / "ngrams").store(
        map_shards(
            partition_by_shard(payloads_df, num_shards),
            merge_counts,
            SHARD_PARTS_SCHEMA,
        )
    )
    store_global_sums(
        "short_contexts",
        partition_by_shard(
            ngrams_df.union(store_global_sums("shared", ngrams_df)), num_shards
        ),
    )
    if max_order > 2:
        store_global_sums("long_contexts", ngrams_df)


def read_shards(location: Location) -> DataFrame:
    """Read all shard parts written by `count_ngrams`."""
    reader = location.spark.read.schema(from_arrow_schema(SHARD_PARTS_SCHEMA))
    return reader.parquet(*[(location / part).path for part in location.names()])


def partition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition and sort so that the rows of each `shard` are contiguous in one partition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_shards, max(parallelism, num_shards // _SHARDS_PER_TASK))
    return df.repartitionById(num_partitions, "shard").sortWithinPartitions("shard")


def map_shards(df: DataFrame, func: Callable, output_schema: pa.Schema) -> DataFrame:
    """Apply `func(shard, rows)`, which yields batches, to each run of rows in the same `shard`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in itertools.groupby(
            iter_payloads(batches), itemgetter("shard")
        ):
            yield from func(shard, rows)
        release_unused_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(output_schema))


def _count_longest_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the longest n-gram ending at each non-START token; add markers for shared n-grams."""
    ngrams = encode_ngrams(tokens, offsets, order)
    common_pairs = ngrams[-2:].compress(ends_in_common_pair(ngrams), axis=1)
    sorted_tokens = np.sort(tokens)
    markers = [
        pad_ngrams(common_pairs, order),
        pad_ngrams(sorted_tokens[None, run_starts(sorted_tokens)], order),
    ]
    all_ngrams = np.hstack([ngrams, *markers])
    counts = np.zeros(all_ngrams.shape[1], np.int64)
    counts[: len(tokens)] = tokens != START
    return _sum_by_ngram(all_ngrams, counts)


def _unique_ngrams(
    ngrams: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate n-grams, returning the distinct keys, their n-grams and the inverse indices."""
    inverse, keys = pd.factorize(ngram_keys_for(ngrams, bits))
    unique_indices = np.empty(len(keys), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return keys, ngrams.take(unique_indices, axis=1), inverse


def _sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(indices, counts).astype(np.int64)


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, distinct, inverse = _unique_ngrams(ngrams, id_bits(len(ngrams)))
    return distinct, _sum_by_index(inverse, counts)


def _count_all_orders(ngrams: np.ndarray, counts: np.ndarray) -> list[OrderCounts]:
    """Derive each lower order by dropping the first word. Short n-grams carry over unchanged."""
    bits, orders = id_bits(len(ngrams)), []
    keys = ngram_keys_for(ngrams, bits)
    adjusted = counts
    is_stored = np.ones(len(counts), bool)
    for num_words in range(len(ngrams), 0, -1):
        is_full_length = ngrams[0] != 0
        is_shared = (
            ends_in_common_pair(ngrams)
            if num_words == 2
            else np.full(len(keys), num_words == 1)
        )
        is_owned = is_stored | ~is_shared
        suffix_keys, suffixes, inverse = _unique_ngrams(ngrams[1:], bits)
        full_length_indices = np.cumsum(suffixes[:1].all(axis=0)) - 1
        columns = (
            keys,
            ngrams,
            counts,
            adjusted,
            is_shared,
            is_owned,
            full_length_indices[inverse],
        )
        orders.append(
            OrderCounts(
                *(column.compress(is_full_length, axis=-1) for column in columns)
            )
        )
        counts = _sum_by_index(inverse, counts)
        adjusted = _sum_by_index(inverse, np.where(is_full_length, is_owned, adjusted))
        keys = suffix_keys
        ngrams = suffixes
        is_stored = _sum_by_index(inverse, ~is_full_length) > 0
    return orders[::-1]


def _sum_across_shards(
    shards_df: DataFrame,
    compute_partial_sums: Callable,
    dtype: np.dtype,
    num_shards: int,
) -> DataFrame:
    """Aggregate partial sums across shards and return each shard's totals, sorted by key."""

    def send_partial_sums(
        shard: int, parts: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        keys, values = sum_by_key(
            *map(np.concatenate, zip(*compute_partial_sums(parts)))
        )
        reducers = shards_for_keys(keys, num_shards)
        payloads = [
            pack_payload(keys[indices], values.take(indices, axis=0))
            | {"shard": reducer, "sender": shard}
            for reducer, indices in indices_by_shard(reducers)
        ]
        # The routing row (null sender) records each key's reducer, to restore key order later.
        route = {"shard": shard, "values": compress_integers(reducers.astype(np.int32))}
        yield pa.RecordBatch.from_pylist([*payloads, route], _POOLED_SCHEMA)

    def reduce_partial_sums(
        shard: int, payloads: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        responses, requests = _split_route_payloads(payloads)
        if requests:
            keys, values = zip(
                *(unpack_payload(request, dtype) for request in requests)
            )
            ranks = dense_ranks(np.concatenate(keys))
            sums = np.column_stack(
                [_sum_by_index(ranks, column) for column in np.vstack(values).T]
            )
            for request, indices in zip(
                requests, np.split(ranks, np.cumsum([*map(len, keys)]))
            ):
                compressed_sums = compress_integers(sums.take(indices, axis=0))
                responses.append(
                    {
                        "shard": request["sender"],
                        "sender": shard,
                        "values": compressed_sums,
                    }
                )
        yield pa.RecordBatch.from_pylist(responses, _POOLED_SCHEMA)

    def restore_key_order(
        shard: int, payloads: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        (route,), responses = _split_route_payloads(payloads)
        reducers = decompress_integers(route["values"], np.dtype(np.int32)).astype(
            np.min_scalar_type(num_shards)
        )
        sums = np.empty(len(reducers), dtype)
        indices_by_reducer = dict(indices_by_shard(reducers))
        for response in responses:
            sums[indices_by_reducer[response["sender"]]] = decompress_integers(
                response["values"], dtype
            )
        stored_part = {"shard": shard, "values": compress_integers(sums)}
        yield pa.RecordBatch.from_pylist([stored_part], SHARD_PARTS_SCHEMA)

    reduced_df = map_shards(
        partition_by_shard(
            map_shards(shards_df, send_partial_sums, _POOLED_SCHEMA), num_shards
        ),
        reduce_partial_sums,
        _POOLED_SCHEMA,
    )
    return map_shards(
        partition_by_shard(reduced_df, num_shards),
        restore_key_order,
        SHARD_PARTS_SCHEMA,
    )


def _split_route_payloads(payloads: Iterator[dict]) -> tuple[list[dict], list[dict]]:
    route_payloads, data_payloads = [], []
    for payload in payloads:
        (route_payloads if payload["sender"] is None else data_payloads).append(payload)
    return route_payloads, data_payloads
