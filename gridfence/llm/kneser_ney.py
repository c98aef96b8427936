"""Train an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

    P(w | h) = (adjusted(hw) - discount) / total(h) + backoff(h) * P(w | h without its first word)

Each order has three discounts, for adjusted counts of 1, 2 and 3+. A context's backoff is the
probability mass discounted from its continuations. The recursion ends in a uniform distribution.

An n-gram's weight is the log ratio of its last word's probability to the backed-off estimate, plus
the log of its own backoff as a context. These terms telescope, so a text's log probability is the
sum of the weights of all its n-grams. Weights compress poorly, so the model is stored as counts
and each task computes the weights for its shard.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, zeroifnull

from gridfence.llm.batches import WorkerSingleton
from gridfence.llm.documents import sanitized_text
from gridfence.llm.ngram_counts import (
    ShardCounts,
    count_ngrams,
    count_words,
    partition_by_shard,
    most_frequent,
    map_shards,
    read_shards,
)
from gridfence.llm.ngram_keys import (
    FIRST_WORD,
    START,
    KeyTable,
    Vocabulary,
    id_bits,
    ngram_keys_for,
)
from gridfence.session import overridden
from gridfence.sources.inputs import create_literal_df
from gridfence.sources.location import Location
from gridfence.sources.scratch import materialize, scratch_scope

# Key of the empty n-gram, which matches at every predicted token.
EMPTY = 0
# Weights are fixed-point multiples of this unit, so they are compact and sum exactly in any order.
WEIGHT_UNIT = 2.0**-24
NO_WEIGHT = np.iinfo(np.int64).min
# Deletes each step's shuffle files once its output is written, rather than waiting for GC.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Default discounts for when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TOKENS_PER_SHARD = 750_000
_SETTINGS_SCHEMA = (
    "order int, min_count bigint, shards int, tokens bigint, uniform double"
)
_WEIGHTS_SCHEMA = pa.schema(
    {"ngram": pa.int64(), "count": pa.int64(), "weight": pa.int32()}
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model saved at `location` by `train_model`."""

    location: Location

    @functools.cached_property
    def settings(self) -> Row:
        """The `order`, `min_count`, number of `shards` and `tokens`, and `uniform` probability."""
        return self.location.spark.read.parquet(
            (self.location / "settings").path
        ).first()

    @functools.cached_property
    def vocabulary(self) -> WorkerSingleton:
        """The `Vocabulary` of at most `max_words`, broadcast once for training and scoring."""
        spark = self.location.spark
        words = spark.read.parquet((self.location / "words").path)
        sorted_words = words.orderBy(desc("count"), "word").select("word")
        vocabulary = Vocabulary(sorted_words.toArrow()["word"].to_numpy())
        return WorkerSingleton(spark, lambda: vocabulary)

    def shards(self) -> DataFrame:
        """Read the stored parts of each `shard`, from which its `ShardWeights` are computed."""
        return read_shards(self.location / "shards")

    def weights(self) -> DataFrame:
        """Return one row per `weight` of each `ngram`, with the n-gram's training `count`."""
        settings = self.settings

        def emit_weights(_: int, parts: Iterator[dict]) -> Iterator[pa.RecordBatch]:
            shard = ShardWeights(parts, settings)
            for order, weights in zip(shard.orders, shard.weights):
                columns = [order.keys, order.count, weights.astype(np.int32)]
                yield pa.record_batch(
                    [column[order.owned] for column in columns], _WEIGHTS_SCHEMA
                )
            if shard.empty_weight:
                yield pa.record_batch(
                    [[EMPTY], [0], [shard.empty_weight]], _WEIGHTS_SCHEMA
                )

        weights_df = map_shards(
            partition_by_shard(self.shards(), settings.shards),
            emit_weights,
            _WEIGHTS_SCHEMA,
        )
        uniform_rows = [
            {
                "ngram": EMPTY,
                "count": 0,
                "weight": int(factor_to_weight(settings.uniform)),
            }
        ]
        schema = "ngram bigint, count bigint, weight int"
        return weights_df.union(
            create_literal_df(self.location.spark, uniform_rows, schema)
        )


class ShardWeights:
    """One shard's `orders` and their `weights`, interpolated from unigrams upward.

    The shard that owns START also holds the backoff of the empty context, as `empty_weight`.
    """

    def __init__(self, parts: Iterable[dict], settings: Row) -> None:
        counts = ShardCounts(parts, settings.order)
        self.orders = counts.orders
        self.weights = []
        self.empty_weight = 0
        probability = np.array([settings.uniform])
        lower_order = None
        for order, stats in zip(self.orders, counts.tallies()):
            discounts = np.array([0.0, *estimate_discounts(stats.counts_of_counts)])
            total, backoff = _total_and_backoff(stats.contexts, discounts)
            discounted = order.adjusted - discounts[np.minimum(order.adjusted, 3)]
            if lower_order is None:
                owns_start = order.owned & (order.keys == START)
                self.empty_weight = int(factor_to_weight(backoff[owns_start]).sum())
            else:
                discounted *= order.count >= settings.min_count
                _, lower_order_backoff = _total_and_backoff(stats.shorter, discounts)
                self.weights[-1][lower_order.owned] += factor_to_weight(
                    lower_order_backoff
                )
            backoff_probability = backoff * probability[order.suffixes]
            probability = discounted / total + backoff_probability
            lower_order = order
            self.weights.append(factor_to_weight(probability / backoff_probability))

    def weigh(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each unigram's weight, or the sum over an n-gram and its unshared suffixes."""
        bits = id_bits(len(word_ids))
        sums = np.zeros(word_ids.shape[1], np.int64)
        is_unigram = ~word_ids[-2:-1].any(axis=0)
        unigram_table, *higher_order_tables = self._tables
        sums[is_unigram] = unigram_table.look_up(word_ids[-1, is_unigram])
        rows = np.flatnonzero(~is_unigram)
        for length, table in enumerate(higher_order_tables, start=2):
            keys = ngram_keys_for(word_ids[-length:].take(rows, axis=1), bits)
            weights = table.look_up(keys)
            matches = np.flatnonzero(weights != NO_WEIGHT)
            rows = rows[matches]
            sums[rows] += weights[matches]
        return sums

    @functools.cached_property
    def _tables(self) -> list[KeyTable]:
        """One weight lookup table per order. Shared (frequent) bigrams get a weight of zero."""
        higher_order_tables = [
            KeyTable(order.keys, weights * ~order.shared, NO_WEIGHT)
            for order, weights in zip(self.orders[1:], self.weights[1:])
        ]
        return [KeyTable(self.orders[0].keys, self.weights[0], 0), *higher_order_tables]


def train_model(
    trusted_documents: DataFrame,
    location: Location,
    order: int = 3,
    min_count: int = 2,
    max_words: int = 2_000_000,
) -> NgramModel:
    """Train a model on the full text of the trusted documents and save it to a new directory.

    N-grams of two or more words that occur fewer than `min_count` times contribute to all counts,
    but are then pruned and their probability mass moves to the backoff. This keeps the model from
    memorising its training text; 1 disables pruning. Unigrams are never pruned. Up to `max_words`
    of the most frequent words are broadcast with compact ids, limited to 63 / `order` bits, and
    the rest are identified by hash. `max_words` affects performance but not probabilities.

    Null or empty text is an empty word sequence, duplicate rows are counted each time, and other
    columns are ignored. An empty corpus gives a uniform distribution.
    """
    if not 1 <= order <= 5 or min_count < 1 or max_words < 1:
        raise ValueError(
            "the order must be 1 to 5, and min_count and max_words positive"
        )
    spark = trusted_documents.sparkSession
    model = NgramModel(location)
    max_words = min(max_words, (1 << id_bits(order)) - FIRST_WORD)
    texts = trusted_documents.select(sanitized_text())
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        with scratch_scope(spark):
            word_counts = materialize(count_words(texts))
            vocab_size, num_tokens = word_counts.agg(
                count("*"), zeroifnull(F.sum("count"))
            ).first()
            (location / "words").store(most_frequent(word_counts, max_words))

        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_tokens / _TOKENS_PER_SHARD),
        )
        settings = {
            "order": order,
            "min_count": min_count,
            "shards": num_shards,
            "tokens": num_tokens,
        }
        # Add 2 for the unknown-word and end-of-text tokens.
        settings["uniform"] = 1 / (vocab_size + 2)
        (location / "settings").store(
            create_literal_df(spark, [settings], _SETTINGS_SCHEMA)
        )
        count_ngrams(
            texts, model.vocabulary, order, min_count, num_shards, location / "shards"
        )
    return model


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate discounts for adjusted counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    if all(counts_of_counts):
        n = dict(enumerate(counts_of_counts, start=1))
        y = n[1] / (n[1] + 2 * n[2])
        discounts = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
        if min(discounts) > 0:
            return discounts
    return _FALLBACK_DISCOUNTS


def factor_to_weight(factor: np.ndarray | float) -> np.ndarray:
    """Convert a probability factor to a fixed-point log weight."""
    return np.rint(np.log(factor) / WEIGHT_UNIT).astype(np.int64)


def _total_and_backoff(
    context_counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total adjusted count and backoff. Both are 1 if it has no counts."""
    n1, n2, n3_plus, excess, pruned = context_counts.T
    total = n1 + 2 * n2 + 3 * n3_plus + excess + pruned
    backoff_mass = (
        discounts[1] * n1
        + discounts[2] * n2
        + discounts[3] * n3_plus
        + pruned
        + (total == 0)
    )
    total = np.maximum(total, 1)
    return total, backoff_mass / total
