"""Score document quality by perplexity under an n-gram model trained on trusted text.

A document's log probability is the sum of its n-gram weights, computed as a join and an aggregate.
The model can be arbitrarily large, so it is hash-partitioned into shards. Tasks split the documents
into blocks and send each shard a request with the longest n-gram ending at each token and its
document's index in the block. The shard returns one partial sum per document, and these are
aggregated by block. Weights of the most frequent words and n-grams are broadcast instead to avoid
hot shards, and identical texts are deduplicated within each block.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    percentile_approx,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridfence.llm.batches import (
    WorkerSingleton,
    offsets_to_parent_indices,
    text_chunks,
)
from gridfence.llm.documents import sanitized_text
from gridfence.llm.kneser_ney import (
    EMPTY,
    SHUFFLE_CLEANUP_CONF,
    NO_WEIGHT,
    WEIGHT_UNIT,
    NgramModel,
    ShardWeights,
    factor_to_weight,
)
from gridfence.llm.ngram_counts import (
    SHARD_PARTS_SCHEMA,
    partition_by_shard,
    map_shards,
)
from gridfence.llm.ngram_keys import (
    BLOCK_BYTES,
    COMMON_IDS,
    FIRST_WORD,
    START,
    KeyTable,
    ends_in_common_pair,
    shards_for_ngrams,
    id_bits,
    pack_payload,
    pack_ngrams,
    pad_ngrams,
    indices_by_shard,
    encode_ngrams,
    ngram_keys_for,
    unpack_payload,
    unpack_ngrams,
)
from gridfence.operators.skew import lookup_join
from gridfence.session import overridden
from gridfence.sources.scratch import materialize

_NGRAMS_PER_SHARD = 2_000_000
_DOCUMENTS_PER_SHARD = 5_000
_RESPONSES_PER_BATCH = 64
_QUANTILE_ACCURACY = 10_000

# Payloads with a null `block` hold model data. A `roster` holds a block's document metadata.
_DOCUMENT_METADATA_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "lang": pa.string(),
        "text_hash": pa.int64(),
        "tokens": pa.int64(),
        "place": pa.int32(),
    }
)
_PAYLOAD_SCHEMA = pa.schema(
    [
        *SHARD_PARTS_SCHEMA,
        ("block", pa.int64()),
        ("roster", pa.list_(_DOCUMENT_METADATA_TYPE)),
    ]
)
_HEAD_SCHEMA = pa.schema(
    {"ngram": pa.int64(), "weight": pa.int64(), "shared": pa.bool_()}
)


@dataclass(frozen=True)
class _Wave:
    """The model `shards` processed in one pass, with `copies` replicas of each."""

    shards: range
    copies: int = 1

    def model_parts(self, model: NgramModel) -> DataFrame:
        """Replicate this wave's stored model parts, replacing `shard` with the replica id."""
        wave_parts = model.shards().where(
            col("shard") % self.shards.step == self.shards.start
        )
        first_replica = floor(col("shard") / self.shards.step).cast("int") * self.copies
        return wave_parts.withColumn(
            "shard", explode(sequence(first_replica, first_replica + self.copies - 1))
        )

    def copy_for(self, shard: int, salt: int) -> int:
        """Return the id of the shard replica selected by `salt`."""
        return self.shards.index(shard) * self.copies + salt % self.copies


@dataclass(frozen=True)
class _Head:
    """The broadcast part of a model: words with ids, common bigrams and frequent n-grams."""

    order: int
    word_weights: np.ndarray
    pair_weights: np.ndarray
    ngram_weights: KeyTable

    @classmethod
    def of(cls, model: NgramModel, waves: list[range], max_ngrams: int) -> "_Head":
        settings = model.settings
        bits = id_bits(model.settings.order)

        def select_head_rows(_: int, parts: Iterator[dict]) -> Iterator[pa.RecordBatch]:
            return _head_rows(
                ShardWeights(parts, settings), math.ceil(max_ngrams / settings.shards)
            )

        parts_by_wave = (
            partition_by_shard(_Wave(shards).model_parts(model), len(shards))
            for shards in waves
        )
        head_table = pa.concat_tables(
            map_shards(parts, select_head_rows, _HEAD_SCHEMA).toArrow()
            for parts in parts_by_wave
        )
        keys, weights, is_shared = (column.to_numpy() for column in head_table.columns)
        first_ids = keys >> bits
        last_ids = keys & (1 << bits) - 1
        is_word = is_shared & (first_ids == 0)
        is_pair = is_shared & (first_ids > 0)
        word_weights = np.zeros(
            FIRST_WORD + len(model.vocabulary.get().hashes), np.int32
        )
        word_weights[keys[is_word]] = weights[is_word]
        word_weights[EMPTY] += factor_to_weight(settings.uniform)
        word_weights[START + 1 :] += word_weights[EMPTY]
        pair_weights = np.zeros((COMMON_IDS, COMMON_IDS), np.int32)
        pair_weights[first_ids[is_pair], last_ids[is_pair]] = weights[is_pair]
        ngram_weights = KeyTable(keys[~is_shared], weights[~is_shared], NO_WEIGHT)
        return cls(settings.order, word_weights, pair_weights, ngram_weights)

    def weigh(
        self, tokens: np.ndarray, offsets: np.ndarray, wave_shards: range
    ) -> tuple[np.ndarray, ...]:
        """Return broadcast weight sums per text, and unmatched n-grams with text and shard indices.

        Only n-grams in `wave_shards` are included. Shared weights are counted with shard 0.
        """
        token_ngrams = encode_ngrams(tokens, offsets, self.order)
        text_indices = offsets_to_parent_indices(offsets)
        is_common = ends_in_common_pair(token_ngrams)
        sums = np.zeros(len(offsets) - 1, np.int64)
        if 0 in wave_shards:
            # Words without an id start with the unknown-word weight, then use the n-gram lookup.
            token_weights = self.word_weights[np.maximum(tokens, EMPTY)].astype(
                np.int64
            )
            pair_ends = np.flatnonzero(is_common)
            token_weights[pair_ends] += self.pair_weights[
                tokens[pair_ends - 1], tokens[pair_ends]
            ]
            sums += np.add.reduceat(token_weights, offsets[:-1])

        has_bigram = token_ngrams[-2:-1].any(axis=0)
        has_trigram = token_ngrams[-3:-2].any(axis=0)
        hashed_indices = np.flatnonzero(tokens < 0)
        unmatched = []
        in_wave = np.arange(wave_shards.stop) % wave_shards.step == wave_shards.start
        for ngrams, parent_indices, is_unshared in [
            (token_ngrams, text_indices, has_trigram | has_bigram & ~is_common),
            (
                pad_ngrams(tokens[None, hashed_indices], self.order),
                text_indices[hashed_indices],
                True,
            ),
        ]:
            shard_ids = shards_for_ngrams(ngrams, wave_shards.stop)
            rows = np.flatnonzero(in_wave.take(shard_ids) & is_unshared)
            keys = ngram_keys_for(ngrams.take(rows, axis=1), id_bits(self.order))
            weights = self.ngram_weights.look_up(keys)
            is_hit = weights != NO_WEIGHT
            np.add.at(sums, parent_indices[rows[is_hit]], weights[is_hit])
            rows = rows[~is_hit]
            unmatched.append(
                (ngrams.take(rows, axis=1), parent_indices[rows], shard_ids[rows])
            )
        return sums, *map(np.hstack, zip(*unmatched))


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    waves: int = 3,
    broadcast_ngrams: int = 250_000,
    ngrams_per_shard: int = _NGRAMS_PER_SHARD,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `tokens` (words + end token) and per-token `perplexity`.

    Model shards are joined in `waves` sequential passes. Each wave reads all documents but shuffles
    only its share of their n-grams and of the model, dividing shuffle disk usage by `waves`. A task
    loads one shard at a time, and is assigned several as long as their combined size stays near
    `ngrams_per_shard`. The tuning parameters do not affect the results.

    Null and empty texts have only the end token, and texts are never truncated. Identical texts
    get identical scores. Null or duplicate ids and null languages pass through, other columns are
    ignored, and empty input gives empty output. Rows that change between reads raise an error.
    """
    if waves < 1:
        raise ValueError(f"scoring takes at least one wave, not {waves}")
    spark = documents.sparkSession
    settings = model.settings
    waves = min(waves, settings.shards)
    shards_by_wave = [
        range(first_shard, settings.shards, waves) for first_shard in range(waves)
    ]
    tasks_for_documents = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(documents.count() / waves / _DOCUMENTS_PER_SHARD),
    )
    max_ngrams = settings.tokens * settings.order
    tasks_for_model = math.ceil(max_ngrams / waves / ngrams_per_shard)

    text_hash = xxhash64("text").alias("text_hash")
    texts = documents.select(
        col("doc_id").cast("bigint"), "lang", text_hash, sanitized_text()
    )
    wave_sums = []
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        head = _Head.of(model, shards_by_wave, broadcast_ngrams)
        broadcast_head = WorkerSingleton(spark, lambda: head)
        for shards in shards_by_wave:
            # Replicate a small model's shards so that a large corpus still gets enough parallelism.
            wave = _Wave(shards, max(1, tasks_for_documents // len(shards)))
            requests = _build_requests(texts, model.vocabulary, broadcast_head, wave)
            payloads = requests.unionByName(
                wave.model_parts(model), allowMissingColumns=True
            )
            num_partitions = min(
                max(tasks_for_documents, tasks_for_model), len(shards) * wave.copies
            )
            wave_sums.append(
                materialize(
                    _totals(
                        _join_requests_to_shards(payloads, settings, num_partitions)
                    )
                )
            )
        return _aggregate_perplexities(wave_sums)


def flag_by_quantile(scores: DataFrame, keep_share: float = 0.9) -> DataFrame:
    """Add a per-language `threshold` (the `keep_share` quantile of perplexity) and a `keep` flag.

    The quantile is computed over all of a language's rows, with a relative rank error of 1/10,000.
    Rows equal to the threshold are kept, and null languages form their own group. Documents with
    no words are never kept and are excluded from the quantile.
    """
    if not 0 < keep_share <= 1:
        raise ValueError(
            f"the share to keep must be above 0 and at most 1, not {keep_share}"
        )
    keyed_scores = scores.drop("threshold", "keep").select(
        struct("lang").alias("language"), struct("*").alias("score")
    )
    perplexity = when(col("score.tokens") > 1, col("score.perplexity"))
    quantile = percentile_approx(perplexity, keep_share, _QUANTILE_ACCURACY)
    thresholds = materialize(
        keyed_scores.groupBy("language").agg(quantile.alias("threshold"))
    )
    keep = coalesce(perplexity <= col("threshold"), lit(False))
    joined = lookup_join(keyed_scores, thresholds, ["language"])
    return joined.select("score.*", "threshold", keep.alias("keep"))


def _head_rows(shard: ShardWeights, top_k: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's own words with ids, common bigrams and `top_k` most looked-up n-grams."""
    max_order = len(shard.orders)
    ngrams = []
    counts = []
    if shard.empty_weight:
        yield pa.record_batch([[EMPTY], [shard.empty_weight], [True]], _HEAD_SCHEMA)
    for order, weights in zip(shard.orders, shard.weights):
        is_shared = order.shared & (order.keys > 0)
        mask = order.owned & is_shared
        yield pa.record_batch(
            [order.keys[mask], weights[mask], is_shared[mask]], _HEAD_SCHEMA
        )
        is_queried = (len(order.spellings) in (1, max_order)) | (
            order.spellings[0] == START
        )
        mask = order.owned & ~is_shared & is_queried & (order.count > 1)
        ngrams.append(pad_ngrams(order.spellings[:, mask], max_order))
        counts.append(order.count[mask])
    top_ngrams = np.hstack(ngrams)[:, np.argsort(-np.concatenate(counts))[:top_k]]
    keys = ngram_keys_for(top_ngrams, id_bits(max_order))
    yield pa.record_batch(
        [keys, shard.weigh(top_ngrams), np.zeros(len(keys), bool)], _HEAD_SCHEMA
    )


def _build_requests(
    texts: DataFrame, vocabulary: WorkerSingleton, head: WorkerSingleton, wave: _Wave
) -> DataFrame:
    """Build each block's per-shard n-gram requests and a metadata payload with its partial sums."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(text_chunks(batches, BLOCK_BYTES)):
            encoded_texts = block["text"].dictionary_encode()
            tokens, offsets = vocabulary.get().tokens(encoded_texts.dictionary)
            sums, ngrams, text_indices, shard_ids = head.get().weigh(
                tokens, offsets, wave.shards
            )
            metadata = (
                block.drop_columns("text")
                .append_column("tokens", np.diff(offsets)[encoded_texts.indices] - 1)
                .append_column("place", encoded_texts.indices)
            )
            shard_requests = [
                (shard, pack_ngrams(ngrams.take(rows, axis=1), text_indices[rows]))
                for shard, rows in indices_by_shard(shard_ids)
            ]
            salt, metadata_shard_index = divmod(
                hash((partition_id, block_index)), len(wave.shards)
            )
            metadata_payload = pack_payload(np.arange(len(sums)), sums) | {
                "roster": metadata.to_pylist()
            }
            payloads = [
                payload
                | {
                    "block": partition_id << 32 | block_index,
                    "shard": wave.copy_for(shard, salt),
                }
                for shard, payload in [
                    *shard_requests,
                    (wave.shards[metadata_shard_index], metadata_payload),
                ]
            ]
            yield pa.RecordBatch.from_pylist(payloads, _PAYLOAD_SCHEMA)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    return sorted_texts.mapInArrow(
        generate_requests, from_arrow_schema(_PAYLOAD_SCHEMA)
    )


def _join_requests_to_shards(
    payloads: DataFrame, settings: Row, num_partitions: int
) -> DataFrame:
    """Join requests to the model by loading one shard at a time and streaming its requests."""

    def process_requests(rows: Iterator[dict]) -> Iterator[dict]:
        model_parts, shard = [], None
        for payload in rows:
            if payload["block"] is None:
                model_parts.append(payload)
                continue
            if payload["roster"] is None:
                if not model_parts:
                    continue
                shard = shard or ShardWeights(model_parts, settings)
                ngrams, text_indices = unpack_ngrams(payload, settings.order)
                sums = np.zeros(text_indices.max() + 1, np.int64)
                np.add.at(sums, text_indices, shard.weigh(ngrams))
                payload |= pack_payload(np.flatnonzero(sums), sums[sums != 0]) | {
                    "hashes": None
                }
            yield payload

    def batch_responses(_: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        responses = process_requests(rows)
        while batch := list(itertools.islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _PAYLOAD_SCHEMA)

    model_first = payloads.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", "block")
    return map_shards(model_first, batch_responses, _PAYLOAD_SCHEMA)


def _totals(responses: DataFrame) -> DataFrame:
    def sum_block_weights(block: pa.Table) -> pa.Table:
        metadata = pa.Table.from_struct_array(block["roster"].drop_null()[0].values)
        weights = np.zeros(len(metadata), np.int64)
        for payload in block.select(["keys", "values"]).to_pylist():
            text_indices, sums = unpack_payload(payload, np.int64)
            weights[text_indices] += sums
        return metadata.drop_columns("place").append_column(
            "weight", [weights[metadata["place"]]]
        )

    schema = (
        "doc_id bigint, lang string, text_hash bigint, tokens bigint, weight bigint"
    )
    return responses.groupBy("block").applyInArrow(sum_block_weights, schema)


def _aggregate_perplexities(wave_sums: list[DataFrame]) -> DataFrame:
    """Compute perplexity from each wave's per-document sums, counting duplicate rows once."""
    keyed_sums = [
        wave.withColumn("row_key", struct("doc_id", "text_hash")) for wave in wave_sums
    ]
    tagged_sums = [
        wave.select("row_key", "weight", lit(n)) for n, wave in enumerate(keyed_sums)
    ]
    deduplicated = functools.reduce(DataFrame.union, tagged_sums).distinct()
    input_changed_error = raise_error(
        "the documents changed between two reads; store them before scoring"
    )
    weight = when(count("*") == len(wave_sums), F.sum("weight")).otherwise(
        input_changed_error
    )
    totals = materialize(deduplicated.groupBy("row_key").agg(weight.alias("weight")))
    perplexity = exp(-col("weight") * WEIGHT_UNIT / col("tokens")).alias("perplexity")
    scored = lookup_join(keyed_sums[0].drop("weight"), totals, ["row_key"])
    return scored.select("doc_id", "lang", "tokens", perplexity)
