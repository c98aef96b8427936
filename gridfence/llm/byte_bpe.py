"""Byte-level BPE for DataFrames: encode text to token ids and offsets, and decode ids to bytes.

Tasks are independent, so there is no shuffle. Each task splits text with `Pretokenizer` and runs
BPE merges only on pieces missing from its worker's cache. Token ids match the tiktoken library.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridfence.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    text_chunks,
)
from gridfence.llm.documents import sanitized_text
from gridfence.llm.pair_merging import PairMerger
from gridfence.llm.pretokenize import Pretokenizer
from gridfence.llm.token_ids import TOKEN_ID_DTYPE, PieceCache, read_vocabulary


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class ByteCodec:
    """Encodes and decodes Arrow arrays with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(PairMerger(ranks).encode)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._token_bytes = np.diff(flatten_bytes(self._tokens)[1])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, text_offsets = flatten_bytes(texts)
        return self._cache.encode(
            data, self._pretokenizer.piece_bounds(texts), text_offsets
        )

    def offsets(self, packed_ids: pa.Array) -> pa.Array:
        """Return each token's starting byte offset within its text, packed like the ids."""
        ids, row_offsets = _unpack_ids(packed_ids)
        byte_offsets = lengths_to_offsets(self._token_bytes.take(ids))
        relative_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        return split_bytes(relative_offsets.astype(TOKEN_ID_DTYPE), row_offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        ids, row_offsets = _unpack_ids(packed_ids)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("the ids don't belong to this vocabulary")
        data, byte_offsets = flatten_bytes(tokens)
        return split_bytes(data, byte_offsets[row_offsets])


def encode_documents(
    documents: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, packed token `ids` and their starting byte `offsets`.

    The offsets map any token span back to the source text. `round_trip` also decodes the ids into
    a `decoded` column, so that a job can verify the encoding is lossless.

    Null and empty texts produce no ids. Texts and words are never truncated, and special token
    strings are encoded as ordinary text. Rows are independent, so null and duplicate `doc_id`
    values pass through. Other columns are ignored, and empty input gives an empty result.
    """
    worker_codec = _load_codec(documents.sparkSession, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codec = worker_codec.get()
            ids = codec.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": ids,
                "offsets": codec.offsets(ids),
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if round_trip else {})
            )

    schema = (
        "doc_id bigint, ids binary, offsets binary" + ", decoded binary" * round_trip
    )
    texts = documents.select(documents["doc_id"].cast("bigint"), sanitized_text())
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. Null ids decode to empty bytes.

    The output is binary because a token sequence may end mid-character. An out-of-vocabulary id
    raises an error.
    """
    worker_codec = _load_codec(encoded.sparkSession, ranks_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            decoded = worker_codec.get().decode(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    ids_df = encoded.select(
        encoded["doc_id"].cast("bigint"), encoded["ids"].alias("text")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


def _load_codec(spark: SparkSession, ranks_path: str) -> WorkerSingleton:
    ranks = parse_ranks(read_vocabulary(spark, ranks_path))
    return WorkerSingleton(spark, lambda: ByteCodec(ranks))


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(packed_ids)
    return data.view(TOKEN_ID_DTYPE), byte_offsets // TOKEN_ID_DTYPE.itemsize
