"""Tokenize text with a `tokenizers` file that encodes words independently and drops whitespace.

Such a tokenizer gives a word the same ids regardless of context, so each worker caches them and
only calls the library on a cache miss. That is about one word in twenty.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridfence.llm.batches import (
    WorkerSingleton,
    as_bytes,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    release_unused_memory,
    text_chunks,
)
from gridfence.llm.documents import sanitized_text
from gridfence.llm.token_ids import TOKEN_ID_DTYPE, PieceCache, read_vocabulary

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's 12.5 km,  e.g.\nto the\tCafé... (or so), isn't it? "

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


class WordEncoder:
    """Encodes Arrow string arrays with a tokenizer loaded from its JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_words)
        per_word_ids = np.frombuffer(
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py(), TOKEN_ID_DTYPE
        ).tolist()
        if (
            per_word_ids
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError("this tokenizer doesn't encode each word on its own")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8)
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[text_offsets] = True
        # Splitting off trailing full stops and commas leaves far fewer distinct words.
        punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_word_start[punct_indices] |= _IS_LETTER[data[punct_indices - 1]]
        return self._cache.encode(data, np.flatnonzero(is_word_start), text_offsets)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated batches for speed, then split the ids by token offset."""
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            prefixed_words = [" " + word.decode().lstrip(" ") for word in batch]
            tokens = self._tokenizer.encode(
                "".join(prefixed_words), add_special_tokens=False
            )
            token_starts = [start for start, _ in tokens.offsets]
            word_offsets = np.searchsorted(
                token_starts, lengths_to_offsets(list(map(len, prefixed_words)))
            )
            encoded += as_bytes(
                split_bytes(np.array(tokens.ids, TOKEN_ID_DTYPE), word_offsets)
            )
        return encoded


def tokenize_words(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and packed token `ids`, identical to encoding its whole text.

    No special tokens are added. Null, empty and blank texts produce no tokens. Rows are independent,
    so null and duplicate `doc_id` values pass through. Other columns are ignored, and empty input
    gives empty output. Tokenizers that preserve whitespace are rejected; use `encode_documents`.
    """
    tokenizer_json = read_vocabulary(documents.sparkSession, tokenizer_path).decode()
    WordEncoder(tokenizer_json)
    shared_encoder = WorkerSingleton(
        documents.sparkSession, lambda: WordEncoder(tokenizer_json)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            ids = shared_encoder.get().encode(chunk["text"])
            release_unused_memory()
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts = documents.select(documents["doc_id"].cast("bigint"), sanitized_text())
    return texts.mapInArrow(tokenize, "doc_id bigint, ids binary")
