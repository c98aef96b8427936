"""Tests that byte-level BPE encoding matches tiktoken and that decoding is lossless."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridfence.llm.byte_bpe import (
    ByteCodec,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from gridfence.llm.pair_merging import PairMerger
from gridfence.llm.pretokenize import Pretokenizer
from gridfence.llm.queries import BYTE_RANKS, byte_bpe_round_trip
from gridfence.llm.token_ids import PieceCache, read_vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, sort_records, stored
from tests.tables import rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "'''srelvS   \n\t\x1c\x85\u00a01²é漢😀!-\x00", max_size=40
)
REPEATED_TEXT_STRATEGY = st.builds(
    lambda substring, repeats: substring * repeats,
    st.text("ab= é", max_size=3),
    st.integers(0, 70),
)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks(spark):
    return parse_ranks(read_vocabulary(spark, resolve_tokenizer_path(BYTE_RANKS)))


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return make_reference_encoder(ranks)


def test_query_matches_tiktoken(spark, corpus_dir, library):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := library(text)) // 4,
            sha256_hex(ids),
            sha256_hex((text or "").encode()),
        )
        for doc_id, text, _ in stored(corpus_dir)
    ]
    assert rows(byte_bpe_round_trip(spark, corpus_dir)) == sort_records(expected)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("'sle1! \n", repeat=n)
    ]
    lengths = [
        len(piece)
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert np.diff(Pretokenizer().piece_bounds(pa.array(texts))).tolist() == lengths


def test_code_point_classification_matches_tiktoken(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"a{chr(code)}'s {chr(code)}1  {chr(code)}" for code in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.one_of(
            EDGE_CASE_TEXT_STRATEGY, REPEATED_TEXT_STRATEGY, st.text(), st.none()
        ),
        max_size=8,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library, texts))
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


def test_full_cache_does_not_affect_results(ranks, library):
    cache_misses = []
    merger = PairMerger(ranks)
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or merger.encode(pieces), capacity=4
    )
    data = np.frombuffer(b" aa bb cc dd ee aa", np.uint8)
    for _ in range(2):
        ids = cache.encode(data, np.arange(0, 19, 3), np.array([0, 18]))
        assert ids.to_pylist() == [library(" aa bb cc dd ee aa")]
    assert cache_misses == [b" aa", b" bb", b" cc", b" dd", b" ee", b" dd", b" ee"]


def test_oversized_pieces_are_not_cached(ranks, library):
    cache = PieceCache(PairMerger(ranks).encode, max_bytes=100)
    for letter in "xyz":
        text = " aa " + letter * 200
        data = np.frombuffer(text.encode(), np.uint8)
        ids = cache.encode(data, np.array([0, 3, len(text)]), np.array([0, len(text)]))
        assert ids.to_pylist() == [library(text)]
        assert len(cache) == 1


def test_cold_cache_encodes_batch_of_empty_texts(ranks):
    cache = PieceCache(PairMerger(ranks).encode)
    ids = cache.encode(np.empty(0, np.uint8), np.array([0]), np.array([0, 0, 0]))
    assert ids.to_pylist() == [b"", b""]


def test_dataframes_round_trip_with_correct_token_offsets(spark, ranks):
    path = resolve_tokenizer_path(BYTE_RANKS)
    encoded_df = encode_documents(
        make_dataframe(spark, EDGE_CASE_DOCUMENTS), path, round_trip=True
    )
    expected = sort_records(
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert rows(decode_documents(encoded_df, path)) == expected
    for ids, offsets, data in rows(encoded_df, "ids", "offsets", "decoded"):
        token_spans = itertools.pairwise([*np.frombuffer(offsets, "<u4"), len(data)])
        assert [ranks[data[start:end]] for start, end in token_spans] == np.frombuffer(
            ids, "<u4"
        ).tolist()


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="don't belong"):
        codec.decode(pa.array([(60_000).to_bytes(4, "little")]))
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")
