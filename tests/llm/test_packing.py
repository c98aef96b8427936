"""Tests that sequence packing includes every token exactly once with little padding."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridfence.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from gridfence.llm.packing_plan import (
    integer_partitions,
    nonnegative_least_squares,
    plan_layouts,
)
from gridfence.llm.queries import WORD_TOKENIZER, packed_chunks
from gridfence.llm.token_ids import read_vocabulary, resolve_tokenizer_path
from gridfence.llm.word_tokens import WordEncoder, tokenize_words
from tests.llm.corpus import make_dataframe, sort_records, stored
from tests.tables import rows

FRAGMENTS = [
    *"aZΣİß1.,'! \n\x0b\x1c\x85\u00a0\u0301\u0344\u0958漢😀\x00",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_vocabulary(spark, resolve_tokenizer_path(WORD_TOKENIZER)).decode()


@pytest.fixture(scope="module")
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return WordEncoder(definition)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def get_validated_sequence_lengths(packed_df):
    """Return each sequence's token count, asserting that there are no gaps or overlaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_query_packs_each_reference_token_exactly_once(spark, corpus_dir, library):
    expected = [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(pack_token_ids(piece)),
            len(ids),
        )
        for doc_id, ids in (
            (n, [*library(text), 1]) for n, text, _ in stored(corpus_dir)
        )
        for start in range(0, len(ids), 2048)
    ]
    result_df = packed_chunks(spark, corpus_dir)
    assert rows(result_df.drop("sequence_id", "offset")) == sort_records(expected)
    lengths = get_validated_sequence_lengths(result_df)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= 1 + 1.01 * sum(lengths) / 2048


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [pack_token_ids(library(text)) for text in texts]


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="on its own"):
        tokenize_words(
            make_dataframe(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_integer_partitions_match_brute_force():
    sizes = range(12, 0, -1)
    candidates = (
        c for n in (1, 2, 3) for c in itertools.combinations_with_replacement(sizes, n)
    )
    assert sorted(integer_partitions(12, 3, 12)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(10))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.normal(3, 4, 12)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


def test_least_squares_needs_fewer_sequences_than_greedy_packing():
    # Greedy longest-first packing would pair up the 4s and need 1167 sequences.
    assert plan_layouts({4: 1000, 3: 2000}, window=10) == [(((4, 1), (3, 2)), 1000)]


@settings(max_examples=150, deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 50), st.integers(1, 20) | st.integers(1, 10**11)
    ),
    classes=st.sampled_from([7, 16, 256]),
)
def test_plan_allocates_one_slot_per_piece(histogram, classes):
    slot_counts = Counter()
    for layout in plan_layouts(histogram, 50, length_classes=classes):
        assert 0 < layout.tokens <= 50
        for length, num_pieces in layout.runs:
            slot_counts[length] += num_pieces * layout.sequences
    assert slot_counts == histogram


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    records = [(n, pack_token_ids([5] * (2 if n % 3 else n % 17))) for n in range(3000)]
    pieces_df = split_into_pieces(
        spark.createDataFrame(records, "doc_id bigint, ids binary"), 12, 1
    )
    packed_df = place_pieces(
        pieces_df.selectExpr("*", "'junk' AS offset", "'junk' AS lane"), 12
    )
    assert packed_df.columns == [*pieces_df.columns, "lane", "sequence_id", "offset"]
    assert np.mean(get_validated_sequence_lengths(packed_df)) > 11.9
    assert rows(packed_df.drop("lane")) == rows(
        place_pieces(pieces_df.repartition(3), 12)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    records = [
        (1, pack_token_ids([7] * 15)),
        (2, pack_token_ids([8] * 5)),
        (3, pack_token_ids([9] * 7)),
        (4, None),
    ]
    tokenized_df = spark.createDataFrame(records, "doc_id bigint, ids binary")
    sequences_df = assemble_sequences(
        place_pieces(split_into_pieces(tokenized_df, 9, 1), 9, depth=1), 9
    )
    assert rows(sequences_df, "doc_ids", "lengths", "ids") == [
        ([1], [7], pack_token_ids([7] * 6 + [1, 0, 0])),
        ([1], [9], pack_token_ids([7] * 9)),
        ([2], [6], pack_token_ids([8] * 5 + [1, 0, 0, 0])),
        ([3, 4], [8, 1], pack_token_ids([9] * 7 + [1, 1])),
    ]
    unpadded_df = assemble_sequences(
        place_pieces(split_into_pieces(tokenized_df.filter("doc_id = 3"), 9, 1), 9), 9
    )
    assert rows(unpadded_df, "ids") == [(pack_token_ids([9] * 7 + [1]),)]
