"""Tests for word hash collisions, lossless n-gram packing and shard balance."""

import numpy as np
import pyarrow as pa
import pytest

from gridfence.llm.ngram_keys import (
    FIRST_WORD,
    hash_words,
    shards_for_ngrams,
    id_bits,
    pack_ngrams,
    ngram_keys_for,
    unpack_ngrams,
)


def test_word_hashes_are_equal_only_for_equal_words():
    # Synthetic words that differ only in length, a byte near the end or substring order.
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    texts = [
        "",
        f" Über\tüber\x0bx\x00 x x\xa0x\x1fx\r\n{a}{b}{c} {a}{c}{b} {b}{a}{c} {a}{b}{c}",
        " \n",
        " ".join(
            "a" * n + suffix for n in range(1, 40) for suffix in ("", "b", "\x00")
        ),
        "a",
    ]
    hashes, offsets = hash_words(pa.array(["not in the slice", *texts])[1:])
    words_by_text = [text.lower().encode().split() for text in texts]
    words = [word for text_words in words_by_text for word in text_words]
    assert np.diff(offsets).tolist() == [
        len(text_words) for text_words in words_by_text
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_bigrams_of_word_id_and_short_hashed_word_have_distinct_keys():
    hashes, _ = hash_words(pa.array(list("abcdefghijklmnopqrstuvwxyz")))
    bigrams = np.array(
        [
            (word_id, word_hash | -1 << 63)
            for word_id in range(FIRST_WORD, 200)
            for word_hash in hashes
        ]
    ).T
    assert len(set(ngram_keys_for(bigrams, id_bits(3)))) == bigrams.shape[1]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_packing_round_trips_ngrams_and_values(order):
    tokens = [
        0,
        1,
        2,
        FIRST_WORD,
        300,
        (1 << id_bits(order)) - 1,
        -1,
        -1 << 63,
        -(3**30),
    ]
    ngrams = np.random.default_rng(order).choice(tokens, (order, 500))
    unpacked, indices = unpack_ngrams(pack_ngrams(ngrams, np.arange(500)), order)
    assert sorted(indices) == list(range(500))
    assert np.array_equal(unpacked, ngrams[:, indices])


@pytest.mark.parametrize("varying", [0, 1, 2])
def test_trigrams_sharing_two_frequent_words_are_balanced_across_shards(varying):
    trigrams = np.full((3, 20_000), FIRST_WORD)
    trigrams[varying] += np.arange(20_000)
    assert np.bincount(shards_for_ngrams(trigrams, 20)).max() < 1200
