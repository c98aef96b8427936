"""Fuzzy hash keys based on the binary Golay code, which has 4096 codewords of 23 bits.

The code is perfect: every word is within Hamming distance 3 of exactly one codeword. Two words at
most 2 bits apart are both within 1 bit of an intermediate word, and therefore within 4 bits of its
codeword. Each word has either one or six codewords within distance 4, which serve as its keys.
"""

import itertools

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_RADIUS = 4
_MAX_KEYS = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(_RADIUS + 1)
            for bits in itertools.combinations(range(WORD_BITS), weight)
        ]
    )
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    syndromes = _syndromes(errors)
    table = np.full((1 << _CHECK_BITS, _MAX_KEYS), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_SYNDROME_BY_INDEX = _syndromes(np.arange(1 << INDEX_BITS) << _CHECK_BITS)
_ERROR_PATTERNS = _errors_by_syndrome()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 12-bit codeword index for each codeword within 4 bits of a word."""
    check_bits = words & (1 << _CHECK_BITS) - 1
    errors = _ERROR_PATTERNS[_SYNDROME_BY_INDEX[words >> _CHECK_BITS] ^ check_bits]
    word_indices, error_indices = np.nonzero(errors >= 0)
    return (
        word_indices,
        (words[word_indices] ^ errors[word_indices, error_indices]) >> _CHECK_BITS,
    )
