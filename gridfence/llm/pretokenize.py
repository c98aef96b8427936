r"""Pre-tokenize text for byte-level BPE using vectorized array operations instead of a regex.

The resulting pieces are the matches of the standard GPT-2 pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead.
A small finite-state machine over these classes finds the piece boundaries. Each class defines a
state transition function, and function composition is associative, so a prefix scan computes the
state before every character in O(log n) array passes (Ladner and Fischer, 1980).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridfence.llm.batches import (
    all_characters,
    char_offsets,
    code_points,
    flatten_bytes,
)

# Character classes. LAST_* is whitespace directly before a non-whitespace character. QUOTE_* is an
# apostrophe followed by a contraction suffix of one or two letters.
CLASSES = LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = (
    range(8)
)
# States. Each of the first four represents a run of the character class with the same value.
STATES = (
    LETTERS,
    NUMBERS,
    OTHERS,
    BLANKS,
    AFTER_SPACE,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

# Contraction suffixes from the GPT-2 pattern.
_CONTRACTION_SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]
# Arrow treats these separators as whitespace, but Unicode's White_Space property doesn't.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state == TWO_TO_GO:
        return ONE_TO_GO, False
    if state == ONE_TO_GO:
        return BETWEEN, False
    if char_class in (QUOTE_1, QUOTE_2):
        if state in (OTHERS, AFTER_SPACE):
            return OTHERS, False
        return ONE_TO_GO if char_class == QUOTE_1 else TWO_TO_GO, True
    if char_class in (LAST_SPACE, LAST_BLANK):
        return AFTER_SPACE if char_class == LAST_SPACE else BETWEEN, True
    return char_class, state not in (char_class, AFTER_SPACE)


class Pretokenizer:
    """Splits text using precomputed character class and transition composition tables."""

    def __init__(self) -> None:
        characters = all_characters()
        self._class_of = np.full(len(characters), OTHER, np.uint8)
        predicates = {
            LETTER: pc.utf8_is_alpha,
            NUMBER: pc.utf8_is_numeric,
            BLANK: pc.utf8_is_space,
        }
        for char_class, predicate in predicates.items():
            self._class_of[predicate(characters).to_numpy(zero_copy_only=False)] = (
                char_class
            )
        self._class_of[_INFORMATION_SEPARATORS] = OTHER

        # Transition n belongs to class n. The end-of-text reset comes next, then all compositions.
        transitions = [tuple(step(state, c)[0] for state in STATES) for c in CLASSES]
        self._end_of_text = len(transitions)
        transitions = _composition_closure([*transitions, (BETWEEN,) * len(STATES)])
        index_of = {transition: i for i, transition in enumerate(transitions)}
        self._product = np.array(
            [
                [index_of[_compose(first, second)] for second in transitions]
                for first in transitions
            ],
            np.uint16,
        )
        self._starts_piece = np.array(
            [
                [step(transition[BETWEEN], c)[1] for c in CLASSES]
                for transition in transitions
            ]
        )

    def piece_bounds(self, texts: pa.Array) -> np.ndarray:
        """Return the piece boundaries as byte offsets into the concatenated texts."""
        codepoints, offsets = code_points(texts)
        is_last = np.zeros(len(codepoints), bool)
        is_last[offsets[offsets > 0] - 1] = True
        classes = self._classify(codepoints, is_last)
        prefixes = self._scan(
            np.where(is_last, self._end_of_text, classes).astype(np.uint16)
        )
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = _look_up(self._starts_piece, prefixes[:-1], classes[1:])
        return char_offsets(flatten_bytes(texts)[0])[is_boundary]

    def _classify(self, codepoints: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        classes = self._class_of.take(codepoints)
        is_blank = classes == BLANK
        last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_last[:-1])
        classes[last_blanks] = np.where(
            codepoints[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            positions = apostrophes
            for letter in suffix:
                positions = positions[~is_last[positions]] + 1
                positions = positions[codepoints[positions] == ord(letter)]
            classes[positions - len(suffix)] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, recurse, then fill even indices."""
        result = transitions.copy()
        if len(transitions) > 1:
            result[1::2] = self._scan(
                _look_up(self._product, transitions[:-1:2], transitions[1::2])
            )
            result[2::2] = _look_up(self._product, result[1:-1:2], transitions[2::2])
        return result


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of `transitions` under composition, with the inputs first."""
    closure = list(transitions)
    for first in closure:
        closure += sorted(
            {_compose(first, second) for second in transitions} - set(closure)
        )
    return closure


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)
