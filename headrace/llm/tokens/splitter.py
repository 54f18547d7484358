r"""Byte-level pre-tokenizer, implemented as a deterministic transducer vectorized across the chunks of a text.

It splits text at the boundaries between matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A chunk's entry state is not known up front, so each chunk is first reduced to a map from entry state to exit state.
Map composition is associative, so a prefix scan gives the entry state of every chunk (Ladner and Fischer, 1980).
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from headrace.llm.batches import find_utf8_char_starts

CHUNK_CHARACTERS = 64

# Character classes. The first five are letters, and END is a sentinel appended to each text.
CLASSES = (
    LETTER,
    S_T_M_D,
    R_V,
    E,
    L,
    DIGIT,
    SIGN,
    APOSTROPHE,
    SPACE,
    OTHER_BLANK,
    END,
) = range(11)
_CLASS_BY_CHARS = {
    "stmd": S_T_M_D,
    "rv": R_V,
    "e": E,
    "l": L,
    "'": APOSTROPHE,
    " ": SPACE,
}
_UNCLASSIFIED = 255

STATES = range(9)
(
    BETWEEN,
    IN_LETTERS,
    IN_DIGITS,
    IN_SIGNS,
    AFTER_APOSTROPHE,
    AWAITS_E,
    AWAITS_L,
    AFTER_SPACE,
    AFTER_BLANK,
) = STATES

# Bit flags emitted by a transition: split before the current character, and split before the previous character.
CUT_HERE, CUT_BEFORE = 1, 2

_INITIAL_STATE_BY_CLASS = {
    DIGIT: IN_DIGITS,
    SIGN: IN_SIGNS,
    APOSTROPHE: AFTER_APOSTROPHE,
    SPACE: AFTER_SPACE,
    OTHER_BLANK: AFTER_BLANK,
    END: BETWEEN,
}
_CONTRACTION_TRANSITIONS = {
    (AFTER_APOSTROPHE, S_T_M_D): BETWEEN,
    (AFTER_APOSTROPHE, R_V): AWAITS_E,
    (AFTER_APOSTROPHE, L): AWAITS_L,
    (AWAITS_E, E): BETWEEN,
    (AWAITS_L, L): BETWEEN,
}


def transition(state: int, symbol: int) -> tuple[int, int]:
    """Return the next state and the flags for any splits that this symbol confirms."""
    if (state, symbol) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, symbol], 0
    if state in (AWAITS_E, AWAITS_L):
        next_state, cut_flags = transition(IN_LETTERS, symbol)
        return next_state, cut_flags | CUT_BEFORE
    initial_state = _INITIAL_STATE_BY_CLASS.get(symbol, IN_LETTERS)
    continuation_state = IN_SIGNS if symbol == APOSTROPHE else initial_state
    if symbol == END:
        return initial_state, CUT_HERE
    if state in (AFTER_SPACE, AFTER_BLANK):
        if symbol in (SPACE, OTHER_BLANK):
            return initial_state, 0
        return (
            (continuation_state, CUT_BEFORE)
            if state == AFTER_SPACE
            else (initial_state, CUT_BEFORE | CUT_HERE)
        )
    continues_word = continuation_state == (
        IN_SIGNS if state == AFTER_APOSTROPHE else state
    )
    return (continuation_state, 0) if continues_word else (initial_state, CUT_HERE)


class PreTokenizer:
    """Table-driven transducer. Few state maps are reachable, so they are enumerated and composed by table lookup."""

    def __init__(self) -> None:
        table = np.array(
            [[transition(state, symbol) for symbol in CLASSES] for state in STATES]
        )
        self._next = table[..., 0]
        self._cuts = table[..., 1].astype(np.uint8)
        state_maps = [tuple(STATES)]
        for current_map in state_maps:
            state_maps.extend(
                sorted(
                    set(map(tuple, self._next[list(current_map)].T.tolist()))
                    - set(state_maps)
                )
            )
        map_ids = {state_map: map_id for map_id, state_map in enumerate(state_maps)}
        self._maps = np.array(state_maps)
        self._extend, self._compose = (
            np.array(
                [
                    [map_ids[tuple(second[first])] for second in second_maps]
                    for first in self._maps
                ]
            )
            for second_maps in (self._next.T, self._maps)
        )
        self._classes = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)
        for characters, symbol in _CLASS_BY_CHARS.items():
            self._classes[list(map(ord, characters))] = symbol

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of all word boundaries. A boundary between two texts appears twice."""
        char_starts = find_utf8_char_starts(data)
        text_ends = np.searchsorted(char_starts, offsets[1:])
        cut_flags = self._run(np.insert(self._classify(data), text_ends, END))
        is_cut = (cut_flags & CUT_HERE) > 0
        is_cut[:-1] |= (cut_flags[1:] & CUT_BEFORE) > 0
        return np.insert(char_starts, text_ends, offsets[1:])[is_cut]

    def meeting_places(self, data: np.ndarray) -> np.ndarray:
        """Return state-independent word boundaries: offsets where a letter or digit precedes another character type."""
        char_types = np.maximum(self._classify(data), L)
        return find_utf8_char_starts(data)[1:][
            (char_types[:-1] <= DIGIT) & (char_types[1:] != char_types[:-1])
        ]

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        padded = np.pad(
            symbols, (0, -len(symbols) % CHUNK_CHARACTERS), constant_values=END
        )
        columns = np.ascontiguousarray(padded.reshape(-1, CHUNK_CHARACTERS).T)
        chunk_maps = np.zeros(columns.shape[1], np.intp)
        for column in columns:
            chunk_maps = self._extend.take(chunk_maps * len(CLASSES) + column)
        states = np.append(
            BETWEEN, self._maps[self._prefix_scan(chunk_maps)[:-1], BETWEEN]
        )
        cut_flags = np.empty_like(columns)
        for position, column in enumerate(columns):
            transitions = states * len(CLASSES) + column
            states, cut_flags[position] = self._next.take(transitions), self._cuts.take(
                transitions
            )
        return cut_flags.T.ravel()[: len(symbols)]

    def _prefix_scan(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Compose each chunk's state map with those of all preceding chunks, in place."""
        stride = 1
        while stride < len(chunk_maps):
            chunk_maps[stride:] = self._compose[
                chunk_maps[:-stride], chunk_maps[stride:]
            ]
            stride *= 2
        return chunk_maps

    def _classify(self, data: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        symbols = self._classes.take(code_points)
        unclassified = np.flatnonzero(symbols == _UNCLASSIFIED)
        for code_point in np.unique(code_points[unclassified]).tolist():
            self._classes[code_point] = _class_of(chr(code_point))
        symbols[unclassified] = self._classes[code_points[unclassified]]
        return symbols


def _class_of(character: str) -> int:
    """Classify a character using the `tokenizers` library, since the set of letters depends on the Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", DIGIT: "0", SIGN: "!"}
    return next(
        (
            symbol
            for symbol, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        OTHER_BLANK,
    )
