"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from headrace.llm.batches import (
    find_utf8_char_starts,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = 0x20

# SentencePiece represents spaces with this symbol, so any occurrence in the input is treated as a space.
SPACE_SYMBOL = "▁"


@dataclass(frozen=True)
class AlignedText:
    """Concatenated texts, with the source offset of each byte's character (`origin`) and of each text's end (`ends`)."""

    data: np.ndarray
    offsets: np.ndarray
    origin: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> AlignedText:
        lead_byte_offsets = np.arange(len(data), dtype=np.int32) * (
            (data & 0xC0) != 0x80
        )
        return cls(data, offsets, np.maximum.accumulate(lead_byte_offsets), offsets[1:])

    def rewrite(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        new_data: np.ndarray,
        new_lengths: np.ndarray,
    ) -> AlignedText:
        """Replace disjoint, non-empty byte ranges. Replacement bytes inherit the source offset of their range's start."""
        if not len(starts):
            return self
        delete_indices = concat_ranges(starts, lengths)
        insert_indices = np.repeat(
            starts - lengths_to_offsets(lengths)[:-1], new_lengths
        )
        return AlignedText(
            np.insert(np.delete(self.data, delete_indices), insert_indices, new_data),
            self.offsets
            + lengths_to_offsets(new_lengths - lengths)[
                np.searchsorted(starts, self.offsets)
            ],
            np.insert(
                np.delete(self.origin, delete_indices),
                insert_indices,
                np.repeat(self.origin[starts], new_lengths),
            ),
            self.ends,
        )

    def without(self, indices: np.ndarray) -> AlignedText:
        return self.rewrite(
            indices, np.ones_like(indices), self.data[:0], np.zeros_like(indices)
        )


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over UTF-8 whose leaves point to null-terminated replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        # If the model has no rules, use a trie whose root has no children.
        units = (
            np.frombuffer(charsmap[4 : 4 + trie_size], "<u4")
            if charsmap
            else np.full(256, 1 << 31)
        )
        units = units.astype(np.int64)
        self._label = units & (1 << 31 | 0xFF)
        self._ends_rule = (units >> 8 & 1) > 0
        self._children = np.arange(len(units)) ^ (
            units >> 10 << ((units & 1 << 9) >> 6)
        )
        self._value = units & (1 << 31) - 1
        self._root = self._children[0] if charsmap else 0
        self._opens_rule = self._label[self._root ^ np.arange(256)] == np.arange(256)
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, text: AlignedText) -> tuple[AlignedText, np.ndarray]:
        """Apply the rules left to right using longest-prefix matching, leaving unmatched characters unchanged.

        Return the rewritten text and a mask of the input bytes whose character or match normalises to a single space.
        """
        matches = self._longest_rules(text)
        starts, lengths, values = np.array(matches)[
            :, _select_non_overlapping(matches[0], matches[0] + matches[1])
        ]
        new_lengths = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        is_blank = text.data == SPACE
        maps_to_space = (new_lengths == 1) & (self._replacements[values] == SPACE)
        is_blank[concat_ranges(starts, lengths)] = np.repeat(maps_to_space, lengths)
        return (
            text.rewrite(
                starts,
                lengths,
                self._replacements[concat_ranges(values, new_lengths)],
                new_lengths,
            ),
            is_blank,
        )

    def _longest_rules(
        self, text: AlignedText
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest matching rule at each character, using a vectorised trie traversal."""
        starts = np.flatnonzero(self._opens_rule.take(text.data))
        starts = starts[find_utf8_char_starts(text.data[starts])]
        max_lengths = (
            text.offsets[np.searchsorted(text.offsets, starts, "right")] - starts
        )
        lengths = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        children = np.full(len(starts), self._root)
        depth = 0
        while len(active):
            next_bytes = text.data[starts[active] + depth]
            nodes, depth = children ^ next_bytes, depth + 1
            exists = self._label[nodes] == next_bytes
            active = active[exists]
            children = self._children[nodes[exists]]
            is_match = self._ends_rule[nodes[exists]]
            lengths[active[is_match]], values[active[is_match]] = (
                depth,
                self._value[children[is_match]],
            )
            has_more_bytes = max_lengths[active] > depth
            active = active[has_more_bytes]
            children = children[has_more_bytes]
        return starts[lengths > 0], lengths[lengths > 0], values[lengths > 0]


@dataclass(frozen=True)
class Normalizer:
    rules: CharacterMap
    adds_prefix: bool
    squeezes_spaces: bool

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> AlignedText:
        text, is_blank = self.rules.apply(AlignedText.of(data, offsets))
        if self.squeezes_spaces:
            text = _strip_trailing_spaces(
                _replace_space_symbols(_collapse_spaces(text))
            )
            non_blank = np.append(np.flatnonzero(~is_blank), len(data))
            text_starts = non_blank[np.searchsorted(non_blank, offsets[:-1])]
            has_text = np.diff(text.offsets) > 0
        else:
            text = _replace_space_symbols(text)
            text_starts = offsets[:-1]
            has_text = np.diff(offsets) > 0
        return (
            _add_dummy_prefix(text, has_text, text_starts) if self.adds_prefix else text
        )


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping ranges, selected greedily from left to right. Only overlaps need a loop."""
    has_no_overlap = starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    selected, last_end = has_no_overlap.copy(), 0
    for i in np.flatnonzero(~has_no_overlap).tolist():
        if selected[i - 1]:
            last_end = ends[i - 1]
        selected[i] = starts[i] >= last_end
    return selected


def _replace_space_symbols(text: AlignedText) -> AlignedText:
    first, second, third = SPACE_SYMBOL.encode()
    starts = np.flatnonzero(text.data == first)
    starts = starts[
        (text.data[starts + 1] == second) & (text.data[starts + 2] == third)
    ]
    return text.rewrite(
        starts,
        np.full_like(starts, 3),
        np.full(len(starts), SPACE, np.uint8),
        np.ones_like(starts),
    )


def _collapse_spaces(text: AlignedText) -> AlignedText:
    is_space = text.data == SPACE
    follows_space = np.append(True, is_space)
    follows_space[text.offsets] = True
    return text.without(np.flatnonzero(is_space & follows_space[:-1]))


def _strip_trailing_spaces(text: AlignedText) -> AlignedText:
    non_space_ends = np.append(0, np.flatnonzero(text.data != SPACE) + 1)
    stops = np.maximum(
        text.offsets[:-1],
        non_space_ends[np.searchsorted(non_space_ends, text.offsets[1:], "right") - 1],
    )
    trailing_counts = text.offsets[1:] - stops
    ends = np.where(trailing_counts > 0, np.append(text.origin, 0)[stops], text.ends)
    return replace(text, ends=ends).without(concat_ranges(stops, trailing_counts))


def _add_dummy_prefix(
    text: AlignedText, needs_prefix: np.ndarray, source_offsets: np.ndarray
) -> AlignedText:
    starts = text.offsets[:-1][needs_prefix]
    data = np.insert(text.data, starts, SPACE)
    origin = np.insert(text.origin, starts, source_offsets[needs_prefix])
    return AlignedText(
        data, text.offsets + lengths_to_offsets(needs_prefix), origin, text.ends
    )
