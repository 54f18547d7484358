"""Vectorised BPE over a batch of words. The adjacent pair with the lowest cost is merged first, leftmost on a tie."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from headrace.llm import batches

# Words of up to this many characters use the vectorised path. Longer words use a heap to avoid quadratic cost.
SHORT_WORD_LENGTH = 48


class BpeMerger:
    """Apply BPE merges to words.

    A symbol is either a piece id or, for an out-of-vocabulary character, a higher id that is output using byte fallback.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[float, int]],
        byte_ids: Sequence[int],
        vocab_size: int,
    ) -> None:
        self._byte_ids = np.array(byte_ids, np.int32)
        self._id_count = vocab_size
        symbol_ids = {piece: piece_id for piece, (_, piece_id) in pieces.items()}
        non_piece_chars = sorted(set("".join(pieces)) - pieces.keys())
        symbol_ids |= {
            char: symbol_id
            for symbol_id, char in enumerate(non_piece_chars, vocab_size + 1)
        }
        self._symbol_count = np.int64(vocab_size + 1 + len(non_piece_chars))
        self._widths = np.ones(self._symbol_count, np.int64)
        self._widths[list(symbol_ids.values())] = list(map(len, symbol_ids))
        self._symbol_of = np.full(sys.maxunicode + 1, vocab_size, np.int32)
        for char in (
            symbol_text for symbol_text in symbol_ids if len(symbol_text) == 1
        ):
            self._symbol_of[ord(char)] = symbol_ids[char]
        self._joins = {
            (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): cost_and_id
            for piece, cost_and_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._join_numbers = pd.Index(
            [left * self._symbol_count + right for left, right in self._joins], np.int64
        )
        # The last entry (index -1) is a sentinel for pairs that cannot be merged.
        costs, merged_ids = zip(*self._joins.values(), (np.inf, 0))
        self._costs = np.array(costs, np.float32)
        self._results = np.array(merged_ids, np.int32)

    def merge(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of each word. Words must be non-empty."""
        data, byte_offsets = batches.flatten(words)
        char_offsets = np.append(batches.find_utf8_char_starts(data), len(data))
        offsets = np.searchsorted(char_offsets, byte_offsets)
        char_symbols = self._symbol_of.take(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        )
        padded = np.full_like(char_symbols, -1)
        counts = np.zeros(len(words), np.int64)
        for word_indices, merged in self._merge_all(char_symbols, offsets):
            (
                padded[offsets[word_indices, None] + np.arange(merged.shape[1])],
                counts[word_indices],
            ) = (merged, merged.shape[1])
        symbols = padded[padded >= 0]
        symbol_offsets = batches.lengths_to_offsets(counts)
        if (symbols >= self._id_count).any():
            symbols, symbol_offsets = self._spell_unknown(
                symbols, symbol_offsets, data, char_offsets
            )
        return batches.to_list_array(symbols, symbol_offsets)

    def _merge_all(
        self, char_symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (word indices, fully merged symbols).

        Short words of equal width are processed as one matrix, widest first. Each merge shortens a row by one symbol,
        so unfinished rows are then batched with the words of the next smaller width.
        """
        widths = np.diff(offsets)
        for i in np.flatnonzero(widths > SHORT_WORD_LENGTH):
            yield np.array([i]), np.array(
                [self._merge_long(char_symbols[offsets[i] : offsets[i + 1]])]
            )
        initial_merges = self._find_joins(char_symbols, np.roll(char_symbols, -1))
        initial_merges[offsets[1:] - 1] = -1
        word_indices = offsets[:0]
        symbols = char_symbols[:0]
        merges = initial_merges[:0]
        for width in range(
            widths.max(initial=0, where=widths <= SHORT_WORD_LENGTH), 0, -1
        ):
            new_word_indices = np.flatnonzero(widths == width)
            positions = offsets[new_word_indices, None] + np.arange(width)
            word_indices = np.append(word_indices, new_word_indices)
            symbols = np.append(symbols, char_symbols[positions]).reshape(-1, width)
            merges = np.append(merges, initial_merges[positions]).reshape(-1, width)
            best_pos = self._costs.take(merges).argmin(axis=1)
            is_done = merges[np.arange(len(best_pos)), best_pos] < 0
            yield word_indices[is_done], symbols[is_done]
            word_indices = word_indices[~is_done]
            symbols, merges = self._join(
                symbols[~is_done], merges[~is_done], best_pos[~is_done]
            )

    def _join(
        self, symbols: np.ndarray, merges: np.ndarray, best_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's merge at `best_pos` and recompute the two adjacent merges. Return flattened arrays."""
        rows = np.arange(len(best_pos))
        width = symbols.shape[1]
        symbols[rows, best_pos] = self._results[merges[rows, best_pos]]
        symbols, merges = (
            np.delete(matrix.ravel(), rows * width + best_pos + 1)
            for matrix in (symbols, merges)
        )
        merged_pos = rows * (width - 1) + best_pos
        merges[merged_pos] = -1
        stale_pos = np.append(
            merged_pos[best_pos > 0] - 1, merged_pos[best_pos < width - 2]
        )
        merges[stale_pos] = self._find_joins(symbols[stale_pos], symbols[stale_pos + 1])
        return symbols, merges

    def _find_joins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._join_numbers.get_indexer(left * self._symbol_count + right)

    def _merge_long(self, char_symbols: np.ndarray) -> list[int]:
        symbols: list[int | None] = [None, *char_symbols.tolist(), None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_candidate(pos: int) -> tuple[float, int, int] | None:
            cost_and_id = self._joins.get((symbols[pos], symbols[next_pos[pos]]))
            return cost_and_id and (cost_and_id[0], pos, cost_and_id[1])

        heap = list(filter(None, map(get_candidate, range(len(char_symbols)))))
        heapify(heap)
        while heap:
            _, pos, merged_id = candidate = heappop(heap)
            if candidate == get_candidate(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = merged_id, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for new_candidate in filter(
                    None, map(get_candidate, (prev_pos[pos], pos))
                ):
                    heappush(heap, new_candidate)
        return [symbol for symbol in symbols if symbol is not None]

    def _spell_unknown(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        data: np.ndarray,
        char_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        is_unknown = symbols >= self._id_count
        char_indices = batches.lengths_to_offsets(self._widths[symbols])[:-1][
            is_unknown
        ]
        repeats = np.ones(len(symbols), np.int64)
        repeats[is_unknown] = np.diff(char_offsets)[char_indices]
        ids = np.repeat(symbols, repeats)
        ids[ids >= self._id_count] = self._byte_ids[
            data[batches.concat_ranges(char_offsets[char_indices], repeats[is_unknown])]
        ]
        return ids, batches.lengths_to_offsets(repeats)[offsets]
