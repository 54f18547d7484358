"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings, column by column.

This implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Iteration j inserts the length-j suffix of
every string at once. Each insert position is derived from that of the string's previous suffix by last-to-first (LF)
mapping. The LCP values with its new neighbours are range minima up to the nearest equal symbols.

Each iteration reads one column of the strings and the current index, and writes the next index. Both are stored in
sequentially accessed temporary files, which are local to the task and stay in memory while they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile
from typing import IO

import numpy as np

# Precedes each string. This byte never occurs in valid UTF-8.
START_SENTINEL = 0xFF
MAX_LENGTH = 255

FILE_BYTES_IN_MEMORY = 2 << 20


def build_bwt_and_lcp(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and LCP array: for each sorted suffix, its preceding symbol and its LCP with the previous suffix.

    Empty suffixes sort first, and ties are broken by string order.
    """
    num_strings = len(offsets) - 1
    string_ids = positions = np.arange(num_strings)
    bwt = lcp = lcp_prev = lcp_next = np.zeros(num_strings, np.uint8)
    with SpooledTemporaryFile(
        FILE_BYTES_IN_MEMORY
    ) as columns_file, SpooledTemporaryFile(FILE_BYTES_IN_MEMORY) as index_file:
        columns_file.writelines(_iter_columns_reversed(data, offsets))
        columns_file.seek(0)
        while len(string_ids):
            column = np.frombuffer(columns_file.read(num_strings), np.uint8)[string_ids]
            bwt, lcp = _merge_column(index_file, positions, column, lcp_prev, lcp_next)
            is_active = column != START_SENTINEL
            order, ranks, lcp_prev, lcp_next = _extend(bwt, lcp, positions[is_active])
            string_ids, positions = string_ids[is_active][order], num_strings + ranks
    return bwt, lcp[: len(bwt)]


def build_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the suffix array from the BWT by walking every string backwards with the LF mapping."""
    lengths = np.diff(offsets)
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = len(lengths) + np.arange(len(bwt))
    suffix_array = np.empty_like(lf_mapping)
    positions = np.arange(len(lengths))
    starts = offsets[1:]
    while len(positions):
        suffix_array[positions], is_active = starts, bwt[positions] != START_SENTINEL
        positions = lf_mapping[positions[is_active]]
        starts = starts[is_active] - 1
    return suffix_array


def _iter_columns_reversed(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one symbol per string at a time, from the last symbol back to the longest string's start sentinel."""
    padded = np.append(data, np.uint8(START_SENTINEL))
    lengths = np.diff(offsets)
    for depth in range(1, lengths.max(initial=0) + 2):
        yield padded[np.where(depth <= lengths, offsets[1:] - depth, -1)]


def _merge_column(
    index_file: IO,
    positions: np.ndarray,
    column: np.ndarray,
    lcp_prev: np.ndarray,
    lcp_next: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a column into the index at ascending `positions`, with each suffix's LCP with the previous and next one.

    The file stores a BWT symbol and an LCP value per suffix. The returned LCP array has one extra trailing entry.
    """
    index_file.seek(0)
    existing = np.frombuffer(index_file.read(), "<u2")
    is_existing = np.ones(len(existing) + len(positions), bool)
    is_existing[positions] = False
    merged = np.zeros(len(is_existing) + 1, "<u2")
    merged[:-1][is_existing], merged[positions] = existing, column
    lcp = merged.view(np.uint8)[1::2]
    lcp[positions], lcp[positions + 1] = lcp_prev, lcp_next
    index_file.seek(0)
    index_file.write(merged[:-1])
    return merged[:-1].astype(np.uint8), (merged >> 8).astype(np.uint8)


def _extend(
    bwt: np.ndarray, lcp: np.ndarray, active: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at the ascending positions `active` by prepending their BWT symbols.

    Returns the sort order of the extended suffixes and, in that order, their ranks among all non-empty suffixes and
    their LCP values with the previous and next suffixes.
    """
    is_active = np.zeros(len(bwt), bool)
    active_symbols = bwt[active]
    is_active[active] = True
    bwt_order = np.argsort(bwt, kind="stable")
    order = np.argsort(active_symbols, kind="stable")
    ranks = np.empty_like(active)
    ranks[order] = np.flatnonzero(is_active.take(bwt_order, mode="clip"))
    neighbour_lcps = []
    for direction in (-1, 1):
        neighbours = bwt_order.take(ranks + direction, mode="clip")
        neighbours = np.where(bwt[neighbours] == active_symbols, neighbours, active)
        min_lcp = _range_minima(
            lcp[1:], np.minimum(active, neighbours), np.maximum(active, neighbours)
        )
        neighbour_lcps.append(((min_lcp + 1) * (neighbours != active))[order])
    return order, ranks[order], *neighbour_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each range's minimum. Ranges are reversed, as `reduceat` also reduces the gaps between ascending ones."""
    return np.minimum.reduceat(values, np.column_stack([starts, stops])[::-1].ravel())[
        ::2
    ][::-1]
