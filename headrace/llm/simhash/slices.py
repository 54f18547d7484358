"""Bit-sliced Hamming distance comparison.

A block stores 64 fingerprints as 64 words (bit planes), where word n holds bit n of every fingerprint. A single XOR
compares one query bit against the whole block, and carry-save adders count mismatches in all 64 lanes in parallel. A
block is pruned once every lane exceeds the radius, which takes about a third of the planes for unrelated fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from headrace.llm.batches import chunk_by_size, lengths_to_parent_indices, concat_ranges

LANES = 64

_PLANES_BETWEEN_CHECKS = 8
_BLOCK_BATCH_SIZE = 1 << 14
_ALL_LANES_MASK = ~np.uint64(0)


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) within Hamming distance `radius`, where `starts[i] <= j < stops[i]`."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for start, stop in chunk_by_size(block_counts, _BLOCK_BATCH_SIZE):
        query_indices = start + lengths_to_parent_indices(block_counts[start:stop])
        blocks = concat_ranges(starts[start:stop] // LANES, block_counts[start:stop])
        lane_masks = _lane_mask_from(
            starts[query_indices] - blocks * LANES
        ) & ~_lane_mask_from(stops[query_indices] - blocks * LANES)
        match_indices, match_masks = _match_blocks(
            planes,
            fingerprints.view(np.uint64)[query_indices],
            blocks,
            lane_masks,
            radius,
        )
        hits, hit_lanes = np.nonzero(_unpack_bits(match_masks))
        yield query_indices[match_indices[hits]], blocks[
            match_indices[hits]
        ] * LANES + hit_lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by plane and block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _match_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block pairs with a selected lane within `radius`, and masks of the matching lanes."""
    # Initialize the counters so that they overflow on the first mismatch beyond the radius.
    num_digits = max(radius.bit_length(), 1)
    initial_count = (1 << num_digits) - 1 - radius
    counter = [
        np.full(
            len(blocks), _ALL_LANES_MASK if initial_count >> digit & 1 else 0, np.uint64
        )
        for digit in range(num_digits)
    ]
    indices = np.arange(len(blocks))
    for plane in range(0, len(planes), 2):
        diff_a, diff_b = (
            planes[bit].take(blocks) ^ -(queries >> bit & 1)
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counter[0], carry = (
            counter[0] ^ partial_sum,
            diff_a & diff_b | counter[0] & partial_sum,
        )
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter = [digit[active] for digit in counter]
    return indices, lane_masks


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << first_lane.clip(0, LANES).astype(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
