"""Best-fit-decreasing bin packing on a histogram of sizes.

The best-fitting bin for one group remains the best fit for the next group of the same size until it is full, so
equal-sized groups are placed in bulk. The result matches placing groups one at a time, but the cost scales with the
number of distinct sizes, which is less than sqrt(2 * total size).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from headrace.llm.shards import tree

# Relative tolerance of the search for the minimum capacity.
CAPACITY_TOLERANCE = 1e-4

# (size, group count) pairs with positive sizes, sorted by descending size.
type Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assignment to `shard` of the groups of a given `size` whose index is in the range [`first`, `stop`)."""

    size: int
    first: int
    stop: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack groups into fixed-capacity shards, adding a shard only when none fits. Oversized groups get their own."""
    free_space_tree = None
    num_shards = 0
    placements = []
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            best_fit, free_space_tree = tree.pop_ceiling(free_space_tree, (size, 0))
            free_space, shard = best_fit or (max(capacity, size), num_shards)
            num_shards += best_fit is None
            num_to_place = min(count - num_placed, free_space // size)
            placements.append(
                Placement(size, num_placed, num_placed + num_to_place, shard)
            )
            num_placed += num_to_place
            free_space_tree = tree.insert(
                free_space_tree, (free_space - num_to_place * size, shard)
            )
    return placements


def pack_into_shards(histogram: Histogram, num_shards: int) -> list[Placement]:
    """Pack groups into at most `num_shards` balanced shards by searching for the smallest feasible capacity."""

    def try_pack(capacity: int) -> list[Placement] | None:
        placements = best_fit_decreasing(histogram, capacity)
        return (
            placements
            if all(placement.shard < num_shards for placement in placements)
            else None
        )

    lower_bound = _ideal_shard_size(histogram, num_shards) - 1
    tolerance = step = max(1, int(lower_bound * CAPACITY_TOLERANCE))
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, step * 2
    while step > tolerance:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def _ideal_shard_size(histogram: Histogram, num_shards: int) -> int:
    """Return the size of each shard if groups were divisible, excluding groups large enough to need their own shard."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_shards <= total_size:
            break
        total_size = total_size - size * count
        num_shards = num_shards - count
    return -(-total_size // num_shards)
