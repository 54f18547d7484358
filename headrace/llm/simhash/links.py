"""Find fingerprints within a given Hamming distance of each other without an all-pairs comparison.

Fingerprints are split into bands. Two fingerprints that differ in at most r bits differ in at most r bands, so they
share a bucket for at least one combination of bands (Manku, Jain and Das Sarma, 2007). Skewed buckets are split into
parts, and each pair of parts (a tile) is compared independently. Tasks emit only a spanning forest with the same
connected components as the pairs they find.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, count, explode, expr, lit, xxhash64

from headrace.llm.batches import find_run_starts
from headrace.llm.components import union_components
from headrace.llm.simhash.slices import find_near_pairs
from headrace.llm.sizing import partition_for_row_count
from headrace.operators.joins import broadcast_if_small

# The number of bands is chosen so that a bucket is expected to hold at most this many unrelated fingerprints.
BUCKET_SIZE = 2048
# Target number of fingerprints per part when splitting a skewed bucket.
PART_SIZE = 4096


def find_near_duplicate_edges(
    prints: DataFrame, num_fingerprints: int, radius: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full set of near-duplicate pairs.

    `num_fingerprints` is the number of distinct `fingerprint` values in `prints`.
    """
    masks = [lit(mask).cast("long") for mask in band_masks(num_fingerprints, radius)]
    bucketed_df = prints.select(
        "fingerprint", explode(array(masks)).alias("mask")
    ).select(
        "fingerprint", xxhash64("mask", expr("fingerprint & mask")).alias("bucket")
    )
    part_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / PART_SIZE).alias("parts")
    )
    tiles_df = (
        bucketed_df.join(
            broadcast_if_small(
                partition_for_row_count(
                    part_counts_df.filter("parts > 1"), num_fingerprints * len(masks)
                )
            ),
            "bucket",
            "left",
        )
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
            "fingerprint",
        )
    )
    sorted_df = partition_for_row_count(
        tiles_df.repartition("tile"), num_fingerprints * len(masks)
    ).sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        lambda batches: (
            _build_component_edges(*batch, radius)
            for batch in _rebatch_by_tile(batches)
        ),
        "a long, b long",
    )


def band_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of all but `radius` bands."""
    valid_band_counts = (
        num_bands
        for num_bands in range(radius + 1, 64)
        if num_fingerprints >> 64 * (num_bands - radius) // num_bands <= BUCKET_SIZE
    )
    num_bands = next(valid_band_counts, 64)
    band_ranges = pairwise(64 * band // num_bands for band in range(num_bands + 1))
    masks = map(
        sum,
        combinations(
            [(1 << stop) - (1 << start) for start, stop in band_ranges],
            num_bands - radius,
        ),
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := find_run_starts(buffer[0])[-1]:
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _build_component_edges(
    tiles: np.ndarray, prints: np.ndarray, radius: int
) -> pa.RecordBatch:
    indices = np.arange(len(prints))
    roots = indices.copy()
    for left, right in find_near_pairs(
        prints, indices + 1, np.searchsorted(tiles, tiles, "right"), radius
    ):
        roots = union_components(roots, left, right)
    return pa.record_batch(
        [prints[roots != indices], prints[roots[roots != indices]]], ["a", "b"]
    )
