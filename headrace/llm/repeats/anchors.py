"""Co-locate identical windows from different documents without shuffling every window.

A window's anchor (its minimizer) is the minimum hash of its shorter substrings, so identical windows have the same
anchor and adjacent windows usually share one (winnowing; Schleimer, Wilkerson and Aiken, 2003). A window whose anchor
occurs in no other document cannot be a duplicate. Every other anchor gets a route: a shuffle key derived from one of
its locations. Adjacent anchors in a duplicated passage therefore share a route, and the passage is shuffled as one
record. Hash collisions add work but do not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from headrace.llm import batches

# Anchors in more documents than this are salted across several routes. These partial routes have negative values.
MAX_DOCUMENTS = 1000

# Anchors within the same block segment of this many bytes share a route.
ROUTE_BYTES = 1024

_SCAN_CHUNK_BYTES = 1 << 16
_LOW_BITS_MASK = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("place", "<u2"), ("documents", "<u2")]
)
_ANCHOR_ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("route", "<i8")])


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows in one text that share an anchor, as ranges of window offsets."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    texts: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, num_buckets: int
) -> AnchorRuns:
    """Find anchor runs. An anchor's upper 32 bits are its bucket, so collision rates stay flat as the corpus grows."""
    num_windows = max(len(data) - window + 1, 0)
    text_bounds = np.union1d(offsets, offsets - window + 1)
    hashes, starts = [np.empty(0, np.uint64)], []
    for chunk_start in range(0, num_windows, _SCAN_CHUNK_BYTES):
        min_hashes = _min_hash_per_window(
            data[chunk_start : chunk_start + _SCAN_CHUNK_BYTES + window - 1], window
        )
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [chunk_start, chunk_start + len(min_hashes)]
                    )
                )
            ]
            - chunk_start
        ] = True
        hashes.append(min_hashes[is_run_start])
        starts.append(np.flatnonzero(is_run_start) + chunk_start)
    hashes = np.concatenate(hashes)
    run_bounds = np.concatenate([*starts, [num_windows]])
    text_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    is_within_text = run_bounds[:-1] + window <= offsets[text_indices + 1]
    mixed_hashes = _mix_hash(hashes[is_within_text])
    anchors = (mixed_hashes >> 32) % num_buckets << 32 | mixed_hashes & 0xFFFFFFFF
    return AnchorRuns(
        anchors,
        run_bounds[:-1][is_within_text],
        run_bounds[1:][is_within_text],
        text_indices[is_within_text],
    )


def summarize_anchor_occurrences(runs: AnchorRuns, block: int) -> pa.Table:
    """Return the block's distinct anchors per `bucket`, each with one location and its document count."""
    order = np.argsort(runs.anchors, kind="stable")
    anchors = runs.anchors[order]
    group_starts = batches.find_run_starts(anchors)
    doc_counts = np.diff(
        np.searchsorted(
            batches.find_run_starts(anchors, runs.texts[order]),
            np.append(group_starts, len(order)),
        )
    )
    occurrences = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    occurrences["anchor"], occurrences["place"] = (
        anchors[group_starts],
        runs.starts[order[group_starts]] // ROUTE_BYTES,
    )
    occurrences["documents"] = np.minimum(doc_counts, np.iinfo(np.uint16).max)
    buckets, packed = _pack_by_key(anchors[group_starts] >> 32, occurrences)
    return pa.table(
        {"bucket": buckets, "block": np.full(len(buckets), block), "packed": packed}
    )


def route_shared(reports: pa.Table) -> pa.Table:
    """From one bucket's occurrence summaries, return each `block`'s multi-document anchors and their routes."""
    data, offsets = batches.flatten(reports["packed"].combine_chunks())
    occurrences = data.view(_OCCURRENCE_DTYPE)
    blocks = np.repeat(
        reports["block"].to_numpy(), np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize
    )
    anchors, anchor_ids = batches.distinct(pa.array(occurrences["anchor"].copy()))
    doc_counts = np.bincount(anchor_ids, occurrences["documents"])
    locations = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(locations, anchor_ids, blocks << 16 | occurrences["place"])
    shared_indices = np.flatnonzero(doc_counts[anchor_ids] > 1)
    blocks = blocks[shared_indices]
    anchor_ids = anchor_ids[shared_indices]
    # Round up to a power of two so that adjacent anchors usually get the same number of routes.
    fanout = 1 << np.ceil(np.log2(doc_counts[anchor_ids] / MAX_DOCUMENTS)).clip(
        0
    ).astype(np.int64)
    anchor_routes = np.empty(len(shared_indices), _ANCHOR_ROUTE_DTYPE)
    anchor_routes["anchor"] = (
        np.uint64(reports["bucket"][0].as_py() << 32)
        | occurrences["anchor"][shared_indices]
    )
    anchor_routes["route"] = np.where(
        fanout > 1,
        ~(locations[anchor_ids] * fanout + blocks % fanout & _LOW_BITS_MASK),
        locations[anchor_ids],
    )
    return pa.table(_pack_by_key(blocks, anchor_routes), ["block", "packed"])


def get_routed_spans(
    runs: AnchorRuns, route_table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the routes, starts and stops of the maximal spans of consecutive windows that share a route."""
    anchor_routes = batches.flatten(route_table["packed"].combine_chunks())[0].view(
        _ANCHOR_ROUTE_DTYPE
    )
    anchor_routes = anchor_routes[np.argsort(anchor_routes["anchor"])]
    candidates = anchor_routes[
        np.searchsorted(anchor_routes["anchor"].copy(), runs.anchors)
        % len(anchor_routes)
    ]
    is_shared = candidates["anchor"] == runs.anchors
    routes = candidates["route"][is_shared]
    starts = runs.starts[is_shared]
    stops = runs.stops[is_shared]
    breaks = np.flatnonzero((routes[1:] != routes[:-1]) | (starts[1:] != stops[:-1]))
    group_starts = np.append(0, breaks + 1)
    return routes[group_starts], starts[group_starts], stops[np.append(breaks, -1)]


def compute_window_routes(windows: pa.Array) -> np.ndarray:
    """Route each window by a hash of its full content, which distributes distinct windows that share an anchor."""
    return (
        np.fromiter(
            map(xxh64_intdigest, batches.to_bytes_list(windows)), np.uint64
        ).view(np.int64)
        & _LOW_BITS_MASK
    )


def _min_hash_per_window(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum hash of each window's k-grams, where k is just over half the window length."""
    kgram_size = max(window * 9 // 16, 8)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    covered = 8
    while covered < kgram_size:
        step = min(covered, kgram_size - covered)
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        covered = covered + step
    hashes, covered = _mix_hash(hashes), 1
    while covered <= window - kgram_size:
        step = min(covered, window - kgram_size + 1 - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> 29


def _pack_by_key(keys: np.ndarray, records: np.ndarray) -> list:
    """Return the key and the packed records for each run of equal keys."""
    group_starts = batches.find_run_starts(keys)
    packed = batches.unflatten(
        records.view(np.uint8), np.append(group_starts, len(keys)) * records.itemsize
    )
    return [keys[group_starts].astype(np.int64), packed]
