"""Detect repeated byte windows in passages using a suffix array index over a string collection.

A passage is a row holding the `bytes` from `start` to `stop` of its `block`, which belong to document `doc`. A removal
marker has the same schema with null `bytes`, and identifies a span to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from headrace.llm import batches
from headrace.llm.repeats.anchors import compute_window_routes
from headrace.llm.repeats.collection import build_bwt_and_lcp, build_suffix_array

PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("route", "block", "doc", "start", "stop"), pa.int64())
    | {"bytes": pa.binary()}
)

# Maximum number of windows per indexed string. Longer strings overlap less, but need more passes to index.
MAX_WINDOWS_PER_STRING = 80

# Target bytes of distinct passages per index, chosen so that the index fits in the CPU cache.
INDEX_BYTES = 100_000


def mark_repeats(
    rows: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Convert passages sorted by route and document into removal markers, passing existing markers through.

    A passage depends only on the preceding ones, so a route can span batches. The first occurrence of each distinct
    passage in a batch's last route is carried over to the next batch.
    """
    carryover = []
    for batch in rows:
        yield batch.filter(batch["bytes"].is_null())
        passages = pa.concat_batches(
            [*carryover, batch.filter(batch["bytes"].is_valid())]
        )
        routes = passages["route"].to_numpy()
        route_offsets = np.append(batches.find_run_starts(routes), len(routes))
        first_indices = np.unique(
            batches.distinct(passages["bytes"])[1], return_index=True
        )[1]
        needs_index = np.repeat(np.diff(route_offsets) > 1, np.diff(route_offsets)) | (
            routes < 0
        )
        lengths = np.diff(batches.flatten(passages["bytes"])[1])
        sizes = (
            np.bincount(first_indices, minlength=len(routes)) * lengths * needs_index
        )
        for start, stop in batches.chunk_by_size(
            batches.segment_sums(sizes, route_offsets), INDEX_BYTES
        ):
            row_slice = slice(route_offsets[start], route_offsets[stop])
            yield from _mark_repeated_windows(
                passages[row_slice].filter(needs_index[row_slice]), window
            )
        if len(routes):
            last_route = passages[route_offsets[-2] :]
            carryover = [
                last_route.take(
                    np.unique(
                        batches.distinct(last_route["bytes"])[1], return_index=True
                    )[1]
                )
            ]


def split_spans_evenly(
    starts: np.ndarray, stops: np.ndarray, window: int, max_windows: int
) -> tuple[np.ndarray, ...]:
    """Split byte spans into overlapping parts of up to `max_windows` windows. Return span indices, starts and stops."""
    window_counts = stops - starts - window + 1
    counts = -(-window_counts // max_windows)
    span_ids = batches.lengths_to_parent_indices(counts)
    part_ids = batches.concat_ranges(np.zeros_like(counts), counts)
    part_starts, part_stops = (
        starts[span_ids]
        + window_counts[span_ids] * (part_ids + side) // counts[span_ids]
        for side in (0, 1)
    )
    return span_ids, part_starts, part_stops + window - 1


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def _mark_repeated_windows(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield removal markers for repeated windows.

    A partial (negative) route may not contain every occurrence, so its remaining windows are rerouted individually.
    """
    data, offsets = batches.flatten(passages["bytes"])
    routes, blocks, docs, passage_starts = (
        passages[name].to_numpy() for name in ("route", "block", "doc", "start")
    )
    string_parents, starts, stops = split_spans_evenly(
        offsets[:-1], offsets[1:], window, MAX_WINDOWS_PER_STRING
    )
    counts = stops - starts - window + 1
    window_parents = np.repeat(string_parents, counts)
    positions = batches.concat_ranges(starts, counts)
    is_repeat = (
        _first_doc_per_window(
            extract_byte_ranges(data, starts, stops), docs[string_parents], window
        )
        < docs[window_parents]
    )

    def build_batch(
        indices: np.ndarray,
        lengths: np.ndarray | int,
        next_routes: np.ndarray,
        content: pa.Array,
    ) -> pa.RecordBatch:
        parents = window_parents[indices]
        span_starts = passage_starts[parents] + positions[indices] - offsets[parents]
        return pa.record_batch(
            [
                next_routes,
                blocks[parents],
                docs[parents],
                span_starts,
                span_starts + lengths,
                content,
            ],
            schema=PASSAGE_SCHEMA,
        )

    repeats = np.flatnonzero(is_repeat)
    run_starts = batches.find_run_starts(positions[repeats] - np.arange(len(repeats)))
    lengths = np.diff(run_starts, append=len(repeats)) + window - 1
    yield build_batch(
        repeats[run_starts],
        lengths,
        blocks[window_parents[repeats[run_starts]]],
        pa.nulls(len(run_starts), pa.binary()),
    )
    unresolved = np.flatnonzero(~is_repeat & (routes[window_parents] < 0))
    windows = extract_byte_ranges(
        data, positions[unresolved], positions[unresolved] + window
    )
    yield build_batch(unresolved, window, compute_window_routes(windows), windows)


def _first_doc_per_window(texts: pa.Array, docs: np.ndarray, window: int) -> np.ndarray:
    """Return the smallest document ID containing each window of each text, in input order.

    Suffixes that start with the same window form a suffix array interval whose longest common prefix (LCP) values are
    all at least the window length.
    """
    strings, string_ids = batches.distinct(texts)
    data, offsets = batches.flatten(strings)
    min_doc_by_string = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_by_string, string_ids, docs)

    bwt, lcp = build_bwt_and_lcp(data, offsets)
    suffixes = build_suffix_array(bwt, offsets)[len(strings) :]
    interval_starts = np.flatnonzero(lcp[len(strings) :] < window)
    min_doc_by_position = np.repeat(min_doc_by_string, np.diff(offsets))
    min_doc_by_interval = np.minimum.reduceat(
        min_doc_by_position[suffixes], interval_starts
    )
    min_doc_by_position[suffixes] = np.repeat(
        min_doc_by_interval, np.diff(interval_starts, append=len(suffixes))
    )
    return min_doc_by_position[
        batches.concat_ranges(
            offsets[string_ids], np.diff(offsets)[string_ids] - window + 1
        )
    ]
