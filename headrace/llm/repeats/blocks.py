"""Per-task operations on a block of documents: summarize anchors, extract passages, and remove duplicate spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from headrace.llm import batches
from headrace.llm.repeats import anchors
from headrace.llm.repeats.passages import (
    PASSAGE_SCHEMA,
    split_spans_evenly,
    extract_byte_ranges,
)

# Maximum number of windows shuffled as a single passage.
MAX_WINDOWS_PER_PASSAGE = 2048


@dataclass(frozen=True)
class DocumentBlock:
    """Documents concatenated in a deterministic order, so offsets are the same each time the block is read."""

    number: int
    doc_ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray
    window: int

    @classmethod
    def of(cls, table: pa.Table, window: int) -> DocumentBlock:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            table["block"][0].as_py(),
            table["doc_id"],
            *batches.flatten(table["text"].combine_chunks()),
            window,
        )

    def sightings(self, num_buckets: int) -> pa.Table:
        return anchors.summarize_anchor_occurrences(
            anchors.find_anchor_runs(self.data, self.offsets, self.window, num_buckets),
            self.number,
        )

    def passages(self, route_table: pa.Table, num_buckets: int) -> pa.Table:
        """Return passages covering every window that has a shared anchor."""
        routes = starts = stops = self.offsets[:0]
        if len(route_table):
            runs = anchors.find_anchor_runs(
                self.data, self.offsets, self.window, num_buckets
            )
            routes, starts, stops = anchors.get_routed_spans(runs, route_table)
        span_indices, starts, stops = split_spans_evenly(
            starts, stops + self.window - 1, self.window, MAX_WINDOWS_PER_PASSAGE
        )
        ids_nulls_last = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_ids = ids_nulls_last[np.searchsorted(self.offsets, starts, "right") - 1]
        content = extract_byte_ranges(self.data, starts, stops)
        columns = [
            routes[span_indices],
            np.full(len(doc_ids), self.number),
            doc_ids,
            starts,
            stops,
            content,
        ]
        return pa.table(columns, schema=PASSAGE_SCHEMA)

    def without(self, duplicate_spans: pa.Table) -> pa.Table:
        """Remove `duplicate_spans`, returning each document's size, merged removed `spans` and `kept` bytes."""
        coverage_deltas = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(coverage_deltas, duplicate_spans["start"].to_numpy(), 1)
        np.add.at(coverage_deltas, duplicate_spans["stop"].to_numpy(), -1)
        is_removed = coverage_deltas.cumsum(dtype=np.int32)[:-1] > 0
        bounds = np.union1d(batches.find_run_starts(is_removed), self.offsets)
        starts = bounds[:-1][is_removed[bounds[:-1]]]
        stops = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "end"]
        )
        kept_bytes = batches.unflatten(
            self.data[~is_removed],
            self.offsets - batches.lengths_to_offsets(stops - starts)[span_offsets],
        )
        columns = [
            self.doc_ids,
            np.diff(self.offsets),
            batches.to_list_array(spans, span_offsets),
            kept_bytes,
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])
