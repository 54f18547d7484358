"""Vectorized RFC 4180 tokenizer that splits CSV blocks into records and fields."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headrace.functions.times import ISO_TIMESTAMP_PATTERN
from headrace.sources.buckets.listing import PATH

# Required format for each type. Spark's casts alone would also accept padded values, "1d" or "yes".
TYPE_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
    "boolean": r"\A(true|false)\z",
    "timestamp": ISO_TIMESTAMP_PATTERN,
}

# Placeholder for a value that does not match its type pattern. It fails the cast to any of these types.
_INVALID_MARKER = "?"

# Sentinel index for a column that is missing from the header.
_MISSING_INDEX = -1

_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'

# A quote opens a quoted field only at the start of the field, so a stray quote cannot consume subsequent records.
_QUOTED_SPAN_PATTERN = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+(?:"|\Z)')
_VALID_QUOTED_FIELD_PATTERN = r'\A"([^"]|"")*"\z'


class CsvLines(NamedTuple):
    """Complete CSV lines starting outside quotes, with the offsets of the commas and line feeds that end each field."""

    data: bytes
    separators: np.ndarray

    @classmethod
    def of(cls, data: bytes) -> CsvLines:
        byte_values = np.frombuffer(data, np.uint8)
        candidates = np.flatnonzero(
            (byte_values == _COMMA) | (byte_values == _LINE_FEED)
        )
        quotes = np.flatnonzero(byte_values == _QUOTE)
        # Without stray quotes, every other quote opens a quoted span. Index -1 wraps around to the trailing line feed.
        if not np.isin(
            byte_values[quotes[::2] - 1], (_COMMA, _LINE_FEED, _QUOTE), kind="sort"
        ).all():
            quotes = np.array(
                [match.span() for match in _QUOTED_SPAN_PATTERN.finditer(data)]
            ).ravel()
        return cls(
            data, candidates[np.searchsorted(quotes, candidates, "right") % 2 == 0]
        )

    @classmethod
    def ignoring_quotes(cls, data: bytes) -> CsvLines:
        return cls(
            data,
            np.flatnonzero(
                np.isin(np.frombuffer(data, np.uint8), (_COMMA, _LINE_FEED))
            ),
        )

    @classmethod
    def joined(cls, parts: Sequence[CsvLines]) -> CsvLines:
        """Concatenate `parts`, each of which must contain only complete records (see `finished`)."""
        if len(parts) == 1:
            return parts[0]
        offsets = accumulate((len(part.data) for part in parts), initial=0)
        separators = [part.separators + offset for part, offset in zip(parts, offsets)]
        return cls(b"".join(part.data for part in parts), np.concatenate(separators))

    def last_fields(self) -> np.ndarray:
        """Return the index of the last field of each complete record."""
        return np.flatnonzero(
            np.frombuffer(self.data, np.uint8)[self.separators] == _LINE_FEED
        )

    def finished(self) -> CsvLines:
        """Return only the complete records."""
        if len(self.separators) and self.separators[-1] == len(self.data) - 1:
            return self
        data = self.data.removesuffix(self.unfinished())
        return CsvLines(
            data, self.separators[: np.searchsorted(self.separators, len(data))]
        )

    def unfinished(self) -> bytes:
        """Return the trailing partial record, which is empty unless the last line ends inside a quoted field."""
        return self.data[np.append(-1, self.separators[self.last_fields()])[-1] + 1 :]


class CsvBlock(NamedTuple):
    """A block of `lines` from the file at `path`, with that file's `header`."""

    path: str
    header: Sequence[str]
    lines: CsvLines


def read_fields(
    blocks: Sequence[CsvBlock], columns: Mapping[str, str]
) -> dict[str, pa.Array]:
    """Return each complete record's path, raw `_text`, `_fault` if malformed, and `columns` as strings (null if empty).

    Each call has a fixed overhead, mostly regex compilation. Pass blocks from many files to amortize it; their
    headers may differ.
    """
    parts = [block.lines.finished() for block in blocks]
    lines = CsvLines.joined(parts)
    byte_values = np.frombuffer(lines.data, np.uint8)
    last_fields = lines.last_fields()
    first_fields = np.append(0, last_fields + 1)
    starts = np.append(0, lines.separators + 1)
    stops = lines.separators.copy()
    stops[last_fields] -= byte_values[stops[last_fields] - 1] == _RETURN
    raw_records = _slice_by_offsets(lines.data, starts[first_fields]).cast(pa.string())
    fields = _slice_by_offsets(
        lines.data, np.append(np.column_stack([starts[:-1], stops]), starts[-1])
    ).view(pa.string())

    block_indices = np.searchsorted(
        np.cumsum([len(part.separators) for part in parts]), last_fields, "right"
    )
    is_ragged = np.diff(first_fields) != np.take(
        [len(block.header) for block in blocks], block_indices
    )
    misquoted = _find_misquoted_fields(
        fields, np.flatnonzero(byte_values[starts[:-1]] == _QUOTE)
    )
    is_malformed = is_ragged.copy()
    is_malformed[np.searchsorted(last_fields, misquoted)] = True

    def extract_column(name: str) -> pa.Array:
        header_indices = [
            block.header.index(name) if name in block.header else _MISSING_INDEX
            for block in blocks
        ]
        field_offsets = np.take(header_indices, block_indices)
        return _unquote_fields(
            fields.take(
                pa.array(
                    2 * (first_fields[:-1] + field_offsets),
                    mask=is_ragged | (field_offsets == _MISSING_INDEX),
                )
            )
        )

    paths = pa.array([block.path for block in blocks]).take(block_indices)
    arrays = {
        PATH: paths,
        "_text": raw_records,
        "_fault": pc.if_else(is_malformed, "malformed", None),
    }
    arrays |= {
        name: _mask_invalid_values(extract_column(name), dtype)
        for name, dtype in columns.items()
    }
    is_non_empty = stops[last_fields] > starts[first_fields[:-1]]
    return (
        arrays
        if is_non_empty.all()
        else {name: values.filter(is_non_empty) for name, values in arrays.items()}
    )


def _slice_by_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_misquoted_fields(fields: pa.Array, quoted_indices: np.ndarray) -> np.ndarray:
    """Return the indices of quoted fields that have no closing quote or have characters after it."""
    return quoted_indices[
        ~np.array(
            pc.match_substring_regex(
                fields.take(2 * quoted_indices), _VALID_QUOTED_FIELD_PATTERN
            )
        )
    ]


def _unquote_fields(fields: pa.Array) -> pa.Array:
    is_quoted = pc.starts_with(fields, '"').fill_null(False)
    if not len(quoted := fields.filter(is_quoted)):
        return fields
    unquoted = pc.replace_substring(pc.utf8_slice_codeunits(quoted, 1, -1), '""', '"')
    return pc.replace_with_mask(fields, is_quoted, unquoted)


def _mask_invalid_values(values: pa.Array, value_type: str) -> pa.Array:
    values = pc.if_else(pc.equal(values, ""), None, values)
    if value_type not in TYPE_PATTERNS:
        return values
    return pc.if_else(
        pc.match_substring_regex(values, TYPE_PATTERNS[value_type]),
        values,
        _INVALID_MARKER,
    )
