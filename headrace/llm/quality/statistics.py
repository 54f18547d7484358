"""Text statistics used by the quality rules. Words are split on ASCII whitespace, and lines on line feeds."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.llm import batches

REPEAT_NGRAM_SIZE = 3

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_marks": bytes(set(string.punctuation.encode()) - set(b".,")),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    *_COUNTED_BYTES,
    "n_symbol_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS_DDL = ", ".join(f"{name} long" for name in STATISTIC_NAMES)

type Statistics = Mapping[str, np.ndarray]


def rule_statistics(
    documents: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and these counts over each row's full text. All are 0 for null or empty text.

    - `n_words`: words; `word_chars`: code points in those words
    - `n_symbols`: characters in `#*$%&|<>`; `n_symbol_words`: words containing one
    - `n_marks`: ASCII punctuation except periods and commas; `n_capitals`: A-Z; `n_digits`: 0-9
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a word trigram that occurs more than once
    """
    return batches.map_slices(
        documents,
        batches.to_utf8_bytes(text),
        lambda texts: list(compute_text_statistics(texts).values()),
        STATISTICS_DDL,
        keep,
    )


def compute_text_statistics(texts: pa.Array) -> Statistics:
    data, offsets = batches.flatten(texts)
    is_whitespace = _byte_mask(data, string.whitespace.encode())
    is_boundary = np.append(True, is_whitespace)
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
    word_offsets = np.searchsorted(word_starts, offsets)
    word_bytes = data[~is_whitespace]
    words = batches.unflatten(
        word_bytes, np.flatnonzero(np.append(is_boundary[:-1][~is_whitespace], True))
    )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    byte_positions = {
        name: np.flatnonzero(_byte_mask(data, values))
        for name, values in _COUNTED_BYTES.items()
    }
    symbol_words = np.unique(
        np.searchsorted(word_starts, byte_positions["n_symbols"], "right") - 1
    )
    line_starts, is_duplicate = _find_lines_and_duplicates(data, offsets, word_starts)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(offsets)
        - count_per_text(np.flatnonzero(is_whitespace | ((data & 0xC0) == 0x80))),
        **{
            name: count_per_text(positions)
            for name, positions in byte_positions.items()
        },
        "n_symbol_words": count_per_text(word_starts[symbol_words]),
        "n_lines": count_per_text(line_starts),
        "n_dup_lines": count_per_text(line_starts[is_duplicate]),
        "n_repeat_words": batches.segment_sums(
            _repeated_ngram_mask(words, word_offsets), word_offsets
        ),
    }


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def _find_lines_and_duplicates(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of non-blank lines and a mask of those duplicating an earlier line in the same text."""
    newlines = np.flatnonzero(data == ord("\n"))
    boundaries = np.union1d(newlines + 1, offsets)
    has_word = np.diff(np.searchsorted(word_starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    lines = batches.unflatten(
        np.delete(data, newlines), boundaries - np.searchsorted(newlines, boundaries)
    )
    line_ids = _factorize_rows(
        np.searchsorted(offsets, starts, "right"), batches.distinct(lines)[1][has_word]
    )
    return starts, line_ids <= np.append(-1, np.maximum.accumulate(line_ids))[:-1]


def _repeated_ngram_mask(words: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    word_ids = batches.distinct(words)[1]
    text_indices = batches.lengths_to_parent_indices(np.diff(word_offsets))
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_NGRAM_SIZE
        <= word_offsets[1:][text_indices]
    )
    ngram_ids = _factorize_rows(
        text_indices[starts],
        *(word_ids[starts + shift] for shift in range(REPEAT_NGRAM_SIZE)),
    )
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return is_covered


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    return batches.distinct(
        batches.unflatten(
            rows.ravel().view(np.uint8), np.arange(len(rows) + 1) * 4 * len(columns)
        )
    )[1]
