"""Vectorized text processing within a task, using a contiguous byte buffer and an array of offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from headrace.functions.columns import quote_identifiers, quoted

# Intermediate arrays use dozens of bytes per input byte, so process text in slices of about this size to limit memory.
SLICE_BYTES = 1 << 20


def to_utf8_bytes(col_name: str) -> Column:
    """Convert a string column to UTF-8 bytes, treating null as empty and replacing invalid bytes with U+FFFD."""
    return expr(f"CAST(make_valid_utf8(coalesce({quoted(col_name)}, '')) AS BINARY)")


def map_slices(
    df: DataFrame,
    value: Column,
    func: Callable,
    result_ddl: str,
    keep: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to slices of the binary or array column `value` and the additional input columns in `also`.

    Returns one row per input row, with the `keep` columns followed by the computed columns declared in `result_ddl`.
    There is no shuffle, so duplicate rows and null IDs need no special handling. A computed column replaces a
    `keep` column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    keep_cols = quote_identifiers(
        name for name in keep if name.lower() not in result_schema.names
    )
    output_schema = StructType([*df.select(*keep_cols).schema, *result_schema])
    output_names = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_by_size(
                np.diff(_get_offsets_buffer(batch.columns[len(keep_cols)])), SLICE_BYTES
            ):
                inputs = batch[start:stop].columns
                results = map(pa.array, func(*inputs[len(keep_cols) :]), arrow_types)
                yield pa.record_batch(
                    [*inputs[: len(keep_cols)], *results], output_names
                )

    return _with_safe_column_names(df.select(*keep_cols, value, *also)).mapInArrow(
        map_batches, output_schema
    )


def filter_slices(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying a vectorized `predicate` to `text_col`, preserving all columns.

    The predicate receives a binary array with nulls replaced by empty bytes.
    """
    text_index = df.columns.index(text_col)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.columns[text_index].cast(pa.large_binary()).fill_null(b"")
            for start, stop in chunk_by_size(
                np.diff(_get_offsets_buffer(texts)), SLICE_BYTES
            ):
                yield batch[start:stop].filter(predicate(texts[start:stop]))

    renamed_df = _with_safe_column_names(df)
    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(*df.columns)


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates `factory(*args)` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size, such as a vocabulary.
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive `(start, stop)` chunks, each smaller than `limit` excluding its last item."""
    return pairwise(
        [*find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    offsets = _get_offsets_buffer(texts).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values in first-seen order and each value's index."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def find_utf8_char_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _with_safe_column_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, because `mapInArrow` does not support duplicate names or names containing dots."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def _get_offsets_buffer(values: pa.Array) -> np.ndarray:
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(
        values.buffers()[1], offset_dtype, len(values) + values.offset + 1
    )[values.offset :]
