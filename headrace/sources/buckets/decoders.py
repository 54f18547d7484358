"""Executor-side file decoders that split byte blocks into records. Parsing and type casting are left to Spark."""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from headrace.sources.buckets.fields import CsvBlock, CsvLines, read_fields
from headrace.sources.buckets.listing import PATH, Bucket

GZIP_SUFFIX = ".gz"
UNREADABLE_FILE = "unreadable_file"

VALIDATION_COLUMNS = {PATH: pa.string(), "_fault": pa.string(), "_text": pa.string()}
QUOTE_STATE_SCHEMA = pa.schema(
    {
        PATH: pa.string(),
        "end": pa.int64(),
        "if_unquoted": pa.bool_(),
        "if_quoted": pa.bool_(),
    }
)

BLOCK_BYTES = 4 * 1024 * 1024

# Maximum number of small CSV files tokenized together. Their combined size is at most one block.
_MAX_FILES_PER_BATCH = 64
_SMALL_FILE_BYTES = BLOCK_BYTES // _MAX_FILES_PER_BATCH

# Errors that decoders raise for corrupt data. Storage failures raise `StoreError` instead.
_CORRUPT_FILE_ERRORS = (
    OSError,
    EOFError,
    UnicodeDecodeError,
    zlib.error,
    csv.Error,
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
)


class StoreError(Exception):
    """A storage read failed. This fails the task so that Spark retries it instead of skipping the file."""


class FileSplit(NamedTuple):
    """A byte range of a file, covering the records that begin in [`start`, `end`).

    `starts_quoted` is true when the first line of a CSV split is inside a quoted field of an earlier record.
    """

    relative_path: str
    start: int
    end: int
    starts_quoted: bool = False


type Columns = Mapping[str, pa.Array]
type Decoder = Callable[[BinaryIO, FileSplit], Iterator[Columns]]


def decode_pieces(
    bucket: Bucket,
    decode: Decoder,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decode file splits into record batches of `schema`. A corrupt file ends with an `UNREADABLE_FILE` row."""
    filesystem, root = bucket.open()
    for split in _iter_splits(batches):
        try:
            with _open_file(filesystem, root + split.relative_path) as stream:
                yield from (
                    _to_record_batch(split, columns, schema)
                    for columns in decode(stream, split)
                )
        except _CORRUPT_FILE_ERRORS as error:
            yield _to_record_batch(
                split,
                {
                    "_fault": pa.array([UNREADABLE_FILE]),
                    "_text": pa.array([str(error)]),
                },
                schema,
            )


def decode_csv_pieces(
    bucket: Bucket,
    columns: Mapping[str, str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decode CSV splits with `decode_pieces`, combining small files into one record batch to amortize overhead."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _MAX_FILES_PER_BATCH):
            small_blocks: list[CsvBlock] = []
            decode = partial(csv_records, columns, small=small_blocks)
            yield from decode_pieces(
                bucket, decode, schema, [batch.slice(offset, _MAX_FILES_PER_BATCH)]
            )
            if small_blocks:
                yield pa.RecordBatch.from_pydict(
                    read_fields(small_blocks, columns), schema
                )


def trace_quoting(
    bucket: Bucket, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the result of `get_end_quote_states` for each split as a row of `QUOTE_STATE_SCHEMA`."""
    filesystem, root = bucket.open()
    for split in _iter_splits(batches):
        with _open_file(filesystem, root + split.relative_path) as stream:
            states = get_end_quote_states(stream, split)
        yield pa.record_batch(
            [[value] for value in (split.relative_path, split.end, *states)],
            schema=QUOTE_STATE_SCHEMA,
        )


def get_end_quote_states(stream: BinaryIO, piece: FileSplit) -> list[bool]:
    """Return whether a CSV split ends inside a quoted field, for an unquoted and a quoted start respectively."""
    states = [False, True]
    for block in _iter_line_blocks(stream, piece):
        transitions = {
            state: _ends_inside_quotes(block, state) for state in set(states)
        }
        states = [transitions[state] for state in states]
    return states


def text_lines(stream: BinaryIO, piece: FileSplit) -> Iterator[Columns]:
    return (
        {"_text": pa.array(block.split(b"\n"))}
        for block in _iter_line_blocks(stream, piece)
    )


def csv_records(
    columns: Mapping[str, str],
    stream: BinaryIO,
    piece: FileSplit,
    small: list[CsvBlock] | None = None,
) -> Iterator[Columns]:
    """Yield each record's raw text and the string values of the `columns` present in the file's header.

    If `small` is given, a small first block is appended to it instead of being yielded. Blocks with invalid UTF-8
    are never appended, so a decoding error affects only its own file.
    """
    header_lines = (line.decode("utf-8-sig") for line in iter(stream.readline, b""))
    header = next(filter(None, csv.reader(header_lines)), [])
    if piece.start < stream.tell():
        piece = piece._replace(start=stream.tell(), starts_quoted=False)
    for block_index, lines in enumerate(_iter_csv_blocks(stream, piece)):
        block = CsvBlock(piece.relative_path, header, lines)
        if (
            small is not None
            and block_index == 0
            and len(lines.data) <= _SMALL_FILE_BYTES
            and _is_utf8(lines.data)
        ):
            small.append(block)
        else:
            yield read_fields([block], columns)


def parquet_rows(
    names: Sequence[str], stream: BinaryIO, piece: FileSplit
) -> Iterator[Columns]:
    """Read the row groups that begin in the split, selecting the columns in `names` that exist in the file."""
    file = pq.ParquetFile(stream)
    present_columns = [name for name in names if name in file.schema_arrow.names]
    for row_group in range(file.num_row_groups):
        if (
            piece.start
            <= file.metadata.row_group(row_group).column(0).data_page_offset
            < piece.end
        ):
            for batch in file.iter_batches(
                row_groups=[row_group], columns=present_columns, use_threads=False
            ):
                yield {"_fault": pa.nulls(batch.num_rows)} | {
                    name: batch[name] for name in present_columns
                }


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[FileSplit]:
    return (FileSplit(**row) for batch in batches for row in batch.to_pylist())


def _to_record_batch(
    piece: FileSplit, columns: Columns, schema: pa.Schema
) -> pa.RecordBatch:
    """Cast decoded columns to `schema`. The casts validate UTF-8 and are lossless apart from truncating nanoseconds."""
    num_rows = len(next(iter(columns.values())))
    if PATH not in columns:
        columns = {PATH: pa.repeat(piece.relative_path, num_rows), **columns}
    arrays = [
        columns.get(field.name, pa.nulls(num_rows)).cast(
            field.type, safe=not pa.types.is_timestamp(field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _iter_line_blocks(stream: BinaryIO, piece: FileSplit) -> Iterator[bytes]:
    """Yield the complete lines that begin in the split, in newline-terminated blocks."""
    if piece.start:
        stream.seek(piece.start - 1)
        stream.readline()
    while (position := stream.tell()) < piece.end and (
        block := stream.read(min(piece.end - position, BLOCK_BYTES))
    ):
        if not block.endswith(b"\n"):
            block += stream.readline().removesuffix(b"\n") + b"\n"
        yield block if position else block.removeprefix(codecs.BOM_UTF8)


def _iter_csv_blocks(stream: BinaryIO, piece: FileSplit) -> Iterator[CsvLines]:
    """Yield the CSV records that begin in the split, in blocks."""
    in_previous_record = piece.starts_quoted
    for block in _iter_line_blocks(stream, piece):
        lines = CsvLines.of(b'"' + block if in_previous_record else block)
        if in_previous_record:
            if not len(record_ends := lines.separators[lines.last_fields()]):
                continue
            lines = CsvLines.of(block[record_ends[0] :])
            in_previous_record = False
        yield lines
        if partial_record := lines.unfinished():
            yield from _read_record_remainder(stream, partial_record)


def _read_record_remainder(
    stream: BinaryIO, partial_record: bytes
) -> Iterator[CsvLines]:
    """Continue reading until the open quoted field is closed.

    If it is never closed, only its own line is malformed and the remaining lines are treated as separate records.
    """
    with SpooledTemporaryFile(BLOCK_BYTES) as buffer:
        buffer.write(partial_record)
        for line in (line.removesuffix(b"\n") + b"\n" for line in stream):
            buffer.write(line)
            if not _ends_inside_quotes(line, True):
                buffer.seek(0)
                yield CsvLines.of(buffer.read())
                return
        remainder = FileSplit("", 0, buffer.tell())
        buffer.seek(0)
        yield from map(CsvLines.ignoring_quotes, _iter_line_blocks(buffer, remainder))


def _ends_inside_quotes(lines: bytes, starts_quoted: bool) -> bool:
    if b'"' not in lines:
        return starts_quoted
    return bool(CsvLines.of(b'"' + lines if starts_quoted else lines).unfinished())


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _open_file(files: fs.FileSystem, path: str) -> BinaryIO:
    """Open the file as a binary stream, decompressing it if it has a gzip extension."""
    stream = io.BufferedReader(_StoreFile(files, path), BLOCK_BYTES)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if path.endswith(GZIP_SUFFIX)
        else stream
    )


@contextmanager
def _translate_store_errors() -> Iterator[None]:
    """Re-raise I/O errors as `StoreError`. A file deleted since it was listed is treated as corrupt instead."""
    try:
        yield
    except FileNotFoundError:
        raise
    except OSError as error:
        raise StoreError(str(error)) from error


class _StoreFile(io.RawIOBase):
    def __init__(self, files: fs.FileSystem, path: str) -> None:
        with _translate_store_errors():
            self._file = files.open_input_file(path)

    def readinto(self, buffer: memoryview) -> int:
        with _translate_store_errors():
            return self._file.readinto(buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True
