"""Read listed CSV, JSON Lines and Parquet files into a single typed DataFrame.

Spark's built-in readers don't cover the requirements: each CSV file has its own header, a corrupt file must be
reported and yield no rows, file names may start with a dot, and the file list is itself an arbitrarily large
DataFrame. Instead, tasks stream the bytes and split them into lines or fields, which Spark then parses and casts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.errors import DefinitionError
from headrace.functions import documents
from headrace.functions.columns import with_column_evaluated_once, quoted, sql_text
from headrace.operators.joins import KeyFilter
from headrace.sources.buckets import decoders
from headrace.sources.buckets.fields import TYPE_PATTERNS
from headrace.sources.buckets.listing import PATH, Bucket
from headrace.sources.buckets.pieces import TASK_BYTES, FileSplits
from headrace.sources.extract import Extract, to_rejects
from headrace.storage.scratch import materialize_with_metrics

FILE_FORMATS = ("csv", "jsonl", "parquet")

_IS_CORRUPT_FILE = f"_fault = '{decoders.UNREADABLE_FILE}'"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "text": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@dataclass(frozen=True)
class FileRecords:
    """File reader configured with a `file_format` and the name and type of each column to read."""

    bucket: Bucket
    file_format: str
    columns: Mapping[str, str]
    piece_bytes: int = TASK_BYTES

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise DefinitionError(
                f"unknown file format {self.file_format!r}; choose from {FILE_FORMATS}"
            )
        if not self.columns or not set(self.columns.values()) <= _ARROW_TYPES.keys():
            raise DefinitionError(
                f"reading files takes columns with types from {tuple(_ARROW_TYPES)}"
            )

    def read(self, files: DataFrame) -> Extract:
        """Return the valid records of the listed files, each with its `relative_path`, along with the rejects.

        The first pass materializes only the rejects, which identifies the corrupt files. The second streams valid
        records from the remaining files directly to the sink. If a file becomes corrupt between the two passes, that
        write fails.
        """
        splits = FileSplits.of(files, self.piece_bytes)
        splits = (
            splits.with_quoting(self.bucket) if self.file_format == "csv" else splits
        )
        rejects, corrupt_files = _find_rejects_and_corrupt_files(self._judged(splits))
        if corrupt_files is not None:
            splits = replace(splits, rows=corrupt_files.remove_from(splits.rows))
        is_valid = f"IF({_IS_CORRUPT_FILE}, raise_error({PATH} || ' changed while it was being loaded'), _fault IS NULL)"
        return Extract(
            self._judged(splits).where(is_valid).drop("_fault", "_text"), rejects
        )

    def _judged(self, splits: FileSplits) -> DataFrame:
        if self.file_format == "jsonl":
            return _parse_json_lines(
                self._decode(splits, self._one_by_one(decoders.text_lines), {}),
                self.columns,
            )
        if self.file_format == "csv":
            decode = partial(decoders.decode_csv_pieces, self.bucket, self.columns)
            return _cast_csv_fields(
                self._decode(splits, decode, dict.fromkeys(self.columns, pa.string())),
                self.columns,
            )
        arrow_types = {
            name: _ARROW_TYPES[value_type] for name, value_type in self.columns.items()
        }
        return self._decode(
            splits,
            self._one_by_one(partial(decoders.parquet_rows, list(self.columns))),
            arrow_types,
        )

    def _one_by_one(self, decoder: decoders.Decoder) -> Callable:
        return partial(decoders.decode_pieces, self.bucket, decoder)

    def _decode(
        self, splits: FileSplits, decode: Callable, columns: Mapping[str, pa.DataType]
    ) -> DataFrame:
        schema = pa.schema({**decoders.VALIDATION_COLUMNS, **columns})
        return splits.spread().mapInArrow(
            partial(decode, schema), from_arrow_schema(schema)
        )


def _parse_json_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse the JSON in `_text` into `columns`, skipping blank lines. `_fault` holds an invalid line's error."""
    non_blank_lines = lines.where(
        f"_fault IS NOT NULL OR _text RLIKE {sql_text(r'[^ \t\r]')}"
    )
    typed_exprs = {
        name: documents.typed_field_sql("_doc", (name,), value_type)
        for name, value_type in columns.items()
    }
    raw_exprs = {
        name: documents.typed_field_sql("_doc", (name,), "json") for name in columns
    }
    parsed = documents.with_parsed_json(non_blank_lines, "_text", "_doc")
    return _validate_records(
        parsed, documents.fault_sql("_text", "_doc"), typed_exprs, raw_exprs
    )


def _cast_csv_fields(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast and validate CSV fields, like `_parse_json_lines`. The fields must already be syntactically valid."""
    raw_exprs = {name: quoted(name) for name in columns}
    typed_exprs = raw_exprs | {
        name: f"try_cast({raw_exprs[name]} AS {value_type})"
        for name, value_type in columns.items()
        if value_type in TYPE_PATTERNS
    }
    return _validate_records(records, "NULL", typed_exprs, raw_exprs)


def _validate_records(
    records: DataFrame,
    error_expr: str,
    typed_exprs: Mapping[str, str],
    raw_exprs: Mapping[str, str],
) -> DataFrame:
    """Flag a record as invalid if a non-null raw value casts to null. Only invalid records keep their raw text."""
    struct_fields = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in typed_exprs.items()
    )
    cast_error_cases = " ".join(
        f"WHEN _values.{quoted(name)} IS NULL AND {raw_exprs[name]} IS NOT NULL THEN {sql_text(f'bad_value:{name}')}"
        for name in typed_exprs
    )
    return (
        with_column_evaluated_once(records, "_values", f"struct({struct_fields})")
        .selectExpr(
            PATH,
            f"coalesce(_fault, {error_expr}, CASE {cast_error_cases} END) AS _fault",
            "_text",
            "_values",
        )
        .selectExpr(
            PATH, "_fault", "IF(_fault IS NULL, NULL, _text) AS _text", "_values.*"
        )
    )


def _find_rejects_and_corrupt_files(
    records: DataFrame,
) -> tuple[DataFrame | None, KeyFilter | None]:
    """Return the rejects and a filter of corrupt file paths, each None if empty. A corrupt file yields one reject."""
    invalid = records.where("_fault IS NOT NULL").select(PATH, "_fault", "_text")
    invalid, metrics = materialize_with_metrics(
        invalid, faults="count(*)", damaged=f"count_if({_IS_CORRUPT_FILE})"
    )
    corrupt_files = (
        KeyFilter.measured(invalid.where(_IS_CORRUPT_FILE), [PATH])
        if metrics["damaged"]
        else None
    )
    if corrupt_files is not None:
        invalid = corrupt_files.remove_from(invalid).unionByName(
            corrupt_files.rows.dropDuplicates([PATH])
        )
    return (
        to_rejects(invalid, reason="_fault", origin=PATH, record="_text")
        if metrics["faults"]
        else None
    ), corrupt_files
