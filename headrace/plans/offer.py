"""A common view of typed rows and JSON records that exposes the cursor, key and row identity as plain columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from headrace.functions import documents
from headrace.functions.columns import (
    any_null_sql,
    quoted,
    row_digest_sql,
    row_json_sql,
)
from headrace.operators.normalize import DOC_COL, JsonRecords
from headrace.plans.resource import ROW_DIGEST_KEY, Resource
from headrace.storage.scratch import compute_metrics
from headrace.storage.state import CursorCheckpoint


@dataclass(frozen=True)
class SourceBatch:
    """The source rows for one resource.

    `text_sql` serializes a row for the quarantine table, and `record_fault_sql` gives the reason a record is
    malformed. `helpers` lists the temporary columns that must not be stored.
    """

    resource: Resource
    rows: DataFrame
    cursor: str | None
    key: Sequence[str]
    identity: Sequence[str]
    text_sql: str
    record_fault_sql: str | None = None
    helpers: Sequence[str] = ()

    @classmethod
    def of(
        cls, resource: Resource, df: DataFrame, checkpoint: CursorCheckpoint | None
    ) -> SourceBatch:
        is_json = isinstance(resource.content, JsonRecords)
        return (
            _build_json_source_batch(resource, df, checkpoint)
            if is_json
            else _build_typed_source_batch(resource, df)
        )

    @property
    def is_json(self) -> bool:
        return isinstance(self.resource.content, JsonRecords)

    def fault_sql(self) -> str | None:
        """Return SQL for a row's quarantine reason (null if the row is valid), or None if no checks apply."""
        checks = [self.record_fault_sql] if self.record_fault_sql else []
        if (
            self.resource.disposition == "merge"
            or self.key
            and self.cursor
            and self.resource.cursor.per_feed
        ):
            checks.append(f"IF({any_null_sql(self.key)}, 'no_key', NULL)")
        if self.cursor:
            checks.append(f"IF({quoted(self.cursor)} IS NULL, 'no_cursor', NULL)")
        return f"coalesce({', '.join(checks)})" if checks else None


def _build_typed_source_batch(resource: Resource, df: DataFrame) -> SourceBatch:
    key_cols = resource.primary_key
    if key_cols == ROW_DIGEST_KEY:
        df = _with_row_digest(df, df.drop(*ROW_DIGEST_KEY).columns)
    for name in (*key_cols, *resource.ranked_by, *filter(None, [resource.delete_flag])):
        if name not in df.columns:
            resource.reject(f"there is no column {name!r}")
    if (
        resource.key_range
        and key_cols
        and not isinstance(df.schema[key_cols[0]].dataType, IntegralType)
    ):
        resource.reject(f"key_range needs {key_cols[0]!r} to be an integer")
    cursor_col = resource.cursor and resource.cursor.path
    return SourceBatch(
        resource,
        df,
        cursor_col,
        key_cols,
        key_cols or df.columns,
        row_json_sql(df.columns),
    )


def _build_json_source_batch(
    resource: Resource, df: DataFrame, checkpoint: CursorCheckpoint | None
) -> SourceBatch:
    """Parse JSON records, pinning the types the settings require so that stored columns match the validated values."""
    records, key_paths = resource.content, resource.primary_key
    df = records.parse(df)
    field_types = dict(records.types)
    if uses_row_digest := key_paths == ROW_DIGEST_KEY:
        df, key_paths = _with_row_digest(df, [DOC_COL]), ()
    if resource.key_range and key_paths:
        field_types[key_paths[0]] = "bigint"
    if resource.delete_flag:
        field_types[resource.delete_flag] = "boolean"
    key_cols = [f"_key_{index}" for index in range(len(key_paths))]
    helper_exprs = {
        name: documents.typed_field_sql(DOC_COL, path, field_types.get(path, "string"))
        for name, path in zip(key_cols, key_paths)
    }
    if resource.cursor:
        path = resource.cursor.path
        field_types[path] = field_types.get(path) or (
            checkpoint.mark_type if checkpoint else _infer_cursor_type(df, path)
        )
        helper_exprs["_cursor"] = documents.typed_field_sql(
            DOC_COL, path, field_types[path]
        )
    return SourceBatch(
        resource=replace(resource, content=replace(records, types=field_types)),
        rows=df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in helper_exprs.items())
        ),
        cursor="_cursor" if resource.cursor else None,
        key=ROW_DIGEST_KEY if uses_row_digest else key_cols,
        identity=key_cols or [DOC_COL],
        text_sql=quoted(records.column),
        record_fault_sql=documents.fault_sql(quoted(records.column), DOC_COL),
        helpers=list(helper_exprs),
    )


def _with_row_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(ROW_DIGEST_KEY[0], F.expr(row_digest_sql(columns)))


def _infer_cursor_type(df: DataFrame, path: str) -> str:
    """Return the most specific cursor type that can parse at least half of the values at `path`."""
    candidate_types = ("timestamp", "bigint", "double", "string")
    parsed_counts = compute_metrics(
        df,
        **{
            name: f"count({documents.typed_field_sql(DOC_COL, path, name)})"
            for name in candidate_types
        },
    )
    if 2 * parsed_counts["timestamp"] >= parsed_counts["string"] > 0:
        return "timestamp"
    if 2 * parsed_counts["double"] >= parsed_counts["string"] > 0:
        return (
            "bigint" if parsed_counts["bigint"] == parsed_counts["double"] else "double"
        )
    return "string"
