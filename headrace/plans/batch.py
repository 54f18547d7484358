"""Prepare a source batch for loading: filter to new rows, quarantine invalid ones and advance the cursor."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from headrace.errors import NullCursor
from headrace.functions.columns import quote_identifiers, quoted
from headrace.operators import cursor as cursors
from headrace.operators import feeds
from headrace.operators.evolution import empty_dataframe
from headrace.operators.joins import broadcast_size_sql
from headrace.operators.normalize import DOC_COL
from headrace.operators.shapes import merged_schema_sql
from headrace.plans.layouts import range_partition_sql
from headrace.plans.offer import SourceBatch
from headrace.plans.resource import Resource
from headrace.sources.extract import Extract, to_rejects
from headrace.storage.scratch import materialize, compute_metrics, observe_metrics
from headrace.storage.state import CheckpointUpdate, CursorCheckpoint, StateStore
from headrace.storage.tables import Publish

# The minimum cursor value to read from a source, or a DataFrame of per-feed watermarks.
type Bound = cursors.CursorValue | DataFrame | None

# Writes a batch's rows to the target table's files without making them visible to readers.
type Stage = Callable[[DataFrame], Publish]

_REJECT_REASON_COL = "_fault"
_REJECTED_TEXT_COL = "_rejected_text"


@dataclass(frozen=True)
class Batch:
    """The `rows` that one resource loads in one run. Parsed JSON records are in `DOC_COL`.

    The optional fields are populated only if validation scanned the rows: `row_count`, the key-range partitions that
    a merge touches (`parts`), `key_size`, the merged JSON schema (`shape`) and the checkpoint update (`advance`).
    If the rows were staged to the target table in the same pass, `staged` publishes them.
    """

    resource: Resource
    rows: DataFrame
    rejects: Sequence[DataFrame]
    row_count: int | None = None
    parts: Sequence[str] = ()
    key_size: int | None = None
    shape: str | None = None
    advance: CheckpointUpdate | None = None
    staged: Publish | None = None

    @property
    def is_empty(self) -> bool:
        return self.row_count == 0


def lower_bound(
    resource: Resource, checkpoint: CursorCheckpoint | None, store: StateStore
) -> Bound:
    if not (resource.cursor and resource.cursor.per_feed):
        return resource.cursor and resource.cursor.lower_bound(
            checkpoint and checkpoint.mark
        )
    if checkpoint is None:
        return empty_dataframe(
            store.spark,
            StructType.fromDDL(
                f"{feeds.FEED_COL} string, {feeds.FEED_WATERMARK_COL} string"
            ),
        )
    return feeds.get_feed_watermarks(store.read_ties(checkpoint).rows)


def take_batch(
    resource: Resource,
    extract: Extract,
    checkpoint: CursorCheckpoint | None,
    store: StateStore,
    stage: Stage | None = None,
) -> Batch:
    """Build a batch from an extract, filtering and validating it unless the resource has no checks.

    Metrics are observed while the rows are materialized or written by `stage`, and otherwise need a separate pass.
    """
    rejects = [] if extract.rejects is None else [extract.rejects]
    source = SourceBatch.of(resource, extract.rows, checkpoint)
    if source.fault_sql() is None:
        is_read_twice = resource.content is not None
        return Batch(
            resource,
            (
                materialize(source.rows)
                if extract.read_once and is_read_twice
                else source.rows
            ),
            rejects,
        )

    should_materialize = extract.read_once or source.is_json
    validated_df, metrics, staged = _validate_rows(
        source,
        _filter_new_rows(source, checkpoint, store),
        checkpoint,
        should_materialize,
        stage,
    )
    if metrics["without_cursor"] and resource.cursor.strict:
        raise NullCursor(
            f"{resource.name!r} has {metrics['without_cursor']} rows without {resource.cursor.path!r}"
        )
    is_empty = not metrics["accepted"]
    bookkeeping_df = validated_df
    should_advance = source.cursor and not is_empty
    if metrics["rejected"]:
        if should_advance and not (should_materialize or resource.cursor.per_feed):
            bookkeeping_df = materialize(
                _get_rejected_or_boundary_rows(source, validated_df, metrics["mark"])
            )
        rejects.append(
            to_rejects(
                bookkeeping_df.filter(f"{_REJECT_REASON_COL} IS NOT NULL"),
                reason=_REJECT_REASON_COL,
                record=_REJECTED_TEXT_COL,
            )
        )
    return Batch(
        # Types inferred from an empty batch must not end up in the table schema.
        resource=resource if is_empty else source.resource,
        rows=_filter_valid_rows(validated_df).drop(*source.helpers),
        rejects=rejects,
        row_count=metrics["accepted"],
        parts=metrics.get("parts", ()),
        key_size=metrics.get("key_size"),
        shape=metrics.get("shape"),
        advance=(
            _advance_cursor(
                source,
                _filter_valid_rows(bookkeeping_df),
                metrics["mark"],
                checkpoint,
                store,
            )
            if should_advance
            else None
        ),
        staged=None if is_empty else staged,
    )


def _filter_new_rows(
    source: SourceBatch, checkpoint: CursorCheckpoint | None, store: StateStore
) -> DataFrame:
    """Return the rows not loaded by a previous run. Null cursors are kept so they are reported, not silently lost."""
    cursor = source.resource.cursor
    if cursor is None:
        return source.rows
    global_watermark = checkpoint.mark if checkpoint and not cursor.per_feed else None
    df = cursors.filter_since(
        source.rows,
        source.cursor,
        cursor.lower_bound(global_watermark),
        keep_nulls=True,
    )
    if checkpoint is None or cursor.lookback:
        return df
    if cursor.per_feed:
        return feeds.filter_new_rows(
            df, source.cursor, source.identity, store.read_ties(checkpoint)
        )
    return cursors.drop_already_loaded(
        df, source.cursor, checkpoint.mark, source.identity, store.read_ties(checkpoint)
    )


def _validate_rows(
    source: SourceBatch,
    df: DataFrame,
    checkpoint: CursorCheckpoint | None,
    should_materialize: bool,
    stage: Stage | None,
) -> tuple[DataFrame, dict[str, Any], Publish | None]:
    """Flag invalid rows and compute batch metrics.

    Rows are materialized if the source must be read only once, or if they would otherwise be parsed again.
    """
    df = _judged(source, df)
    metric_exprs = _build_metric_exprs(source, checkpoint)
    if should_materialize:
        df, observation = observe_metrics(df, **metric_exprs)
        return (
            materialize(
                df.drop(source.resource.content.column) if source.is_json else df
            ),
            observation.get,
            None,
        )
    if stage is None:
        return df, compute_metrics(df, **metric_exprs), None
    observed_df, observation = observe_metrics(df, **metric_exprs)
    staged = stage(_filter_valid_rows(observed_df))
    return df, observation.get, staged


def _judged(source: SourceBatch, df: DataFrame) -> DataFrame:
    df = df.selectExpr("*", f"{source.fault_sql()} AS {_REJECT_REASON_COL}")
    return df.selectExpr(
        "*",
        f"IF({_REJECT_REASON_COL} IS NULL, NULL, {source.text_sql}) AS {_REJECTED_TEXT_COL}",
    )


def _filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"{_REJECT_REASON_COL} IS NULL").drop(
        _REJECT_REASON_COL, _REJECTED_TEXT_COL
    )


def _get_rejected_or_boundary_rows(
    source: SourceBatch, new_df: DataFrame, watermark: str
) -> DataFrame:
    """Select rejected rows and rows at the watermark, so one source scan serves the quarantine and the next checkpoint.

    Boundary rows are stored as a set, so including those from a previous run is harmless. They need to be excluded
    only for a merge, which would reject the ones that have no key.
    """
    df = (
        new_df
        if source.resource.disposition == "merge"
        else _judged(source, source.rows)
    )
    is_at_watermark = (
        f"{quoted(source.cursor)} = {cursors.bound_sql(df, source.cursor, watermark)}"
    )
    required_cols = dict.fromkeys(
        [source.cursor, *source.identity, _REJECT_REASON_COL, _REJECTED_TEXT_COL]
    )
    return df.filter(
        f"{_REJECT_REASON_COL} IS NOT NULL OR {is_at_watermark}"
    ).selectExpr(*quote_identifiers(required_cols))


def _build_metric_exprs(
    source: SourceBatch, checkpoint: CursorCheckpoint | None
) -> dict[str, str]:
    def if_accepted(expr: str) -> str:
        return f"IF({_REJECT_REASON_COL} IS NULL, {expr}, NULL)"

    metric_exprs = {
        "accepted": f"count_if({_REJECT_REASON_COL} IS NULL)",
        "rejected": f"count({_REJECT_REASON_COL})",
        "without_cursor": f"count_if({_REJECT_REASON_COL} = 'no_cursor')",
    }
    if source.is_json and source.resource.content.uses_shape:
        key_pattern = source.resource.content.inferred_keys
        metric_exprs["shape"] = merged_schema_sql(
            if_accepted(DOC_COL), if_accepted(source.text_sql), key_pattern
        )
    if source.cursor:
        watermark_expr = f"max({if_accepted(quoted(source.cursor))})"
        if checkpoint:
            watermark_expr = f"greatest({watermark_expr}, {cursors.bound_sql(source.rows, source.cursor, checkpoint.mark)})"
        metric_exprs["mark"] = cursors.serialize_watermark_sql(
            watermark_expr, source.rows.schema[source.cursor].dataType
        )
    if source.resource.disposition == "merge":
        metric_exprs["parts"] = (
            f"collect_set({if_accepted(range_partition_sql(source.resource, source.key[0]))})"
        )
        metric_exprs["key_size"] = broadcast_size_sql(source.rows.schema, source.key)
    return metric_exprs


def _advance_cursor(
    source: SourceBatch,
    valid_df: DataFrame,
    watermark: str,
    checkpoint: CursorCheckpoint | None,
    store: StateStore,
) -> CheckpointUpdate:
    cursor = source.resource.cursor
    previous_hashes = checkpoint and store.read_ties(checkpoint).rows
    if cursor.per_feed:
        boundary_hashes = feeds.advance_feed_state(
            valid_df, source.cursor, source.identity, previous_hashes
        )
    else:
        boundary_hashes = cursors.hash_rows_at_watermark(
            valid_df, source.cursor, watermark, source.identity
        )
        if checkpoint and checkpoint.mark == watermark:
            boundary_hashes = boundary_hashes.unionByName(previous_hashes)
    watermark_type = source.rows.schema[source.cursor].dataType.simpleString()
    return CheckpointUpdate(
        cursor.label, watermark, watermark_type, boundary_hashes.distinct()
    )
