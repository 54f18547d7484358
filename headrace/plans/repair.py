"""Repair operations for a load: backfilling a table, rolling back a bad run, and rebuilding a lost checkpoint."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from headrace.functions.columns import quote_identifiers, quoted
from headrace.operators.cursor import (
    CursorValue,
    filter_before,
    bound_sql,
    filter_since,
)
from headrace.operators.joins import KeyFilter, broadcast_size_sql
from headrace.operators.merge import latest_per_key
from headrace.plans.batch import take_batch
from headrace.plans.compaction import remove_run
from headrace.plans.layouts import KeyRangeLayout, range_partition_sql
from headrace.plans.load import Load
from headrace.plans.resource import Resource
from headrace.sources.extract import Extract
from headrace.storage.scratch import materialize, compute_metrics, scratch_scope
from headrace.storage.state import StateStore
from headrace.storage.tables import LOAD_SEQ

RESTORED = "_restored"

_RANGE_INDEX = "_range_no"
_IS_IN_RANGE = "_is_inside"

type CursorRange = tuple[CursorValue | None, CursorValue]


def backfill(
    load: Load, resource: Resource, source: Extract, ranges: Iterable[CursorRange]
) -> None:
    """Merge the source rows in each half-open cursor range `[start, end)`, using one run per range.

    A backfilled row never replaces a higher-ranked one, and the resource's watermark is left unchanged. Completed
    ranges are recorded in the load's state, so a restarted backfill skips them.
    """
    cursor_col = resource.cursor.path
    backfill_resource = replace(
        resource,
        disposition="merge",
        strategy="keep-newest",
        cursor=None,
        order_by=resource.ranked_by,
    )
    ranges_by_label = {
        f"{resource.name} from {start} to {end}": (start, end) for start, end in ranges
    }
    completed = load.state.open().finished_ranges
    pending = {
        label: bounds
        for label, bounds in ranges_by_label.items()
        if label not in completed
    }
    with scratch_scope(load.dataset.spark):
        for label, range_df in zip(
            pending, _split_by_range(source, cursor_col, list(pending.values()))
        ):
            load.write({backfill_resource: replace(source, rows=range_df)})
            state = load.state.open()
            load.state.save(
                replace(state, finished_ranges=(*state.finished_ranges, label))
            )


def _split_by_range(
    source: Extract, cursor_col: str, ranges: Sequence[CursorRange]
) -> list[DataFrame]:
    """Return one DataFrame per range. Ranges share one source scan, unless each run materializes its own copy anyway."""
    range_dfs = [source.rows] * len(ranges)
    if len(ranges) > 1 and not source.read_once:
        # Sort by range index so that Parquet statistics let each range skip the other ranges' rows.
        indexed_df = materialize(
            _with_range_index(source.rows, cursor_col, ranges).sortWithinPartitions(
                _RANGE_INDEX
            )
        )
        range_dfs = [
            indexed_df.filter(f"{_RANGE_INDEX} = {index}").drop(_RANGE_INDEX)
            for index in range(len(ranges))
        ]
    return [
        filter_before(filter_since(df, cursor_col, start), cursor_col, end)
        for df, (start, end) in zip(range_dfs, ranges)
    ]


def _with_range_index(
    df: DataFrame, cursor_col: str, ranges: Sequence[CursorRange]
) -> DataFrame:
    """Return each row once per range that contains it, tagged with that range's index."""

    def in_range_sql(start: CursorValue | None, end: CursorValue) -> str:
        before_end_sql = f"{quoted(cursor_col)} < {bound_sql(df, cursor_col, end)}"
        return (
            before_end_sql
            if start is None
            else f"({quoted(cursor_col)} >= {bound_sql(df, cursor_col, start)} AND {before_end_sql})"
        )

    predicates = [in_range_sql(start, end) for start, end in ranges]
    explode_sql = f"posexplode(array({', '.join(predicates)})) AS ({_RANGE_INDEX}, {_IS_IN_RANGE})"
    return (
        df.filter(" OR ".join(predicates))
        .selectExpr("*", explode_sql)
        .filter(_IS_IN_RANGE)
        .drop(_IS_IN_RANGE)
    )


def rollback_run(load: Load, load_seq: int, raw: Resource, current: Resource) -> None:
    """Roll back one run of a load that appends to `raw` and merges the same rows into `current`.

    Keys last written by the run are restored from their latest remaining row in `raw` and flagged in `_restored`, or
    deleted if there is none. Only their key ranges are rewritten, and the rollback is idempotent.
    """
    raw_table = load.dataset.table(raw.name)
    current_table = load.dataset.table(current.name)
    key_cols = current.primary_key
    remove_run(raw_table, load.state.open(), load_seq)
    rolled_back_df = current_table.read().filter(f"{LOAD_SEQ} = {load_seq}")
    partitions_sql = f"collect_set({range_partition_sql(current, key_cols[0])})"
    metrics = compute_metrics(
        rolled_back_df,
        parts=partitions_sql,
        size=broadcast_size_sql(rolled_back_df.schema, key_cols),
    )
    keys = KeyFilter(rolled_back_df, key_cols, metrics["size"])
    latest_df = latest_per_key(
        keys.keep_in(raw_table.read()),
        key_cols,
        quote_identifiers([LOAD_SEQ, *current.ranked_by]),
    )
    restored_df = latest_df.selectExpr("*", f"true AS {RESTORED}")
    current_table.apply(
        KeyRangeLayout.of(
            current_table, current, key_cols[0], metrics["parts"], restored_df.schema
        ).replacing(keys, restored_df)
    )


def rebuild_checkpoint(
    store: StateStore, resource: Resource, loaded_df: DataFrame
) -> None:
    """Recompute and save the watermark and the rows tied at it from `loaded_df`, so that the next run resumes there."""
    if checkpoint_update := take_batch(
        resource, Extract(loaded_df.drop(LOAD_SEQ)), None, store
    ).advance:
        state = store.open()
        store.save(
            replace(
                state,
                positions={
                    **state.positions,
                    resource.name: store.write_position(checkpoint_update),
                },
            )
        )
