"""Write plans that merge a batch into a root table and its child tables, one planner per merge strategy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from headrace.functions.columns import quote_identifiers, quoted, row_json_sql
from headrace.operators import history, merge
from headrace.operators.evolution import conform_to_schema, empty_dataframe
from headrace.operators.joins import KeyFilter
from headrace.operators.naming import root_column
from headrace.operators.normalize import DOC_COL
from headrace.plans.layouts import CLOSED_PREFIX, KeyRangeLayout, RunPartitionLayout
from headrace.plans.unpack import RECORD_DIGEST, ChildTable, NormalizedBatch
from headrace.plans.writes import RunContext, Write, build_append_write
from headrace.session import parallel_map
from headrace.storage.scratch import materialize
from headrace.storage.tables import LOAD_SEQ, TableChange, Table

# Builds the change that deletes a table's rows matching the given keys and inserts new rows.
type _Replacing = Callable[[Table, KeyFilter, DataFrame], TableChange]


def plan_merge(family: NormalizedBatch, run: RunContext) -> list[Write]:
    resource = family.batch.resource
    if family.batch.is_empty:
        if not family.table.exists():
            return _plan_empty_tables(family, run)
        if not (resource.closes_missing_keys and family.table.parts()):
            return []
        family = replace(
            family,
            rows=empty_dataframe(family.table.spark, family.table.schema()),
            children=(),
        )
    return _PLANNERS_BY_STRATEGY[resource.strategy](family, run)


def _plan_empty_tables(family: NormalizedBatch, run: RunContext) -> list[Write]:
    root_df = run.stamped(family.rows)
    if family.batch.resource.strategy == "scd2":
        root_df = history.to_open_versions(root_df, run.at)
    children = [
        (child.table, run.stamped(child.extract(family.rows).rows))
        for child in family.children
    ]
    return [
        Write(table, TableChange(df, parts=[]))
        for table, df in [(family.table, root_df), *children]
    ]


def _plan_delete_insert(family: NormalizedBatch, run: RunContext) -> list[Write]:
    deduped_df = _deduplicate_batch(family)
    if delete_flag := family.batch.resource.delete_flag:
        deduped_df = deduped_df.filter(
            f"{quoted(family.column_of(delete_flag))} IS NOT TRUE"
        )
    return _plan_key_replacement(family, deduped_df, run)


def _plan_replace_group(family: NormalizedBatch, run: RunContext) -> list[Write]:
    return _plan_key_replacement(family, family.rows, run)


def _plan_key_replacement(
    family: NormalizedBatch, inserts_df: DataFrame, run: RunContext
) -> list[Write]:
    batch = family.batch
    keys = _get_merge_keys(family, family.rows)
    replacing = _make_key_range_replacer(family)
    if batch.resource.keys_per_part:
        replacing = RunPartitionLayout.find(
            family.table, batch.resource, keys, batch.row_count, run.part
        ).replacing
    root_write = Write(
        family.table, replacing(family.table, keys, run.stamped(inserts_df))
    )
    return [
        root_write,
        *_plan_child_writes(
            family, partial(_replace_child_rows, replacing, keys, inserts_df, run)
        ),
    ]


def _plan_keep_newest(family: NormalizedBatch, run: RunContext) -> list[Write]:
    layout = _get_key_range_layout(family, run.stamped(family.rows))
    candidates_df = _get_merge_candidates(family, layout.stored)
    incoming_df = run.stamped(candidates_df)

    def keep_latest(stored_df: DataFrame) -> DataFrame:
        return merge.merge_latest(
            stored_df,
            conform_to_schema(incoming_df, stored_df.schema),
            family.key,
            _get_order_columns(family, stored_df),
        )

    change = layout.merging(keep_latest, _get_merge_keys(family, family.rows))
    parents = _get_applied_rows(family, candidates_df, change, run)
    replace_rows = partial(
        _replace_child_rows,
        _make_key_range_replacer(family),
        _get_merge_keys(family, parents),
        parents,
        run,
    )
    return [Write(family.table, change), *_plan_child_writes(family, replace_rows)]


def _plan_upsert(family: NormalizedBatch, run: RunContext) -> list[Write]:
    """Plan an upsert. A patch replaces child rows only for the arrays that are present in it."""
    patches_df = family.rows.drop(LOAD_SEQ).selectExpr(
        "*", f"{run.load_seq}L AS {LOAD_SEQ}"
    )
    always_present = {name.lower() for name in (*family.batch.rows.columns, LOAD_SEQ)}

    def apply_patches(stored_df: DataFrame) -> DataFrame:
        presence_exprs = (
            {name: family.flat.mentions_sql(name) for name in stored_df.columns}
            if family.flat
            else {}
        )
        presence_exprs |= {
            name: "true" for name in stored_df.columns if name.lower() in always_present
        }
        return merge.upsert(
            stored_df,
            patches_df,
            family.key,
            _get_ranking_exprs(family),
            presence_exprs,
        )

    def patch_child(child: ChildTable) -> Write:
        child_patches_df = family.rows.filter(child.mentioned_sql)
        parents = merge.latest_per_key(
            child_patches_df, family.key, _get_ranking_exprs(family)
        )
        return _replace_child_rows(
            _make_key_range_replacer(family),
            _get_merge_keys(family, child_patches_df),
            parents,
            run,
            child,
        )

    change = _get_key_range_layout(family, run.stamped(family.rows)).merging(
        apply_patches, _get_merge_keys(family, family.rows)
    )
    return [Write(family.table, change), *_plan_child_writes(family, patch_child)]


def _plan_scd2(family: NormalizedBatch, run: RunContext) -> list[Write]:
    """Plan an SCD2 merge. Child rows are retained for every version and share its load sequence number."""
    resource = family.batch.resource
    key_cols = family.key
    deduped_df = _deduplicate_batch(family)
    if DOC_COL in deduped_df.columns:
        deduped_df = deduped_df.selectExpr(
            "*", f"sha2(to_json({DOC_COL}), 256) AS {RECORD_DIGEST}"
        )
    incoming_df = run.stamped(deduped_df)
    tracked_cols = (
        [RECORD_DIGEST]
        if family.flat
        else [name for name in incoming_df.columns if name not in (*key_cols, LOAD_SEQ)]
    )

    def apply_scd2(stored_df: DataFrame) -> DataFrame:
        batch_df = conform_to_schema(incoming_df, stored_df.schema)
        return history.merge_scd2(
            stored_df,
            batch_df,
            key_cols,
            tracked_cols,
            run.at,
            resource.closes_missing_keys,
        )

    keys = (
        None if resource.closes_missing_keys else _get_merge_keys(family, family.rows)
    )
    change = _read_open_versions(
        family, history.to_open_versions(incoming_df, run.at), run
    ).merging(apply_scd2, keys)
    parents = _get_applied_rows(family, deduped_df, change, run)
    child_writes = _plan_child_writes(
        family,
        lambda child: build_append_write(
            child.table, child.extract(parents), run, resource
        ),
    )
    return [Write(family.table, change), *child_writes]


def _read_open_versions(
    family: NormalizedBatch, incoming_df: DataFrame, run: RunContext
) -> KeyRangeLayout:
    """Read the open versions that the batch can change. Versions it closes go to a partition specific to this run.

    An interrupted attempt may have published that partition but not the others, leaving some versions both closed
    and open. The retry then starts from the open ones.
    """
    resource = family.batch.resource
    existing_partitions = family.table.parts()
    closed_partition = CLOSED_PREFIX + run.part
    is_retry = closed_partition in existing_partitions
    affected_partitions = {closed_partition, *family.batch.parts}
    if resource.closes_missing_keys or is_retry:
        affected_partitions |= {
            partition
            for partition in existing_partitions
            if not partition.startswith(CLOSED_PREFIX)
        }
    layout = KeyRangeLayout.of(
        family.table, resource, family.key[0], affected_partitions, incoming_df.schema
    )
    stored_df = layout.stored
    is_open_sql = f"{history.VALID_TO_COL} IS NULL"
    if is_retry:
        stored_df = merge.latest_per_key(
            stored_df, [*family.key, history.VALID_FROM_COL], [is_open_sql]
        )
    return KeyRangeLayout(
        stored_df,
        layout.parts,
        f"IF({is_open_sql}, {layout.part_sql}, '{closed_partition}')",
    )


_PLANNERS_BY_STRATEGY = {
    "delete-insert": _plan_delete_insert,
    "replace-group": _plan_replace_group,
    "keep-newest": _plan_keep_newest,
    "upsert": _plan_upsert,
    "scd2": _plan_scd2,
}


def _get_merge_keys(family: NormalizedBatch, df: DataFrame) -> KeyFilter:
    return KeyFilter(df, family.key, family.batch.key_size)


def _get_key_range_layout(
    family: NormalizedBatch, incoming_df: DataFrame
) -> KeyRangeLayout:
    return KeyRangeLayout.of(
        family.table,
        family.batch.resource,
        family.key[0],
        family.batch.parts,
        incoming_df.schema,
    )


def _get_order_columns(family: NormalizedBatch, df: DataFrame) -> list[str]:
    """Return the quoted ordering columns, skipping fields that are absent from every JSON record."""
    return quote_identifiers(
        name
        for name in map(family.column_of, family.batch.resource.ranked_by)
        if name in df.columns
    )


def _get_ranking_exprs(family: NormalizedBatch) -> list[str]:
    """Return the ranking expressions. Without `order_by`, a row hash breaks ties so that task retries are deterministic."""
    order_cols = _get_order_columns(family, family.rows)
    has_explicit_order = order_cols and family.batch.resource.order_by
    return (
        order_cols
        if has_explicit_order
        else [*order_cols, f"xxhash64({row_json_sql(family.rows.columns)})"]
    )


def _deduplicate_batch(family: NormalizedBatch) -> DataFrame:
    """Return the batch's top-ranked row per key, materialized if child tables are also derived from the result."""
    deduped_df = merge.latest_per_key(
        family.rows, family.key, _get_ranking_exprs(family)
    )
    return materialize(deduped_df) if family.children else deduped_df


def _get_merge_candidates(family: NormalizedBatch, stored_df: DataFrame) -> DataFrame:
    """Return the rows to rank against `stored_df`. That ranking also deduplicates, so one shuffle is usually enough.

    The batch is deduplicated first only if it has child tables, or if its rows would rank differently once stored.
    """
    order_cols = _get_order_columns(family, stored_df)
    has_same_ordering = (
        _get_ranking_exprs(family) == order_cols
        and family.rows.selectExpr(*order_cols).dtypes
        == stored_df.selectExpr(*order_cols).dtypes
    )
    return (
        family.rows
        if has_same_ordering and not family.children
        else _deduplicate_batch(family)
    )


def _get_applied_rows(
    family: NormalizedBatch,
    candidates_df: DataFrame,
    change: TableChange,
    run: RunContext,
) -> DataFrame:
    """Return the candidates that `change` writes to the root table. Only their child rows are written."""
    if not family.children:
        return candidates_df
    return materialize(
        _get_merge_keys(family, change.rows.filter(run.wrote_sql)).keep_in(
            candidates_df
        )
    )


def _make_key_range_replacer(family: NormalizedBatch) -> _Replacing:
    def replace_by_key(table: Table, keys: KeyFilter, new_df: DataFrame) -> TableChange:
        layout = KeyRangeLayout.of(
            table,
            family.batch.resource,
            keys.names[0],
            family.batch.parts,
            new_df.schema,
        )
        return layout.replacing(keys, new_df)

    return replace_by_key


def _plan_child_writes(
    family: NormalizedBatch, plan_write: Callable[[ChildTable], Write]
) -> list[Write]:
    return parallel_map(family.table.spark, plan_write, family.children)


def _replace_child_rows(
    replacing: _Replacing,
    keys: KeyFilter,
    parents: DataFrame,
    run: RunContext,
    child: ChildTable,
) -> Write:
    extract = child.extract(parents)
    foreign_keys = keys.renamed([root_column(name) for name in keys.names])
    return Write(
        child.table,
        replacing(child.table, foreign_keys, run.stamped(extract.rows)),
        extract.rejects,
    )
