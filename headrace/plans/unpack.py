"""Normalize a validated batch into a root table and its child tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from headrace.functions.documents import has_path_sql
from headrace.operators.evolution import column_types, empty_dataframe
from headrace.operators.history import VALID_FROM_COL, VALID_TO_COL
from headrace.operators.inference import SEPARATOR
from headrace.operators.naming import position_column, root_column
from headrace.operators.normalize import DOC_COL, FlatTable, JsonRecords, infer_tables
from headrace.plans.batch import Batch
from headrace.plans.resource import Resource
from headrace.sources.buckets.listing import PATH
from headrace.sources.buckets.records import FileRecords
from headrace.sources.extract import Extract
from headrace.storage.dataset import Dataset
from headrace.storage.tables import LOAD_SEQ, PARTITION_COLUMN, Table

RECORD_DIGEST = "_record_digest"

_METADATA_COLUMNS = (
    LOAD_SEQ,
    PARTITION_COLUMN,
    VALID_FROM_COL,
    VALID_TO_COL,
    RECORD_DIGEST,
)


@dataclass(frozen=True)
class ChildTable:
    """A child table and the `extract` function that derives its rows from a subset of root rows.

    `mentioned_sql` is a SQL predicate that is true when a root row, treated as a partial update, affects this table.
    """

    table: Table
    extract: Callable[[DataFrame], Extract]
    mentioned_sql: str = "true"


@dataclass(frozen=True)
class NormalizedBatch:
    """A batch normalized into the `rows` of its root `table`. For JSON batches, `flat` describes the flattening."""

    batch: Batch
    table: Table
    rows: DataFrame
    children: Sequence[ChildTable] = ()
    flat: FlatTable | None = None

    @property
    def key(self) -> list[str]:
        paths = self.batch.resource.primary_key
        return [self.flat.name_of(path) for path in paths] if self.flat else list(paths)

    def column_of(self, path: str) -> str:
        """Resolve a configured path to a column of `rows`, preferring a source column over a flattened JSON field."""
        return (
            self.flat.name_of(path)
            if self.flat and path not in self.batch.rows.columns
            else path
        )


def normalize_batch(dataset: Dataset, batch: Batch) -> NormalizedBatch:
    table = dataset.table(batch.resource.name)
    content = batch.resource.content
    if isinstance(content, JsonRecords):
        return _normalize_json_batch(dataset, table, batch)
    if isinstance(content, FileRecords):
        records_table = ChildTable(
            dataset.table(f"{table.name}{SEPARATOR}records"),
            partial(_extract_file_records, content),
        )
        return NormalizedBatch(batch, table, batch.rows, [records_table])
    return NormalizedBatch(batch, table, batch.rows)


def _extract_file_records(content: FileRecords, files: DataFrame) -> Extract:
    extract = content.read(files)
    return Extract(
        extract.rows.withColumnRenamed(PATH, root_column(PATH)), extract.rejects
    )


def _normalize_json_batch(
    dataset: Dataset, table: Table, batch: Batch
) -> NormalizedBatch:
    resource = batch.resource
    root, *nested = _build_flat_tables(dataset, table.name, batch)
    root_df = root.flatten(batch.rows)
    id_columns = _get_row_id_columns(resource, root)
    if nested and not id_columns:
        resource.reject(
            "its records have arrays, so it needs a primary key or link columns"
        )
    join_keys = [name for name in id_columns if name in root_df.columns]
    children = [
        _build_child_table(dataset, root, flat_table, join_keys)
        for flat_table in nested
    ]
    if resource.disposition != "append":
        absent_tables = _find_absent_child_tables(
            dataset, root, join_keys, known={flat_table.name for flat_table in nested}
        )
        children += [
            _build_empty_child_table(root, absent_table)
            for absent_table in absent_tables
        ]
    return NormalizedBatch(batch, table, root_df, children, root)


def _build_flat_tables(
    dataset: Dataset, root_name: str, batch: Batch
) -> list[FlatTable]:
    def get_stored_types(table_name: str) -> dict[str, str]:
        return column_types(dataset.table(table_name).schema())

    resource = batch.resource
    root, *nested = infer_tables(
        batch.rows, root_name, resource.content, _METADATA_COLUMNS, batch.shape
    )
    if not resource.mixed_as_text or resource.disposition == "replace":
        return [root, *nested]
    # Each primary key field must stay in a single column, even if that requires rewriting the table.
    key_columns = [root.name_of(path) for path in resource.primary_key]
    non_key_types = {
        column: dtype
        for column, dtype in get_stored_types(root.name).items()
        if column not in key_columns
    }
    return [
        root.keeping_types(non_key_types),
        *(
            flat_table.keeping_types(get_stored_types(flat_table.name))
            for flat_table in nested
        ),
    ]


def _get_row_id_columns(resource: Resource, root: FlatTable) -> list[str]:
    """Return the columns that join child rows to their root row.

    With upserts, child rows outlive the record version that created them, so only the primary key is a stable join key.
    """
    key_columns = [root.name_of(path) for path in resource.primary_key]
    is_upsert = resource.disposition == "merge" and resource.strategy == "upsert"
    return key_columns if is_upsert else [*key_columns, *resource.content.link]


def _find_absent_child_tables(
    dataset: Dataset, root: FlatTable, join_keys: Sequence[str], known: Set[str]
) -> list[Table]:
    """Return the existing child tables that have no rows in this batch. Their stale rows must still be deleted."""
    names = [
        name for name in dataset.table_names(root.name + SEPARATOR) if name not in known
    ]
    link_columns = {position_column(0), *map(root_column, join_keys)}
    return [
        table
        for table in map(dataset.table, names)
        if link_columns <= set(table.schema().names)
    ]


def _build_child_table(
    dataset: Dataset, root: FlatTable, flat_table: FlatTable, join_keys: Sequence[str]
) -> ChildTable:
    in_patch_sql = " OR ".join(
        [
            *(
                has_path_sql(DOC_COL, array_paths[0])
                for array_paths in flat_table.routes
            ),
            _child_in_patch_sql(root, flat_table.name),
        ]
    )
    return ChildTable(
        dataset.table(flat_table.name),
        lambda parent_df: Extract(flat_table.unnest(parent_df, join_keys)),
        in_patch_sql,
    )


def _build_empty_child_table(root: FlatTable, table: Table) -> ChildTable:
    empty_extract = Extract(empty_dataframe(table.spark, table.schema()))
    return ChildTable(
        table, lambda parent_df: empty_extract, _child_in_patch_sql(root, table.name)
    )


def _child_in_patch_sql(root: FlatTable, child_name: str) -> str:
    return root.mentions_sql(child_name.removeprefix(root.name + SEPARATOR))
