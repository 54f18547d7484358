"""Partition layouts for merged tables, so that a merge reads and rewrites only the partitions its batch affects.

Key-range partitioning derives a row's partition from its key, which suits ids that are mostly updated while recent.
Per-run partitioning writes each run to new partitions and looks up the existing rows for its keys, which suits keys
that rarely recur, such as file paths. A table that uses neither has a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from headrace.functions.columns import quoted, sql_text, struct_sql
from headrace.operators.evolution import (
    conform_to_schema,
    evolve_schema,
    empty_dataframe,
)
from headrace.operators.joins import KeyFilter
from headrace.plans.resource import Resource
from headrace.storage.dataset import to_catalog_name
from headrace.storage.scratch import compute_metrics
from headrace.storage.tables import (
    PARTITION_COLUMN,
    DEFAULT_PARTITION,
    TableChange,
    RowEdit,
    Table,
)

# Key ranges wrap around at this limit, and no run creates more partitions, regardless of key count or sparsity.
MAX_PARTITIONS = 1024

# An SCD2 table stores the versions closed by each run in a separate partition, which later runs never read.
CLOSED_PREFIX = "closed-"

# Each task writes one file per partition it has rows for. Above this many partitions, a shuffle is cheaper.
_MAX_PARTITIONS_WITHOUT_REBALANCE = 4


def range_partition_sql(resource: Resource, leading_key: str) -> str:
    """Return SQL for a row's partition. It depends only on the key, so a key's old and new rows are co-located."""
    if resource.key_range is None:
        return sql_text(DEFAULT_PARTITION)
    return f"'{_range_prefix(resource)}' || pmod({quoted(leading_key)} DIV {resource.key_range}, {MAX_PARTITIONS})"


@dataclass(frozen=True)
class KeyRangeLayout:
    """The partitions that a merge overwrites and their `stored` rows. `parts` is None for a full table rewrite."""

    stored: DataFrame
    parts: Collection[str] | None
    part_sql: str

    @classmethod
    def of(
        cls,
        table: Table,
        resource: Resource,
        leading_key: str,
        affected: Collection[str],
        batch_schema: StructType,
    ) -> KeyRangeLayout:
        """Read the `affected` partitions, evolving their schema to include the columns of `batch_schema`.

        If the table's partitioning no longer matches its settings, the whole table is rewritten.
        """
        schema = evolve_schema(table.schema(), batch_schema, resource.mixed_as_text)
        existing_partitions = table.parts()
        partitions = (
            affected
            if all(
                _matches_range_layout(resource, partition)
                for partition in existing_partitions
            )
            else None
        )
        has_rows = partitions is None or existing_partitions.intersection(partitions)
        stored_df = (
            conform_to_schema(table.read(partitions), schema)
            if has_rows
            else empty_dataframe(table.spark, schema)
        )
        return cls(stored_df, partitions, range_partition_sql(resource, leading_key))

    def replacing(self, keys: KeyFilter, new_df: DataFrame) -> TableChange:
        """Return the change that deletes the stored rows matching `keys` and inserts `new_df`."""
        retained_df = keys.remove_from(self.stored)
        new_df = conform_to_schema(new_df, self.stored.schema)
        return _build_union_change(
            self._placed(retained_df), self._placed(new_df), keys, self.parts
        )

    def merging(
        self, merge_fn: Callable[[DataFrame], DataFrame], keys: KeyFilter | None
    ) -> TableChange:
        """Return the change that applies `merge_fn` to the stored rows.

        If it affects only a small set of `keys`, all other rows are copied within their partitions without a shuffle.
        """
        if keys and keys.are_few:
            return self.replacing(keys, merge_fn(keys.keep_in(self.stored)))
        return TableChange(
            _rebalance_by_partition(
                self._placed(
                    conform_to_schema(merge_fn(self.stored), self.stored.schema)
                ),
                self.parts,
            ),
            self.parts,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.part_sql} AS {PARTITION_COLUMN}")


@dataclass(frozen=True)
class RunPartitionLayout:
    """A run's `count` new partitions, named with `prefix`, and the `earlier` partitions that contain its keys.

    A child row has the same partition name as its root row, so only the root table is scanned.
    """

    resource: Resource
    prefix: str
    count: int
    earlier: Collection[str]

    @classmethod
    def find(
        cls,
        root_table: Table,
        resource: Resource,
        keys: KeyFilter,
        key_count: int,
        run_partition: str,
    ) -> RunPartitionLayout:
        num_partitions = min(MAX_PARTITIONS, ceil(key_count / resource.keys_per_part))
        matched_partitions = []
        if root_table.exists():
            stored_df = root_table.read_with_parts()
            stored_df = conform_to_schema(
                stored_df,
                evolve_schema(
                    stored_df.schema, keys.rows.schema, resource.mixed_as_text
                ),
            )
            matched_partitions = compute_metrics(
                keys.keep_in(stored_df), parts=f"collect_set({PARTITION_COLUMN})"
            )["parts"]
        return cls(resource, f"{run_partition}-", num_partitions, matched_partitions)

    def replacing(
        self, table: Table, keys: KeyFilter, new_df: DataFrame
    ) -> TableChange:
        """Return the change that deletes the stored rows matching `keys` and inserts `new_df`."""
        partitions = {
            *self.earlier,
            *(f"{self.prefix}{bucket}" for bucket in range(self.count)),
        }
        bucket_sql = (
            f"pmod(xxhash64(CAST({struct_sql(keys.names)} AS STRING)), {self.count})"
        )
        new_df = conform_to_schema(
            new_df,
            evolve_schema(table.schema(), new_df.schema, self.resource.mixed_as_text),
        )
        new_df = new_df.selectExpr(
            "*", f"'{self.prefix}' || {bucket_sql} AS {PARTITION_COLUMN}"
        )
        stored_df = (
            table.read_with_parts(partitions)
            if table.exists()
            else empty_dataframe(table.spark, new_df.schema)
        )
        return _build_union_change(
            keys.remove_from(conform_to_schema(stored_df, new_df.schema)),
            new_df,
            keys,
            partitions,
        )


def _range_prefix(resource: Resource) -> str:
    return f"{to_catalog_name(resource.primary_key[0])}-by-{resource.key_range}-"


def _matches_range_layout(resource: Resource, partition: str) -> bool:
    if partition.startswith(CLOSED_PREFIX):
        return resource.strategy == "scd2"
    return (
        partition.startswith(_range_prefix(resource))
        if resource.key_range
        else partition == DEFAULT_PARTITION
    )


def _build_union_change(
    retained_df: DataFrame,
    new_df: DataFrame,
    keys: KeyFilter,
    partitions: Collection[str] | None,
) -> TableChange:
    """Union the retained and new rows. Rows filtered by a small key set stay grouped by partition and skip the rebalance."""
    union_df = (
        retained_df.unionByName(_rebalance_by_partition(new_df, partitions))
        if keys.are_few
        else _rebalance_by_partition(retained_df.unionByName(new_df), partitions)
    )
    return TableChange(union_df, partitions, edit=RowEdit(keys, new_df))


def _rebalance_by_partition(
    df: DataFrame, partitions: Collection[str] | None
) -> DataFrame:
    return (
        df.hint("rebalance", PARTITION_COLUMN)
        if partitions is None or len(partitions) > _MAX_PARTITIONS_WITHOUT_REBALANCE
        else df
    )
