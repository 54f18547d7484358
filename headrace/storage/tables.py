"""Catalog tables that are updated by overwriting whole partitions.

Every table is partitioned by one internal column. An append writes its own partition, which makes it idempotent; a
merge overwrites the partitions that contain its keys; a full refresh overwrites all of them. Each table is assumed to
have a single writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headrace.errors import SchemaConflict, SourceChanged
from headrace.functions.columns import quoted, sql_text
from headrace.operators.evolution import conform_to_schema, empty_dataframe
from headrace.operators.joins import KeyFilter
from headrace.storage.folders import unique_name
from headrace.storage.scratch import observe_metrics

# Name prefix for all internal tables.
INTERNAL_PREFIX = "_ingest_"

# The Hive metastore cannot filter on a partition column whose name starts with an underscore.
PARTITION_COLUMN = "headrace_part"

LOAD_SEQ = "_load_seq"
DEFAULT_PARTITION = "all"

# Callback that commits a staged change, making it visible to readers, and returns the loaded row count.
type Publish = Callable[[], int]


def partition_filter_sql(parts: Collection[str]) -> str:
    return (
        f"{PARTITION_COLUMN} IN ({', '.join(map(sql_text, parts))})"
        if parts
        else "false"
    )


def _drop_partition_field(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != PARTITION_COLUMN])


class RowEdit(NamedTuple):
    """A row-level change: delete the rows matching `keys` and insert `rows`."""

    keys: KeyFilter
    rows: DataFrame


@dataclass(frozen=True)
class TableChange:
    """Replacement `rows` for the partitions in `parts`, or for the whole table if `parts` is None.

    Rows that span multiple partitions must include `PARTITION_COLUMN`. `counted` is the SQL predicate for rows that
    count as loaded. `edit` is the equivalent row-level change, for table formats that can avoid rewriting whole
    partitions.
    """

    rows: DataFrame
    parts: Collection[str] | None = None
    counted: str = "true"
    edit: RowEdit | None = None

    @property
    def schema(self) -> StructType:
        return _drop_partition_field(self.rows.schema)

    @property
    def only_part(self) -> str | None:
        if self.parts is None:
            return None if PARTITION_COLUMN in self.rows.columns else DEFAULT_PARTITION
        return next(iter(self.parts)) if len(self.parts) == 1 else None

    def conformed(self, schema: StructType) -> TableChange:
        partition_fields = [
            field for field in self.rows.schema if field.name == PARTITION_COLUMN
        ]
        return replace(
            self,
            rows=conform_to_schema(self.rows, StructType([*schema, *partition_fields])),
        )

    def labelled(self) -> DataFrame:
        if PARTITION_COLUMN in self.rows.columns:
            return self.rows
        return self.rows.selectExpr(
            "*",
            f"{sql_text(self.only_part or DEFAULT_PARTITION)} AS {PARTITION_COLUMN}",
        )

    def with_counter(self, rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
        """Return `rows` with observed metrics attached, and a callback that gets the loaded row count after the write.

        `rows` must include the partition column. The callback raises `SourceChanged` if any row falls outside
        `parts`, since it would overwrite existing rows that were never read.
        """
        partition_filter = (
            "true" if self.parts is None else partition_filter_sql(self.parts)
        )
        rows, observation = observe_metrics(
            rows,
            loaded=f"count_if({self.counted})",
            strays=f"count_if(NOT {partition_filter})",
        )

        def get_loaded_count() -> int:
            metrics = observation.get
            if metrics["strays"]:
                raise SourceChanged(
                    "the source changed during the run; pass it as Extract(rows, read_once=True)"
                )
            return metrics["loaded"]

        return rows, get_loaded_count


class Table(ABC):
    """A table in a dataset. If it does not exist yet, the first change creates it."""

    # True if `stage` reads and writes the data eagerly, False if that is deferred until publish.
    writes_when_staged = False

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, location: str
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.name = name
        self.identifier = f"{namespace}.{quoted(name)}"
        self.location = location

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def schema(self) -> StructType:
        """Return the schema without the partition column, or an empty schema if the table does not exist."""
        if not self.exists():
            return StructType()
        schema = self.read_with_parts().schema
        if PARTITION_COLUMN not in schema.names:
            raise SchemaConflict(
                f"{self.identifier} was not made by a load, so no load may change it"
            )
        return _drop_partition_field(schema)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        return self.read_with_parts(parts).drop(PARTITION_COLUMN)

    def read_with_parts(self, parts: Collection[str] | None = None) -> DataFrame:
        df = self.spark.table(self.identifier)
        return df if parts is None else df.filter(partition_filter_sql(parts))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.apply(TableChange(empty_dataframe(self.spark, schema), parts=[]))

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with `rows` and return a DataFrame that reads it back."""
        self.apply(TableChange(rows))
        return self.read()

    def append(self, rows: DataFrame) -> None:
        self.apply(TableChange(rows, [unique_name("append")]))

    def apply(self, change: TableChange) -> int:
        publish = self.stage(change)
        return publish()

    @abstractmethod
    def stage(self, change: TableChange) -> Publish:
        """Stage a change without exposing it to readers. The schema evolves by adding and widening columns."""

    @abstractmethod
    def parts(self) -> set[str]:
        """Return the names of the table's partitions."""

    @abstractmethod
    def drop_parts(self, parts: Collection[str]) -> None:
        """Drop the given partitions, ignoring any that do not exist."""

    def _add_columns(self, new_fields: StructType) -> None:
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({new_fields.toDDL()})"
            )

    def _with_other_parts(self, change: TableChange) -> TableChange:
        """Expand the change into a full table rewrite, since existing files are unreadable after a type change."""
        changed_df = change.labelled()
        unchanged_df = self.read_with_parts().filter(
            f"NOT {partition_filter_sql(change.parts)}"
        )
        return TableChange(
            conform_to_schema(unchanged_df, changed_df.schema).unionByName(changed_df),
            None,
            change.counted,
        )
