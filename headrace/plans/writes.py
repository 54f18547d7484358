"""Plan a run's append, replace and metadata table writes.

These functions do not modify tables. They only describe writes, which the load then stages and publishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from headrace.functions.columns import sql_text
from headrace.operators.evolution import (
    column_types,
    conform_to_schema,
    evolve_schema,
    empty_dataframe,
)
from headrace.operators.normalize import DOC_COL
from headrace.plans.resource import Resource
from headrace.plans.unpack import NormalizedBatch
from headrace.session import create_literal_df
from headrace.sources.extract import Extract
from headrace.storage.dataset import QUARANTINE, SCHEMA_VERSIONS, Dataset
from headrace.storage.tables import (
    LOAD_SEQ,
    PARTITION_COLUMN,
    TableChange,
    Publish,
    Table,
)


@dataclass(frozen=True)
class RunContext:
    """Run metadata applied to written rows: the load sequence number, target partition and timestamp."""

    load_seq: int
    part: str
    at: datetime

    @property
    def wrote_sql(self) -> str:
        return f"{LOAD_SEQ} = {self.load_seq}"

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add this run's load sequence number, dropping the parsed document and any previous load metadata."""
        return df.drop(DOC_COL, LOAD_SEQ, PARTITION_COLUMN).selectExpr(
            "*", f"{self.load_seq}L AS {LOAD_SEQ}"
        )


@dataclass(frozen=True)
class Write:
    """A pending table change, with any `rejects` found while reading its rows."""

    table: Table
    change: TableChange
    rejects: DataFrame | None = None

    def stage(self, run: RunContext) -> Publish:
        return self.table.stage(replace(self.change, counted=run.wrote_sql))


def _get_table_extracts(family: NormalizedBatch) -> list[tuple[Table, Extract]]:
    children = [(child.table, child.extract(family.rows)) for child in family.children]
    return [(family.table, Extract(family.rows)), *children]


def build_append_write(
    table: Table, extract: Extract, run: RunContext, resource: Resource
) -> Write:
    df = run.stamped(extract.rows)
    schema = evolve_schema(table.schema(), df.schema, resource.mixed_as_text)
    return Write(
        table, TableChange(conform_to_schema(df, schema), [run.part]), extract.rejects
    )


def plan_append(family: NormalizedBatch, run: RunContext) -> list[Write]:
    """Plan appends to the root and child tables.

    An empty batch is skipped unless it must create the table or overwrite an earlier attempt's partition.
    """
    if (
        family.batch.is_empty
        and family.table.exists()
        and run.part not in family.table.parts()
    ):
        return []
    return [
        build_append_write(table, extract, run, family.batch.resource)
        for table, extract in _get_table_extracts(family)
    ]


def plan_replace(family: NormalizedBatch, run: RunContext) -> list[Write]:
    """Plan overwrites of the root and child tables.

    No schema can be inferred from an empty batch, so in that case existing tables keep their current schema.
    """
    writes = []
    for table, extract in _get_table_extracts(family):
        preserve_schema = family.batch.is_empty and table.exists()
        df = (
            empty_dataframe(table.spark, table.schema())
            if preserve_schema
            else run.stamped(extract.rows)
        )
        writes.append(Write(table, TableChange(df), extract.rejects))
    return writes


def plan_metadata_writes(
    dataset: Dataset, family: NormalizedBatch, writes: Sequence[Write], run: RunContext
) -> list[Write]:
    """Plan the writes that record schema versions introduced by `writes` and quarantine rejected rows."""
    metadata_dfs = {}
    schema_versions = [
        {"table_name": write.table.name, "columns": columns}
        for write in writes
        if (columns := column_types(write.change.schema))
        != column_types(write.table.schema())
    ]
    if schema_versions:
        metadata_dfs[SCHEMA_VERSIONS] = create_literal_df(
            dataset.spark,
            schema_versions,
            "table_name string, columns map<string, string>",
        )
    if rejects := [
        *family.batch.rejects,
        *(write.rejects for write in writes if write.rejects is not None),
    ]:
        resource_sql = f"{sql_text(family.batch.resource.name)} AS resource"
        metadata_dfs[QUARANTINE] = reduce(DataFrame.unionByName, rejects).selectExpr(
            resource_sql, "*"
        )
    partition = f"{run.part}-{family.table.name}"
    return [
        Write(dataset.table(name), TableChange(run.stamped(df), [partition]))
        for name, df in metadata_dfs.items()
    ]
