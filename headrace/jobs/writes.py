"""Jobs covering write dispositions (append, replace, skip) and schema evolution."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from headrace.errors import SchemaConflict
from headrace.jobs.inputs import (
    ORDERS,
    PAYLOADS,
    read_api_records,
    select_batch,
    iter_batches,
    read_table,
    get_run_numbers,
)
from headrace.jobs.outputs import (
    labelled,
    load_batches,
    create_load,
    collect_record_ids,
    with_load_seq,
)
from headrace.plans.compaction import pack_runs
from headrace.plans.load import Load, Sources
from headrace.plans.resource import Resource
from headrace.storage.dataset import LEDGER, Warehouse
from headrace.storage.tables import LOAD_SEQ, PARTITION_COLUMN

# Spark config key that names the Iceberg catalog for `lakehouse_catalog_load`.
CATALOG_CONFIG_KEY = "spark.headrace.catalog"

_SHOP_RESOURCES = (
    replace(ORDERS, disposition="merge"),
    Resource("db_customers", "replace"),
    Resource("db_events"),
)
_METER_COLUMNS = {
    "id": "bigint",
    "reading": "double",
    "sealed": "boolean",
    "site": "string",
    "legacy_code": "string",
    "voltage": "bigint",
}


def write_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each run's events, then replay the last run with the same `load_seq` to show the write is idempotent."""
    events_df = read_table(spark, sf_dir, "db_events")
    resource = Resource("db_events")
    load = load_batches(resource, events_df)
    last_load_seq = load.state.open().load_seq
    load.write({resource: select_batch(events_df, last_load_seq)}, last_load_seq)
    return with_load_seq(
        load.dataset.read(resource.name), *events_df.drop("batch_no").columns
    )


def small_load_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each run's events, then compact the completed runs into one partition.

    Returns each run's row count and the number of runs in its partition.
    """
    load = load_batches(Resource("db_events"), read_table(spark, sf_dir, "db_events"))
    events_table = load.dataset.table("db_events")
    pack_runs(events_table, load.state.open())
    counts_df = (
        events_table.read_with_parts()
        .groupBy(col(LOAD_SEQ).alias("load_seq"), PARTITION_COLUMN)
        .count()
    )
    return counts_df.selectExpr(
        "load_seq",
        "count AS row_count",
        f"count(*) OVER (PARTITION BY {PARTITION_COLUMN}) AS runs_together",
    )


def write_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully refresh the customer table on each run, so that only the latest snapshot remains."""
    customers_df = read_table(spark, sf_dir, "db_customers")
    load = load_batches(Resource("db_customers", "replace"), customers_df)
    return with_load_seq(
        load.dataset.read("db_customers"), *customers_df.drop("batch_no").columns
    )


def _load_shop_batches(load: Load, sf_dir: str, extra_sources: Sources) -> None:
    source_dfs = {
        resource: read_table(load.dataset.spark, sf_dir, resource.name)
        for resource in _SHOP_RESOURCES
    }
    for batch_no in get_run_numbers(*source_dfs.values()):
        batch_sources = {
            resource: select_batch(df, batch_no) for resource, df in source_dfs.items()
        }
        load.run({**batch_sources, **extra_sources}, batch_no).raise_if_failed()


def write_per_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load four tables together: orders are merged, customers replaced, events appended and stock skipped."""
    load = create_load(spark, "shop", disposition="append")
    _load_shop_batches(
        load,
        sf_dir,
        {
            Resource("db_stock", "skip"): lambda bound: read_table(
                spark, sf_dir, "db_stock"
            )
        },
    )
    return collect_record_ids(load.dataset)


def lakehouse_catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commit a merge, a replace and an append per run to catalog tables, and report each commit's row counts.

    If `spark.headrace.catalog` names an Iceberg catalog, each commit creates a snapshot in that catalog.
    Otherwise, each commit points the session catalog table at new Parquet files.
    """
    load = Load.into(
        Warehouse.temporary(spark, spark.conf.get(CATALOG_CONFIG_KEY, None)), "shop"
    )
    _load_shop_batches(load, sf_dir, {})

    def summarize_commits(resource: Resource) -> DataFrame:
        current_counts_df = (
            load.dataset.read(resource.name)
            .groupBy(col(LOAD_SEQ).alias("load_seq"))
            .count()
        )
        return (
            load.dataset.read(LEDGER)
            .join(current_counts_df, "load_seq", "left")
            .selectExpr(
                "load_seq",
                f"'{resource.disposition or load.disposition}' AS operation",
                f"table_rows['{resource.name}'] AS rows_committed",
                "coalesce(count, 0) AS rows_still_current",
            )
        )

    return labelled(
        "table_name",
        {resource.name: summarize_commits(resource) for resource in _SHOP_RESOURCES},
    )


def evolve_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append meter records whose schema drifts between runs.

    New fields are added as columns and integers are widened to doubles. Any other type change rejects the entire
    run, and the ledger records the conflicting column.
    """
    load = create_load(spark, "metering")
    resource = Resource("meters", content=replace(PAYLOADS, nested=False))
    for batch_no, batch_df in iter_batches(read_api_records(spark, sf_dir, "meters")):
        report = load.run({resource: batch_df}, batch_no)
        if report.error_type != SchemaConflict.__name__:
            report.raise_if_failed()
    meters_df = load.dataset.read(resource.name)
    output_cols = [
        _try_cast_column(meters_df, name, data_type).alias(name)
        for name, data_type in _METER_COLUMNS.items()
    ]
    return meters_df.select("record_id", col(LOAD_SEQ).alias("load_seq"), *output_cols)


def _try_cast_column(table: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column to the type consumers expect, yielding null if it is missing or a value does not fit that type."""
    source_type = dict(table.dtypes).get(name)
    if source_type == target_type:
        return col(name)
    if {source_type, target_type} != {"bigint", "double"}:
        return lit(None).cast(target_type)
    cast_col = col(name).try_cast(target_type)
    return (
        cast_col
        if target_type == "double"
        else when(cast_col.cast(source_type) == col(name), cast_col)
    )
