"""Jobs that load a shop database. A series of runs is given as a mapping of run number to connection string."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.columns import quoted, sql_text
from headrace.jobs.inputs import KEY_RANGE, SERIES_START
from headrace.jobs.outputs import labelled, collect_record_ids, with_load_seq
from headrace.operators.audits import summarize_columns
from headrace.plans.connectors import Connectors
from headrace.plans.definition import Definition, Settings
from headrace.plans.worker import Worker
from headrace.storage.dataset import Dataset, Warehouse
from headrace.storage.tables import LOAD_SEQ

type Runs = Mapping[int, str]

_INCREMENTAL_ORDERS_CONFIG = {
    "name": "db_orders",
    "incremental": {
        "cursor_path": "updated_at",
        "initial_value": SERIES_START.isoformat(),
    },
    "primary_key": "order_id",
    "order_by": "row_version",
    "split_column": "row_version",
    "key_range": KEY_RANGE,
}
_INCREMENTAL_EVENTS_CONFIG = {
    "name": "db_events",
    "incremental": {"cursor_path": "event_id"},
    "split_column": "event_id",
}


def _run_loads(
    spark: SparkSession,
    runs: Runs,
    config: Settings,
    disposition: str = Definition.disposition,
    connectors: Connectors = Connectors(),
) -> Dataset:
    worker = Worker(Warehouse.temporary(spark), connectors)
    for load_seq, connection_string in runs.items():
        credentials = {"connection_string": connection_string}
        definition = Definition(
            "shop", "raw_shop", "sql_database", config, credentials, disposition
        )
        worker.run(definition, load_seq).raise_if_failed()
    return worker.warehouse.dataset("raw_shop")


def _load_orders_incrementally(
    spark: SparkSession, runs: Runs, disposition: str, *columns: str
) -> DataFrame:
    orders = _run_loads(
        spark, runs, {"tables_config": [_INCREMENTAL_ORDERS_CONFIG]}, disposition
    ).read("db_orders")
    return with_load_seq(orders, "order_id", "row_version", *columns, "updated_at")


def copy_orders(spark: SparkSession, connection_string: str) -> DataFrame:
    """Run a full load of the orders table only."""
    orders = _run_loads(spark, {1: connection_string}, {"tables": ["db_orders"]}).read(
        "db_orders"
    )
    return orders.withColumnRenamed(LOAD_SEQ, "load_seq")


def mirror_database(
    spark: SparkSession, connection_string: str, connectors: Connectors = Connectors()
) -> DataFrame:
    """Run a full refresh of every table in the database and return a summary of the written columns."""
    dataset = _run_loads(spark, {1: connection_string}, {}, "replace", connectors)
    summaries = {
        name: summarize_columns(dataset.read(name).drop(LOAD_SEQ))
        for name in dataset.table_names()
    }
    return labelled("table_name", summaries)


def append_with_per_table_config(spark: SparkSession, runs: Runs) -> DataFrame:
    """Append orders and events incrementally, and customers in full. `tables_config` overrides `tables`."""
    config = {
        "tables": ["db_stock"],
        "tables_config": [
            _INCREMENTAL_ORDERS_CONFIG,
            _INCREMENTAL_EVENTS_CONFIG,
            {"name": "db_customers"},
        ],
    }
    return collect_record_ids(_run_loads(spark, runs, config))


def append_new_orders(spark: SparkSession, runs: Runs) -> DataFrame:
    """Append the order writes that earlier runs have not loaded."""
    return _load_orders_incrementally(
        spark, runs, "append", "customer_id", "status", "amount"
    )


def merge_new_orders(spark: SparkSession, runs: Runs) -> DataFrame:
    """Incrementally merge orders from the database into a current-state table."""
    return _load_orders_incrementally(
        spark,
        runs,
        "merge",
        "customer_id",
        "status",
        "amount",
        "currency",
        "note",
        "created_at",
    )


def replace_with_new_orders(spark: SparkSession, runs: Runs) -> DataFrame:
    """Overwrite the orders table on each run, keeping only the last run's new writes."""
    return _load_orders_incrementally(spark, runs, "replace", "status", "amount")


def merge_by_declared_keys(
    spark: SparkSession, runs: Runs, connectors: Connectors = Connectors()
) -> DataFrame:
    """Merge customers, stock and events on the primary keys declared in the database, and return the stored rows.

    A table without a primary key is matched on all columns, so re-reading a row never duplicates it. In the result,
    `record_id` is each table's first column, and columns missing from a table are null.
    """
    dataset = _run_loads(
        spark,
        runs,
        {"tables": ["db_customers", "db_stock", "db_events"]},
        "merge",
        connectors,
    )

    def read_with_identifiers(name: str) -> DataFrame:
        df = dataset.read(name)
        return df.selectExpr(
            f"{sql_text(name)} AS table_name",
            f"{quoted(df.columns[0])} AS record_id",
            "*",
        )

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_with_identifiers, dataset.table_names()),
    )
    value_columns = (
        "depot_id",
        "on_hand",
        "tier",
        "field_name",
        "old_value",
        "new_value",
        "logged_at",
    )
    return with_load_seq(combined_df, "table_name", "record_id", *value_columns)
