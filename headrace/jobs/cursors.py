"""Jobs that read incrementally by cursor and persist the cursor state between runs."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.documents import typed_fields_sql, typed_field_sql
from headrace.functions.times import utc_midnight
from headrace.jobs.inputs import (
    INCREMENTAL_ORDERS,
    PAYLOADS,
    SERIES_START,
    INCREMENTAL_STOCK,
    read_api_records,
    get_batch_numbers,
    select_batch,
    iter_batches,
    read_table,
)
from headrace.jobs.outputs import labelled, load_batches, create_load, with_load_seq
from headrace.operators.cursor import Cursor, filter_since
from headrace.operators.lateness import count_keys_at_watermarks, watermarks_by_run
from headrace.operators.normalize import DOC_COL
from headrace.plans.drill import run_with_fault_injection
from headrace.plans.load import Load
from headrace.plans.repair import rebuild_checkpoint
from headrace.plans.reports import Retry, create_ledger
from headrace.plans.resource import Resource
from headrace.session import parallel_map
from headrace.storage.dataset import LEDGER, Warehouse
from headrace.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_INCREMENTAL_EVENTS = Resource("db_events", cursor=Cursor("event_id"))
_INITIAL_LOAD_CURSORS = {
    "db_orders": Cursor("updated_at", "2024-01-15T01:59:59+02:00"),
    "db_stock": Cursor("counted_on", "2024-01-15"),
    "db_events": Cursor("event_id"),
}


def cursor_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows an initial load selects with timestamp, date and integer cursors. Logs null cursor counts."""

    def select_initial_rows(name: str) -> tuple[str, DataFrame]:
        df = read_table(spark, sf_dir, name)
        cursor = _INITIAL_LOAD_CURSORS[name]
        if null_count := df.filter(f"{cursor.path} IS NULL").count():
            log.warning(
                "%s: %d rows have no %s and are left out", name, null_count, cursor.path
            )
        return name, filter_since(df, cursor.path, cursor.start).selectExpr(
            f"{df.columns[0]} AS record_id", "batch_no"
        )

    return labelled(
        "resource",
        dict(parallel_map(spark, select_initial_rows, _INITIAL_LOAD_CURSORS)),
    )


def json_cursor_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tickets an initial load selects when the cursor is a nested JSON field, compared as a timestamp."""
    cursor_expr = (
        f"{typed_field_sql(DOC_COL, 'meta.updated_at', 'timestamp')} AS cursor_at"
    )
    tickets = PAYLOADS.objects(read_api_records(spark, sf_dir, "tickets"))
    tickets = tickets.selectExpr(
        "record_id", *typed_fields_sql(DOC_COL, id="bigint"), cursor_expr
    )
    tickets, metrics = materialize_with_metrics(
        tickets, unusable="count_if(cursor_at IS NULL)"
    )
    if metrics["unusable"]:
        log.warning(
            "tickets: %d records have no readable meta.updated_at and are left out",
            metrics["unusable"],
        )
    return filter_since(tickets, "cursor_at", SERIES_START)


def cursor_high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's order and stock watermarks with the number of keys tied at each. Saves the final watermarks."""
    warehouse = Warehouse.temporary(spark)

    def compute_watermarks(resource: Resource) -> DataFrame:
        df = read_table(spark, sf_dir, resource.name)
        cursor_col = resource.cursor.path
        rebuild_checkpoint(
            warehouse.state("shop", resource.name),
            replace(resource, cursor=Cursor(cursor_col)),
            df,
        )
        return count_keys_at_watermarks(
            df, watermarks_by_run(df, cursor_col), cursor_col, resource.primary_key
        )

    orders, stock = parallel_map(
        spark, compute_watermarks, [INCREMENTAL_ORDERS, INCREMENTAL_STOCK]
    )
    return labelled(
        "resource",
        {
            "db_orders": orders,
            "db_stock": stock.withColumn("mark", utc_midnight("mark")),
        },
    )


def incremental_resume_keyless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append an audit log that has no primary key, deduplicating rows at the watermark on all columns."""
    events = read_table(spark, sf_dir, "db_events")
    load = load_batches(_INCREMENTAL_EVENTS, events)
    return with_load_seq(
        load.dataset.read("db_events"), *events.drop("batch_no").columns
    )


def load_retry_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load orders with each write disposition, injecting two failures into the last run to exercise recovery."""
    *earlier_batches, (last_batch_no, last_batch_df) = iter_batches(
        read_table(spark, sf_dir, "db_orders")
    )
    warehouse = Warehouse.temporary(spark)

    def load_with_faults(disposition: str) -> tuple[str, DataFrame]:
        load = Load.into(
            warehouse, disposition, disposition=disposition, retry=Retry(base_delay=0)
        )
        for batch_no, batch_df in earlier_batches:
            load.run({INCREMENTAL_ORDERS: batch_df}, batch_no).raise_if_failed()
        run_with_fault_injection(
            load, {INCREMENTAL_ORDERS: last_batch_df}, last_batch_no
        ).raise_if_failed()
        return disposition, with_load_seq(
            load.dataset.read("db_orders"), "order_id", "row_version", "updated_at"
        )

    return labelled(
        "disposition",
        dict(parallel_map(spark, load_with_faults, ("append", "replace", "merge"))),
    )


def state_snapshot_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append stock counts, snapshotting state after each run. The last run resumes from the snapshot alone."""
    *earlier_batches, (last_batch_no, last_batch_df) = iter_batches(
        read_table(spark, sf_dir, "db_stock")
    )
    snapshot, fresh_state = (
        Warehouse.temporary(spark).state("depots", "stock") for _ in range(2)
    )
    load = create_load(spark, "depots", snapshot=snapshot)
    for batch_no, batch_df in earlier_batches:
        load.run({INCREMENTAL_STOCK: batch_df}, batch_no).raise_if_failed()
    snapshot.copy_to(fresh_state)
    replace(load, state=fresh_state).run(
        {INCREMENTAL_STOCK: last_batch_df}, last_batch_no
    ).raise_if_failed()
    return with_load_seq(
        load.dataset.read("db_stock"), "product_id", "depot_id", "counted_on", "on_hand"
    )


def state_rebuild_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the audit log. The last run starts with no state and rebuilds its checkpoint from the target table."""
    *earlier_batches, (last_batch_no, last_batch_df) = iter_batches(
        read_table(spark, sf_dir, "db_events")
    )
    load = create_load(spark, "shop")
    for batch_no, batch_df in earlier_batches:
        load.write({_INCREMENTAL_EVENTS: batch_df}, batch_no)
    load = replace(load, state=Warehouse.temporary(spark).state("shop", "rebuilt"))
    if earlier_batches:
        rebuild_checkpoint(
            load.state, _INCREMENTAL_EVENTS, load.dataset.read("db_events")
        )
    load.write({_INCREMENTAL_EVENTS: last_batch_df}, last_batch_no)
    return with_load_seq(load.dataset.read("db_events"), *last_batch_df.columns)


def load_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audit table of a strict stock load, where a run with any null cursor fails and changes no data."""
    resource = replace(INCREMENTAL_STOCK, cursor=Cursor("counted_on", strict=True))
    stock = read_table(spark, sf_dir, "db_stock")
    load = create_load(spark, "depots")
    for batch_no in get_batch_numbers(stock):
        load.run({resource: select_batch(stock, batch_no)}, batch_no)
    ledger = load.dataset.table(LEDGER)
    create_ledger(ledger)
    watermark_expr = "CAST(marks['db_stock'] AS DATE) AS mark"
    return ledger.read().selectExpr(
        "CAST(load_seq AS INT) AS batch_no",
        "status",
        "rows_loaded",
        watermark_expr,
        "error_message",
    )
