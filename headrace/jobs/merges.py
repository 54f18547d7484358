"""Jobs that maintain current-state and history tables by merging on a key."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from headrace.jobs.inputs import (
    CUSTOMER_VALUE_COLUMNS,
    DECLARED_KEY_PAYLOADS,
    KEY_RANGE,
    ORDERS,
    INCREMENTAL_ORDERS,
    STOCK,
    read_api_records,
    iter_batches,
    read_table,
)
from headrace.jobs.outputs import (
    load_batches,
    create_load,
    write_result_table,
    with_load_seq,
)
from headrace.operators.cursor import Cursor, filter_before
from headrace.operators.history import VALID_FROM_COL, VALID_TO_COL
from headrace.operators.inference import SEPARATOR
from headrace.operators.merge import compact_log
from headrace.operators.normalize import nest_children, with_child_count
from headrace.operators.snapshots import diff_snapshots
from headrace.plans.repair import RESTORED, backfill, rollback_run
from headrace.plans.resource import Resource
from headrace.sources.extract import Extract
from headrace.storage.scratch import materialize
from headrace.storage.tables import LOAD_SEQ

_VALIDITY_COLUMNS = (f"{VALID_FROM_COL} AS valid_from", f"{VALID_TO_COL} AS valid_to")
_CUSTOMERS = Resource("db_customers", "merge", ("customer_id",), key_range=KEY_RANGE)

_TICKET_FIELD_TYPES = {
    "subject": "text",
    "status": "text",
    "tags[]": "text",
    "comments[].author": "text",
    "comments[].body": "text",
    "comments[].files[].name": "text",
    "comments[].files[].bytes": "bigint",
}
_VENDOR_FIELD_TYPES = {
    "name": "text",
    "billing.terms_days": "bigint",
    "billing.address.city": "text",
    "billing.address.country": "text",
    "billing.emails[]": "text",
    "contacts[].role": "text",
    "contacts[].phones[]": "text",
}


def _merge_batches(resource: Resource, table: DataFrame) -> DataFrame:
    return load_batches(replace(resource, disposition="merge"), table).dataset.read(
        resource.name
    )


def _build_id_merge_resource(
    name: str, types: dict[str, str], strategy: str
) -> Resource:
    """Build a resource that merges API records on their integer `id`, in fetch order."""
    return Resource(
        name,
        disposition="merge",
        primary_key=("id",),
        strategy=strategy,
        order_by=("record_id",),
        key_range=KEY_RANGE,
        content=replace(DECLARED_KEY_PAYLOADS, types={"id": "bigint", **types}),
        mixed_as_text=True,
    )


def merge_delete_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each run's orders by primary key. The run's latest row per order always replaces the stored row."""
    orders = _merge_batches(ORDERS, read_table(spark, sf_dir, "db_orders"))
    return with_load_seq(
        orders,
        "order_id",
        "row_version",
        "customer_id",
        "status",
        "amount",
        "note",
        "updated_at",
    )


def latest_event_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest event per user and event type over two runs, with the second resuming from saved state."""
    events = read_table(spark, sf_dir, "events").select(
        "user_id", "event_type", "event_id", "ts", "value"
    )
    resource = Resource(
        "latest_events",
        disposition="merge",
        primary_key=("user_id", "event_type"),
        cursor=Cursor("ts", "2024-01-25"),
        order_by=("event_id", "value"),
        key_range=KEY_RANGE,
    )
    load = create_load(spark, "activity")
    load.write({resource: filter_before(events, "ts", "2024-01-28")})
    load.write({resource: events})
    return with_load_seq(load.dataset.read(resource.name), *events.columns)


def merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert contact patches in order. Fields in a patch overwrite stored values; absent fields are left unchanged."""
    types = {"email": "text", "company": "text", "plan": "text", "seats": "bigint"}
    contacts = _merge_batches(
        _build_id_merge_resource("contacts", types, "upsert"),
        read_api_records(spark, sf_dir, "contacts"),
    )
    return with_load_seq(contacts, "id", *types)


def merge_nested_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert nested vendor patches: objects merge by key, null clears all nested fields, and arrays are replaced.

    Returns each vendor with the values of its child rows concatenated in order.
    """
    resource = replace(
        _build_id_merge_resource("vendors", _VENDOR_FIELD_TYPES, "upsert"),
        order_by=("patch_id",),
    )
    dataset = load_batches(resource, read_table(spark, sf_dir, "api_patches")).dataset
    array_fields = {
        "emails": ("billing__emails", "value"),
        "roles": ("contacts", "role"),
        "phones": ("contacts__phones", "value"),
    }
    vendors = dataset.read("vendors")
    for name, (table, column) in array_fields.items():
        vendors = nest_children(vendors, dataset.read(f"vendors__{table}"), name)
        vendors = vendors.withColumn(name, array_join(f"{name}.{column}", "|", "?"))
    scalar_columns = (
        path.replace(".", SEPARATOR) for path in _VENDOR_FIELD_TYPES if "[]" not in path
    )
    return with_load_seq(vendors, "id", *scalar_columns, *array_fields)


def merge_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build SCD2 customer history from full snapshots, closing the versions of changed or deleted customers."""
    history = _merge_batches(
        replace(_CUSTOMERS, strategy="scd2"), read_table(spark, sf_dir, "db_customers")
    )
    return history.selectExpr(
        "customer_id", *_VALIDITY_COLUMNS, *CUSTOMER_VALUE_COLUMNS
    )


def merge_scd2_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build SCD2 stock history from batches of changed rows only, so a key missing from a batch stays open."""
    history = _merge_batches(
        replace(STOCK, strategy="scd2", partial=True),
        read_table(spark, sf_dir, "db_stock"),
    )
    return history.selectExpr(
        "product_id",
        "depot_id",
        *_VALIDITY_COLUMNS,
        "on_hand",
        "unit_cost",
        "counted_on",
    )


def snapshot_sync_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync customers by merging only snapshot diffs, including deletes, so `load_seq` shows each row's last change."""
    changes = diff_snapshots(
        read_table(spark, sf_dir, "db_customers"),
        ["customer_id"],
        CUSTOMER_VALUE_COLUMNS,
    )
    change_feed = materialize(
        changes.selectExpr(
            "batch_no", "customer_id", "after.*", "change = 'delete' AS is_deleted"
        )
    )
    return with_load_seq(
        _merge_batches(replace(_CUSTOMERS, delete_flag="is_deleted"), change_feed),
        "customer_id",
        *CUSTOMER_VALUE_COLUMNS,
    )


def merge_child_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge nested tickets, where a new version replaces all of its tags, comments and files. Returns the comments."""
    load = load_batches(
        _build_id_merge_resource("tickets", _TICKET_FIELD_TYPES, "delete-insert"),
        read_api_records(spark, sf_dir, "tickets"),
    )
    comments = load.dataset.read("tickets__comments")
    files = load.dataset.read("tickets__comments__files")
    lineage_columns = (
        "_root_id AS id",
        "_pos_0 AS item_no",
        "_root_record_id AS record_id",
    )
    return with_load_seq(
        with_child_count(comments, files, "file_count"),
        *lineage_columns,
        "author",
        "body",
        "file_count",
    )


def nested_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build SCD2 history of nested tickets, with child rows per version. A change at any depth opens a new version."""
    resource = replace(
        _build_id_merge_resource("tickets", _TICKET_FIELD_TYPES, "scd2"), partial=True
    )
    dataset = load_batches(resource, read_api_records(spark, sf_dir, "tickets")).dataset
    versions = dataset.read("tickets").selectExpr(
        "id", *_VALIDITY_COLUMNS, "record_id", "status"
    )
    return with_child_count(
        versions, dataset.read("tickets__comments"), "comment_count"
    )


def lookback_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge orders with a 48-hour lookback window to catch late commits. Older rows never overwrite newer ones."""
    cursor = Cursor("updated_at", lookback=timedelta(hours=48))
    resource = replace(INCREMENTAL_ORDERS, strategy="keep-newest", cursor=cursor)
    orders = _merge_batches(resource, read_table(spark, sf_dir, "db_orders"))
    return with_load_seq(
        orders, "order_id", "row_version", "status", "amount", "updated_at"
    )


def backfill_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load orders incrementally from mid-January, then backfill earlier date ranges, newest first."""
    orders = Extract(read_table(spark, sf_dir, "db_orders").drop("batch_no"))
    resource = replace(
        INCREMENTAL_ORDERS,
        disposition="merge",
        cursor=Cursor("updated_at", "2024-01-15"),
    )
    load = create_load(spark, "shop")
    load.write({resource: orders})
    backfill(
        load,
        resource,
        orders,
        [
            ("2024-01-08", "2024-01-15"),
            ("2024-01-01", "2024-01-08"),
            (None, "2024-01-01"),
        ],
    )
    return with_load_seq(
        load.dataset.read(resource.name), "order_id", "row_version", "updated_at"
    )


def append_log_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the append-only log of order writes into a table with the latest row per order."""
    columns = (
        "order_id",
        "row_version",
        "customer_id",
        "status",
        "amount",
        "updated_at",
    )
    order_log = read_table(spark, sf_dir, "db_orders").selectExpr(
        *columns, "CAST(batch_no AS BIGINT) AS load_seq"
    )
    return write_result_table(
        compact_log(
            order_log,
            ["order_id"],
            "row_version",
            ["updated_at", "row_version", "-load_seq"],
        ),
        "orders",
    )


def load_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stock into a raw and a current-state table, then roll back run 2 and restore the rows it overwrote."""
    raw_resource = Resource("db_stock_raw", "append")
    current_resource = replace(STOCK, disposition="merge")
    stock = read_table(spark, sf_dir, "db_stock")
    load = create_load(spark, "depots")
    for batch_no, batch_df in iter_batches(stock):
        load.write({raw_resource: batch_df, current_resource: batch_df}, batch_no)
    rollback_run(load, 2, raw_resource, current_resource)
    audit_columns = (f"{LOAD_SEQ} AS load_seq", f"{RESTORED} IS TRUE AS restored")
    return load.dataset.read(current_resource.name).selectExpr(
        *stock.drop("batch_no").columns, *audit_columns
    )
