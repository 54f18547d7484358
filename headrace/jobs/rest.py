"""Jobs that load and audit paginated API collections from recorded HTTP responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headrace.functions.documents import typed_fields_sql
from headrace.functions.urls import get_query_param
from headrace.jobs.inputs import KEY_RANGE, SERIES_START, read_table, get_run_numbers
from headrace.jobs.outputs import create_load, with_load_seq
from headrace.monitoring.requests import find_page_overlaps, summarize_retries
from headrace.operators.cursor import Cursor
from headrace.operators.normalize import DOC_COL, with_child_count
from headrace.operators.shapes import NO_KEYS
from headrace.plans.resource import Resource
from headrace.sources.extract import Extract
from headrace.sources.rest.endpoint import Endpoint
from headrace.sources.rest.pages import ARRIVAL_ORDER, ITEM_RECORDS
from headrace.sources.rest.paging import HEADER_LINK_PAGINATOR, NumberedPaginator
from headrace.sources.rest.recorded import RecordedApi
from headrace.storage.scratch import materialize
from headrace.storage.tables import LOAD_SEQ

_USERS = Endpoint(
    "users", paging=NumberedPaginator.by_offset(limit=100), data_selector="data"
)
_INVOICES = Endpoint("invoices", paging=HEADER_LINK_PAGINATOR, data_selector="$")
_ACTIVE_PLANS = Endpoint("plans", params={"state": "active"}, data_selector="$")


def _api(spark: SparkSession, sf_dir: str) -> RecordedApi:
    return RecordedApi(read_table(spark, sf_dir, "api_pages"))


def _load_items(
    spark: SparkSession, sf_dir: str, endpoint: Endpoint, *columns: str
) -> DataFrame:
    """Load the given item columns from fully fetched collections and quarantine the incomplete collections."""
    fetch_result = _api(spark, sf_dir).fetch(endpoint)
    load = create_load(spark, "billing")
    items_df = fetch_result.items().withColumn(
        "account", get_query_param(col("start_url"), "account")
    )
    load.write(
        {
            Resource(endpoint.name): Extract(
                items_df.selectExpr("batch_no", *columns), fetch_result.rejects()
            )
        }
    )
    return load.dataset.read(endpoint.name).drop(LOAD_SEQ)


def rest_offset_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every account's users using offset/limit pagination."""
    page_offset_expr = f"page_no * {_USERS.paging.step} AS page_offset"
    field_exprs = typed_fields_sql(DOC_COL, id="bigint", name="text", active="boolean")
    return _load_items(
        spark, sf_dir, _USERS, "account", page_offset_expr, "item_no", *field_exprs
    )


def rest_link_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every account's invoices by following the next-page links in the response headers."""
    field_exprs = typed_fields_sql(
        DOC_COL, id="bigint", status="text", total_cents="bigint"
    )
    return _load_items(
        spark, sf_dir, _INVOICES, "start_url", "page_no", "item_no", *field_exprs
    )


def rest_params_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load plans filtered by the query parameter `state=active`, auto-detecting pagination from the responses."""
    field_exprs = typed_fields_sql(DOC_COL, id="bigint", title="text", price="double")
    return _load_items(spark, sf_dir, _ACTIVE_PLANS, "account", *field_exprs)


def rest_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load invoices and their line items from the watermark onward, upserting by id on each run."""
    field_types = {
        "id": "bigint",
        "status": "text",
        "total_cents": "bigint",
        "payer.country": "text",
        "updated_at": "timestamp",
        "lines[].sku": "string",
        "lines[].qty": "bigint",
    }
    resource = Resource(
        _INVOICES.name,
        disposition="merge",
        primary_key=("id",),
        cursor=Cursor("updated_at", SERIES_START),
        order_by=ARRIVAL_ORDER,
        key_range=KEY_RANGE,
        content=replace(ITEM_RECORDS, types=field_types, inferred_keys=NO_KEYS),
        mixed_as_text=True,
    )
    fetch_result = _api(spark, sf_dir).fetch(_INVOICES)
    load = create_load(spark, "billing")
    fetch_result = replace(fetch_result, pages=materialize(fetch_result.pages))
    for batch_no in get_run_numbers(fetch_result.collections):
        load.run(
            {resource: fetch_result.of_batch(batch_no).extract()}, batch_no
        ).raise_if_failed()
    columns = ("id", "status", "total_cents", "payer__country", "updated_at")
    invoices_df = load.dataset.read("invoices").select(*columns, LOAD_SEQ)
    line_counts_df = with_child_count(
        invoices_df, load.dataset.read("invoices__lines"), "line_count"
    )
    return with_load_seq(line_counts_df, *columns, "line_count")


def rest_paging_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each link-paginated collection's outcome (complete or failure reason) and its page and item counts."""
    return _api(spark, sf_dir).fetch(_INVOICES, also=[_ACTIVE_PLANS.name]).collections


def page_overlap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invoice collections that returned duplicate ids, which an append would store as duplicate rows."""
    return find_page_overlaps(_api(spark, sf_dir).fetch(_INVOICES), "id")


def api_retry_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize first-attempt failures by type and how often retries succeed, for tuning a client's retry limit."""
    return summarize_retries(read_table(spark, sf_dir, "api_pages"))
