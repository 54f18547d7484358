"""Jobs that run REST API definitions with various pagination styles and parameters against recorded HTTP exchanges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from headrace.jobs.inputs import read_table, get_run_numbers
from headrace.jobs.outputs import labelled, with_load_seq
from headrace.operators.feeds import FEED_COL, FEED_WATERMARK_COL
from headrace.operators.shapes import NO_KEYS
from headrace.plans.connectors import Connectors
from headrace.plans.definition import Definition, Settings
from headrace.plans.worker import Worker
from headrace.sources.rest.client import Client
from headrace.sources.rest.endpoint import SLICE_URL
from headrace.sources.rest.recorded import RecordedApi
from headrace.storage.dataset import Dataset, Warehouse
from headrace.storage.tables import LOAD_SEQ

# Host and API key used in the sample recordings. Both are fake.
_BASE_URL = "https://api.velmora.example/v1"
_QUERY_API_KEY_AUTH = {
    "auth": {
        "type": "api_key",
        "name": "api_key",
        "api_key": "fake-9d8e7f",
        "location": "query",
    }
}

_BATCH_NO_SQL = f"CAST({LOAD_SEQ} AS INT) AS batch_no"
_POSITION_COLUMNS = ("_page_no AS page_no", "_item_no AS item_no")


def _build_resource_config(
    name: str, columns: Mapping[str, str], **settings
) -> Settings:
    return {
        "name": name,
        "endpoint": f"/{name}",
        "columns": columns,
        "inferred_keys": NO_KEYS,
        **settings,
    }


def _load_recorded_batches(
    spark: SparkSession,
    sf_dir: str,
    entries: list[Settings],
    page_param: str = "page",
    login: Settings | None = None,
) -> Dataset:
    """Run one definition against each recorded batch in order."""
    definition = Definition(
        "feeds",
        "feeds",
        "rest_api",
        {"base_url": _BASE_URL, "resources": entries},
        login or {},
    )
    exchanges = read_table(spark, sf_dir, "api_feeds").filter(
        col("resource").isin([entry["name"] for entry in entries])
    )
    warehouse = Warehouse.temporary(spark)
    for batch_no in get_run_numbers(exchanges):
        connectors = _build_replay_connectors(
            exchanges.filter(f"batch_no = {batch_no}"), page_param
        )
        Worker(warehouse, connectors).run(definition, batch_no).raise_if_failed()
    return warehouse.dataset(definition.dataset_name)


def _build_replay_connectors(recording: DataFrame, page_param: str) -> Connectors:
    """Build connectors that replay `recording`. The feed table used for `slices` is also derived from it."""
    feed_urls = recording.filter("contains(url, '&since=')").select(
        substring_index("url", "&since=", 1).alias(SLICE_URL)
    )
    return Connectors(
        api=lambda spark, credentials: RecordedApi(
            recording, page_param, Client(credentials)
        ),
        table=lambda spark, name: feed_urls,
    )


def rest_token_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load activities, paginated by a cursor token in the body, and payouts, paginated by a link in the body."""
    columns = {"id": "bigint", "label": "text", "amount": "bigint"}
    token_paginator = {
        "type": "cursor",
        "cursor_path": "meta.next_cursor",
        "text_only": True,
    }
    paginators = {"activities": token_paginator, "payouts": "json_link"}
    entries = [
        _build_resource_config(
            name, columns, paginator=paginators[name], data_selector="data"
        )
        for name in paginators
    ]
    dataset = _load_recorded_batches(spark, sf_dir, entries, page_param="cursor")
    items = labelled("resource", {name: dataset.read(name) for name in paginators})
    return items.selectExpr(
        _BATCH_NO_SQL,
        "resource",
        "_start_url AS start_url",
        *_POSITION_COLUMNS,
        *columns,
    )


def rest_page_number_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each account's articles by page number, stopping at an empty page or the reported page count."""
    columns = {"id": "bigint", "title": "text", "price": "double"}
    paginator = {"type": "page_number", "base_page": 1, "total_path": "total_pages"}
    dataset = _load_recorded_batches(
        spark,
        sf_dir,
        [
            _build_resource_config(
                "articles", columns, paginator=paginator, data_selector="items"
            )
        ],
    )
    position_columns = (
        "_start_url AS start_url",
        "CAST(_page_no + 1 AS INT) AS page_no",
        "_item_no AS item_no",
    )
    return dataset.read("articles").selectExpr(
        _BATCH_NO_SQL, *position_columns, *columns
    )


def rest_autodetect_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load memos, auto-detecting the paginator and data selector, which vary by account."""
    columns = {"id": "bigint", "subject": "text"}
    memos = _load_recorded_batches(
        spark, sf_dir, [_build_resource_config("memos", columns)], page_param="after"
    ).read("memos")
    return memos.selectExpr(
        _BATCH_NO_SQL, "_start_url AS start_url", *_POSITION_COLUMNS, *columns
    )


def rest_dependent_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load projects, then each project's tasks as a dependent resource. The API key is sent as a query parameter."""
    columns = {"id": "bigint", "title": "text", "done": "boolean"}
    offset_options = {
        "limit": 5,
        "offset": 1,
        "limit_param": "count",
        "offset_param": "start",
        "total_path": None,
    }
    projects = _build_resource_config(
        "projects",
        {"id": "bigint", "name": "text"},
        paginator={"type": "offset", **offset_options},
    )
    tasks = _build_resource_config(
        "tasks",
        columns,
        endpoint="/projects/{id}/tasks",
        params={"id": {"type": "resolve", "resource": "projects", "field": "id"}},
        paginator="header_link",
    )
    dataset = _load_recorded_batches(
        spark,
        sf_dir,
        [{**entry, "data_selector": "$"} for entry in (projects, tasks)],
        login=_QUERY_API_KEY_AUTH,
    )
    return dataset.read("tasks").selectExpr(
        _BATCH_NO_SQL, "_parent_id AS project_id", *_POSITION_COLUMNS, *columns
    )


def rest_cursor_param_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append postings incrementally, requesting each account's feed from its own saved watermark."""
    columns = {"id": "bigint", "modified": "bigint", "amount": "bigint"}
    incremental = {
        "cursor_path": "modified",
        "initial_value": 1_704_067_200,
        "start_param": "since",
        "per_slice": True,
    }
    settings = {
        "slices": "feeds",
        "primary_key": "id",
        "paginator": "header_link",
        "data_selector": "$",
    }
    postings = _load_recorded_batches(
        spark,
        sf_dir,
        [
            _build_resource_config(
                "postings", columns, incremental=incremental, **settings
            )
        ],
    ).read("postings")
    return with_load_seq(
        postings,
        f"{FEED_COL} AS feed_url",
        f"CAST({FEED_WATERMARK_COL} AS BIGINT) AS since",
        *columns,
    )
