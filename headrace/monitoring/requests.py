"""API reliability metrics computed from recorded HTTP exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, min_by

from headrace.functions.documents import typed_field_sql
from headrace.operators.normalize import DOC_COL
from headrace.sources.rest.pages import COLLECTION_KEY, FetchResult

_FIRST_FAILURE_SQL = """
    CASE WHEN first_status = 200 THEN 'none'
         WHEN first_status IS NULL THEN 'timeout'
         WHEN first_status = 429 THEN 'throttled'
         WHEN first_status IN (401, 403) THEN 'denied'
         WHEN first_status >= 500 THEN 'server_error'
         ELSE 'other' END
"""


def summarize_retries(exchanges: DataFrame) -> DataFrame:
    """Count requests, attempts and eventual successes per batch, resource and `first_failure` category."""
    requests = exchanges.groupBy("batch_no", "resource", "url").agg(
        count("*").alias("attempts"),
        min_by("status_code", "response_id").alias("first_status"),
        max_by("status_code", "response_id").alias("last_status"),
    )
    return requests.groupBy(
        "batch_no", "resource", expr(_FIRST_FAILURE_SQL).alias("first_failure")
    ).agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.max("attempts").alias("most_attempts"),
        count_if(col("last_status") == 200).alias("answered"),
    )


def find_page_overlaps(fetch_result: FetchResult, id_path: str) -> DataFrame:
    """Find complete collections with duplicate integer IDs, and count the IDs that appear on multiple pages.

    An item on two pages means the collection shifted during pagination, so another item may have been
    skipped.
    """
    item_id = expr(typed_field_sql(DOC_COL, id_path, "bigint")).alias("id")
    id_counts = (
        fetch_result.items()
        .groupBy(*COLLECTION_KEY, item_id)
        .agg(
            count("*").alias("copies"),
            (F.min("page_no") < F.max("page_no")).alias("spans_pages"),
        )
        .filter("id IS NOT NULL")
    )
    return (
        id_counts.groupBy(*COLLECTION_KEY)
        .agg(
            count("*").alias("ids"),
            F.sum(col("copies") - 1).alias("extra_items"),
            count_if("spans_pages").alias("ids_on_several_pages"),
        )
        .filter("extra_items > 0")
    )
