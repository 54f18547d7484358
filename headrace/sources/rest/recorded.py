"""Replay an API from a table of recorded HTTP exchanges, such as a gateway log or an earlier crawl.

Pagination is resolved by joining on a few bytes of metadata per page. Response bodies are not shuffled until it is
known which of them belong to a complete collection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from hashlib import sha256
from operator import and_
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    sha2,
    size,
    try_subtract,
    try_url_decode,
    when,
)

from headrace.functions import urls
from headrace.operators.chains import follow_chains
from headrace.operators.joins import join_skewed
from headrace.operators.merge import top_row_sql
from headrace.sources.rest import pages
from headrace.sources.rest.client import Client, Connection
from headrace.sources.rest.endpoint import Endpoint
from headrace.sources.rest.pages import COLLECTION_KEY, FetchResult
from headrace.storage.scratch import materialize


@dataclass(frozen=True)
class RecordedApi:
    """Replays an API from recorded HTTP exchanges.

    `exchanges` has one row per attempt, with the columns `response_id`, `batch_no`, `resource`, `url`,
    `status_code`, `link_header` and `body`, and an optional `request_headers` map.

    Each batch is an independent recording in which the last attempt for a URL is its final response. If `client` is
    set, an exchange matches only requests with the same credentials: the API key in the query string and every
    recorded header.
    """

    exchanges: DataFrame
    page_param: str = "page"
    client: Client | None = None

    def fetch(
        self,
        endpoint: Endpoint,
        slices: DataFrame | None = None,
        also: Sequence[str] = (),
    ) -> FetchResult:
        """Read one collection per row of `slices`, from the endpoint's resource and any resources listed in `also`.

        All of the resources must use the same pagination. Without slices, every recorded first page that matches the
        endpoint's parameters starts a collection. For linked pages, a first page is a URL without `page_param`.
        """
        exchanges = self.exchanges.filter(col("resource").isin(endpoint.name, *also))
        start_urls = (
            None
            if slices is None
            else slices.select(endpoint.start_url(slices).alias("url")).distinct()
        )
        responses = _get_final_responses(
            self._as_client(exchanges, endpoint) if self.client else exchanges, endpoint
        )
        for name in map(
            quote_plus, self.client.credentials.query if self.client else ()
        ):
            redacted_urls = {
                column: urls.remove_query_param(col(column), name)
                for column in ("url", "next_url")
            }
            responses = responses.withColumns(redacted_urls)
        responses = materialize(self._with_starts(responses, endpoint, start_urls))
        resolved_pages = (
            _resolve_numbered_pages(responses, endpoint)
            if endpoint.is_counted
            else _resolve_linked_pages(responses)
        )
        result = FetchResult.of(endpoint, resolved_pages)
        page_keys = result.pages.select(*COLLECTION_KEY, "page_no", "response_id")
        bodies = exchanges.select("batch_no", "response_id", "body")
        return replace(
            result, pages=bodies.join(page_keys, ["batch_no", "response_id"])
        )

    def _as_client(self, exchanges: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Drop exchanges with a different API key in the query, and set status 401 on those with mismatched headers.

        Values are compared by hash to keep secrets out of the query plan.
        """

        def matches_secret(value: Column, secret: str) -> Column:
            return sha2(value, 256) == sha256(secret.encode()).hexdigest()

        for name, api_key in self.client.credentials.query.items():
            recorded_key = try_url_decode(
                urls.get_query_param(col("url"), quote_plus(name))
            )
            exchanges = exchanges.filter(matches_secret(recorded_key, api_key))
        if "request_headers" not in exchanges.columns:
            return exchanges
        client_headers = Connection(self.client, endpoint.url).headers_for(endpoint.url)
        matches = (
            matches_secret(col("request_headers")[name], value)
            for name, value in client_headers.items()
        )
        is_unauthorized = sum(
            match.eqNullSafe(True).cast("int") for match in matches
        ) < size("request_headers")
        return exchanges.withColumn(
            "status_code", when(is_unauthorized, 401).otherwise(col("status_code"))
        )

    def _with_starts(
        self, responses: DataFrame, endpoint: Endpoint, start_urls: DataFrame | None
    ) -> DataFrame:
        """Flag each collection's first page with `is_start`. A start URL found in no batch counts as a missing page."""
        if start_urls is None:
            conditions = [
                urls.has_query_param(col("url"), pair)
                for pair in endpoint.first_query()
            ]
            is_first = (
                lit(endpoint.is_counted)
                | urls.get_query_param(col("url"), self.page_param).isNull()
            )
            return responses.withColumn("is_start", reduce(and_, conditions, is_first))
        joined = responses.join(
            start_urls.withColumn("is_start", lit(True)), "url", "full_outer"
        )
        missing_page_cols = {
            "problem": expr("IF(response_id IS NULL, 'missing_page', problem)"),
            "response_id": expr(
                "coalesce(response_id, xxhash64(url) | shiftleft(1L, 63))"
            ),
        }
        return joined.withColumns(missing_page_cols).fillna(
            {"is_start": False, "batch_no": 0, "attempts": 1}
        )


def _get_final_responses(exchanges: DataFrame, endpoint: Endpoint) -> DataFrame:
    next_link = (
        lit(None).cast("string") if endpoint.is_counted else endpoint.paging.reference()
    )
    last_attempt = top_row_sql(
        ["response_id", "problem", "item_count", "total", "reference"], ["response_id"]
    )
    return (
        pages.validate_responses(exchanges, endpoint, reference=next_link)
        .groupBy("batch_no", "url")
        .agg(expr(f"{last_attempt} AS answer"), expr("count(*) AS attempts"))
        .selectExpr("batch_no", "url", "answer.*", "attempts")
        .withColumn(
            "next_url",
            when(isnull("problem"), expr(urls.resolve_url_sql("url", "reference"))),
        )
        .drop("reference")
    )


def _resolve_linked_pages(responses: DataFrame) -> DataFrame:
    # Last pages join on their own URL to avoid skew: null join keys would all be shuffled to one task.
    targets = responses.selectExpr(
        "batch_no", "url AS target_url", "response_id AS target"
    )
    linked = (
        responses.selectExpr("*", "coalesce(next_url, url) AS target_url")
        .join(targets, ["batch_no", "target_url"], "left")
        .selectExpr(*responses.columns, "IF(next_url IS NULL, NULL, target) AS next")
    )
    chains = follow_chains(linked.selectExpr("response_id AS node", "next", "is_start"))
    ending = "CASE WHEN next_url IS NULL THEN 'complete' WHEN next IS NULL THEN 'missing_page' ELSE 'cycle' END"
    page_positions = chains.selectExpr(
        "start", "node AS response_id", "CAST(position AS INT) AS page_no"
    )
    resolved_pages = page_positions.join(
        linked.selectExpr("*", f"{ending} AS ending"), "response_id"
    )
    return join_skewed(
        resolved_pages,
        responses.selectExpr("response_id AS start", "url AS start_url"),
        ["start"],
    )


def _resolve_numbered_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Derive `page_no` and `start_url`. Dropping a first page that lacks `is_start` excludes its whole collection."""
    paginator = endpoint.paging
    raw_value = urls.get_query_param(col("url"), paginator.param)
    parsed_value = raw_value.try_cast("bigint")
    relative_offset = when(
        parsed_value.cast("string") == raw_value,
        try_subtract(parsed_value, lit(paginator.first)),
    )
    return (
        responses.withColumn("past_first", relative_offset)
        .withColumn("page_no", expr(f"past_first DIV {paginator.step}"))
        .filter(
            f"(past_first > 0 OR is_start) AND past_first = page_no * {paginator.step}"
        )
        .withColumn(
            "start_url",
            urls.replace_query_param(col("url"), paginator.param, paginator.first),
        )
    )
