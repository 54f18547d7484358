"""Read a live API from the executors.

Collections are fetched in parallel. Linked pages must be fetched sequentially, while numbered pages are further
split into page ranges. Responses are written to shared storage as they arrive and evaluated from there, so neither a
downstream step nor executor loss repeats the requests of a completed task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.session import get_parallelism
from headrace.sources.rest import pages
from headrace.sources.rest.client import Client, Connection
from headrace.sources.rest.endpoint import Endpoint
from headrace.sources.rest.pages import FetchResult
from headrace.sources.rest.paging import get_body_value
from headrace.storage.scratch import materialize_with_metrics

PAGES_PER_RANGE = 16

_PAGES_PER_BATCH = 64

# A chain of linked pages must be fetched by one task. Above this length, repartition before exploding its items.
_LONG_CHAIN_PAGES = 500


class _PageResult(NamedTuple):
    """A fetched page. `ending` is the collection's outcome if this is its last page."""

    start_url: str
    page_no: int
    status_code: int | None
    body: str | None
    attempts: int
    ending: str | None


_PAGE_RESULT_SCHEMA = pa.schema(
    zip(_PageResult._fields, ("string", "int64", "int32", "string", "int64", "string"))
)


@dataclass(frozen=True)
class LiveApi:
    """Fetches one collection per row of `slices`, a DataFrame whose columns are request parameters.

    Without slices there is a single collection. If it is incomplete there is nothing to load, so an error is raised.
    `max_connections` limits the number of concurrent requests per endpoint.
    """

    spark: SparkSession
    client: Client = field(default_factory=Client)
    max_connections: int = 8

    def fetch(self, endpoint: Endpoint, slices: DataFrame | None = None) -> FetchResult:
        collections = (
            self.spark.range(1, numPartitions=1).select() if slices is None else slices
        )
        start_urls = collections.select(
            endpoint.start_url(collections).alias("start_url")
        )
        if endpoint.is_counted:
            responses = self._fetch_counted(start_urls, endpoint)
        else:
            responses, max_depth = self._request(
                start_urls, endpoint, _fetch_linked_pages
            )
            if max_depth > _LONG_CHAIN_PAGES:
                responses = responses.repartition(
                    get_parallelism(self.spark), "start_url", "page_no"
                )
        result = FetchResult.of(
            endpoint, responses.selectExpr("*", "page_no AS response_id")
        )
        if slices is None:
            result.raise_if_broken()
        return result

    def _fetch_counted(self, start_urls: DataFrame, endpoint: Endpoint) -> DataFrame:
        """Fetch numbered pages in rounds, multiplying the page limit by `PAGES_PER_RANGE` each round.

        The reported total may be missing or far too high. Each page range stops at its first empty page, so a round
        wastes fewer requests than the collection has non-empty pages.
        """
        responses, max_depth = self._request(
            start_urls.selectExpr("start_url", "0 AS first_page"),
            endpoint,
            _fetch_page_range,
        )
        page_limit = PAGES_PER_RANGE
        while max_depth == page_limit:
            progress = pages.get_numbered_page_progress(responses, endpoint.paging.step)
            unfinished = progress.where(
                f"NOT has_failed AND coalesce(last_page >= {page_limit}, true)"
            )
            range_starts = f"sequence({page_limit}L, least(last_page, {page_limit * PAGES_PER_RANGE - 1}L), {PAGES_PER_RANGE})"
            page_ranges = unfinished.selectExpr(
                "start_url", f"explode({range_starts}) AS first_page"
            )
            new_responses, max_depth = self._request(
                page_ranges, endpoint, _fetch_page_range
            )
            responses = responses.unionByName(new_responses)
            page_limit = page_limit * PAGES_PER_RANGE
        return responses

    def _request(
        self, requests: DataFrame, endpoint: Endpoint, read: Callable
    ) -> tuple[DataFrame, int]:
        """Call `read` once per distinct row of `requests`.

        Return the validated responses and the 1-based position of the deepest non-empty page, or 0 if there is none.
        """
        distinct_requests = requests.repartition(
            self.max_connections, *requests.columns
        ).distinct()
        fetch_partition = partial(_fetch_page_batches, read, self.client, endpoint)
        responses = distinct_requests.mapInArrow(
            fetch_partition, from_arrow_schema(_PAGE_RESULT_SCHEMA)
        ).selectExpr("*", "0 AS batch_no")
        max_depth_expr = "coalesce(max(IF(item_count > 0, page_no + 1, 0)), 0)"
        validated, metrics = materialize_with_metrics(
            pages.validate_responses(responses, endpoint), longest=max_depth_expr
        )
        return validated, metrics["longest"]


def _fetch_page_batches(
    read: Callable[..., Iterator[_PageResult]],
    client: Client,
    endpoint: Endpoint,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    connection = Connection(client, endpoint.url)
    requests = (request for batch in batches for request in batch.to_pylist())
    page_results = (
        page for request in requests for page in read(connection, endpoint, **request)
    )
    for chunk in batched(page_results, _PAGES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_PAGE_RESULT_SCHEMA)


def _fetch_linked_pages(
    connection: Connection, endpoint: Endpoint, start_url: str
) -> Iterator[_PageResult]:
    url, visited = start_url, set()
    while url and url not in visited:
        page_no = len(visited)
        visited.add(url)
        response, attempts = connection.get(url)
        url = (
            endpoint.paging.next_url(url, response) if response.status == 200 else None
        )
        yield _PageResult(
            start_url,
            page_no,
            response.status,
            response.text,
            attempts,
            "cycle" if url else "complete",
        )


def _fetch_page_range(
    connection: Connection, endpoint: Endpoint, start_url: str, first_page: int
) -> Iterator[_PageResult]:
    paginator, total = endpoint.paging, None
    for page_no in range(first_page, first_page + PAGES_PER_RANGE):
        response, attempts = connection.get(paginator.page_url(start_url, page_no))
        yield _PageResult(
            start_url, page_no, response.status, response.text, attempts, None
        )
        if page_no == 0 and paginator.total_path:
            total = get_body_value(response, paginator.total_path)
        reached_total = type(total) is int and (page_no + 1) * paginator.step >= total
        if (
            response.status != 200
            or reached_total
            or not endpoint.has_records(response)
        ):
            return
