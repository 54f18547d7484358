"""Check which collections in a DataFrame of responses are complete, and extract their items."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from headrace.errors import BrokenCollection
from headrace.functions import documents
from headrace.operators.joins import join_skewed
from headrace.operators.normalize import DOC_COL, JsonRecords
from headrace.sources.extract import Extract, to_rejects
from headrace.sources.rest.endpoint import Endpoint
from headrace.sources.rest.paging import PAGE
from headrace.storage.scratch import materialize_with_metrics

COLLECTION_KEY = ("batch_no", "start_url")

ITEM_RECORDS = JsonRecords(column="_item", link=("_start_url", "_page_no", "_item_no"))
ARRIVAL_ORDER = ("_response_id", "_item_no", "_start_url")


@dataclass(frozen=True)
class FetchResult:
    """The result of reading an endpoint.

    `collections` has one row per collection, with its `outcome` and its counts of `pages`, `items` and
    `extra_attempts`. `pages` has the `page_no`, `response_id` and `body` of every page in a complete collection.
    """

    collections: DataFrame
    pages: DataFrame
    endpoint: Endpoint
    is_complete: bool

    @classmethod
    def of(cls, endpoint: Endpoint, responses: DataFrame) -> FetchResult:
        """Compute each collection's outcome from validated responses, and keep the pages of complete collections."""
        summary = (
            _summarize_numbered_pages(responses, endpoint.paging.step)
            if endpoint.is_counted
            else _summarize_linked_pages(responses)
        )
        collections, metrics = materialize_with_metrics(
            summary, broken="count_if(outcome != 'complete')"
        )
        complete = collections.filter("outcome = 'complete'").selectExpr(
            *COLLECTION_KEY, "pages"
        )
        pages = (
            join_skewed(responses, complete, COLLECTION_KEY)
            .filter("page_no < pages")
            .drop("pages")
        )
        return cls(collections, pages, endpoint, is_complete=not metrics["broken"])

    def of_batch(self, batch_no: int) -> FetchResult:
        """Filter the result to a single recorded batch."""
        batch_filter = f"batch_no = {batch_no}"
        return replace(
            self,
            collections=self.collections.filter(batch_filter),
            pages=self.pages.filter(batch_filter),
        )

    def broken(self) -> DataFrame:
        return self.collections.filter("outcome != 'complete'")

    def raise_if_broken(self) -> None:
        if not self.is_complete and (example := self.broken().first()):
            raise BrokenCollection(
                f"{example.start_url} broke off after {example.pages} pages: {example.outcome}"
            )

    def items(self) -> DataFrame:
        """Return one row per item, with the parsed item in `DOC_COL`, its page's identifiers and its `item_no`."""
        explode_expr = (
            f"posexplode({self.endpoint.records_sql()}) AS (item_no, {DOC_COL})"
        )
        parsed = documents.with_parsed_json(self.pages, "body", PAGE)
        return parsed.selectExpr(
            *COLLECTION_KEY, "page_no", "response_id", explode_expr
        )

    def rejects(self) -> DataFrame | None:
        if self.is_complete:
            return None
        progress = "to_json(struct(batch_no, pages, items))"
        return to_rejects(
            self.broken(), reason="outcome", origin="start_url", record=progress
        )

    def extract(self) -> Extract:
        """Return the items as `ITEM_RECORDS` for a load. Non-object items are wrapped as `{"value": item}`."""
        record = f"IF({documents.is_object_sql(DOC_COL)}, {DOC_COL}, to_variant_object(struct({DOC_COL} AS value)))"
        metadata_cols = [
            f"{name} AS _{name}"
            for name in ("start_url", "page_no", "item_no", "response_id")
        ]
        return Extract(
            self.items().selectExpr(
                *metadata_cols, f"{record} AS {ITEM_RECORDS.column}"
            ),
            self.rejects(),
        )


def validate_responses(
    responses: DataFrame, endpoint: Endpoint, **extra_cols: Column
) -> DataFrame:
    """Add each response's `problem` (null if valid), `item_count` and reported `total`, plus any `extra_cols`."""
    total_path = endpoint.is_counted and endpoint.paging.total_path
    total = (
        documents.typed_field_sql(PAGE, total_path, "bigint")
        if total_path
        else "CAST(NULL AS BIGINT)"
    )
    item_count = f"array_size({endpoint.records_sql()})"
    problem = "CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error' WHEN item_count IS NULL THEN 'bad_body' END"
    return (
        documents.with_parsed_json(responses, "IF(status_code = 200, body, NULL)", PAGE)
        .withColumns(extra_cols)
        .selectExpr(
            *responses.columns,
            *extra_cols,
            f"{item_count} AS item_count",
            f"{total} AS total",
        )
        .selectExpr("*", f"{problem} AS problem")
    )


def _aggregate_collections(responses: DataFrame, outcome_expr: str) -> DataFrame:
    return responses.groupBy(*COLLECTION_KEY).agg(
        expr(
            f"coalesce(min_by(problem, IF(problem IS NULL, NULL, page_no)), {outcome_expr}) AS outcome"
        ),
        expr("count(item_count) AS pages"),
        expr("coalesce(sum(item_count), 0) AS items"),
        expr("sum(attempts - 1) AS extra_attempts"),
    )


def _summarize_linked_pages(responses: DataFrame) -> DataFrame:
    """Aggregate validated linked pages by collection. If none failed, the outcome is the last page's `ending`."""
    return _aggregate_collections(responses, "max_by(ending, page_no)")


def get_numbered_page_progress(responses: DataFrame, step: int) -> DataFrame:
    """Return `last_page` (null if not yet known) and `has_failed` for each collection that has a first page."""
    first_empty_page = "min(IF(item_count = 0, page_no, NULL))"
    last_page_by_total = f"min(IF(page_no = 0 AND total IS NOT NULL, (greatest(total, 1) - 1) DIV {step}, NULL))"
    return (
        responses.groupBy(*COLLECTION_KEY)
        .agg(
            expr(f"least({first_empty_page}, {last_page_by_total}) AS last_page"),
            expr("bool_or(problem IS NOT NULL) AS has_failed"),
            expr("bool_or(page_no = 0) AS has_started"),
        )
        .filter("has_started")
        .drop("has_started")
    )


def _summarize_numbered_pages(responses: DataFrame, step: int) -> DataFrame:
    """Aggregate validated numbered pages by collection, ignoring any beyond `last_page`."""
    with_progress = join_skewed(
        responses, get_numbered_page_progress(responses, step), COLLECTION_KEY
    )
    required_pages = with_progress.filter("last_page IS NULL OR page_no <= last_page")
    return _aggregate_collections(
        required_pages, "IF(count(*) - 1 = max(last_page), 'complete', 'missing_page')"
    )
