"""Endpoint definitions: how to build request URLs and locate the records in a response."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote, quote_plus, urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, replace, url_encode

from headrace.functions.columns import let_sql, quoted
from headrace.functions.documents import array_items_sql
from headrace.functions.urls import append_query_params
from headrace.sources.rest.client import Response
from headrace.sources.rest.paging import (
    PAGE,
    NumberedPaginator,
    LinkPaginator,
    Paging,
    get_body_value,
)

# Common JSON paths to the records in a response body, in priority order.
DEFAULT_RECORD_PATHS = ("$", "data", "items", "results")

# Optional column of a slices DataFrame that overrides the endpoint's URL.
SLICE_URL = "_url"


@dataclass(frozen=True)
class Endpoint:
    """A single API resource. Parameters fill matching `{name}` URL placeholders; the rest go in the query string.

    `data_selector` is the JSON path to a page's array of records, where `$` is the body itself. It defaults to the
    first of `DEFAULT_RECORD_PATHS` that holds an array, falling back to the body's only top-level array.
    """

    name: str
    url: str = ""
    params: Mapping[str, Any] = field(default_factory=dict)
    paging: Paging = field(default_factory=LinkPaginator)
    data_selector: str | None = None

    @property
    def is_counted(self) -> bool:
        return isinstance(self.paging, NumberedPaginator)

    def first_query(self) -> list[str]:
        """Return the URL-encoded `name=value` query parameters for the first page."""
        paging_params = (
            {**self.paging.fixed_params, self.paging.param: self.paging.first}
            if self.is_counted
            else {}
        )
        query_params = {
            name: str(value).lower() if isinstance(value, bool) else value
            for name, value in {**self.params, **paging_params}.items()
            if value is not None and f"{{{name}}}" not in self.url
        }
        return [pair for pair in urlencode(query_params, doseq=True).split("&") if pair]

    def start_url(self, slices: DataFrame) -> Column:
        """Build the first page's URL for each row of `slices`. Columns not prefixed with `_` are request parameters."""
        base_url = self.url
        for name, value in self.params.items():
            base_url = base_url.replace(f"{{{name}}}", quote(str(value), safe=""))
        url = col(SLICE_URL) if SLICE_URL in slices.columns else lit(base_url)
        query_pairs = []
        for name in (name for name in slices.columns if not name.startswith("_")):
            value = url_encode(col(quoted(name)).cast("string"))
            if f"{{{name}}}" in self.url:
                url = replace(
                    url, lit(f"{{{name}}}"), replace(value, lit("+"), lit("%20"))
                )
            else:
                query_pairs.append(concat(lit(f"{quote_plus(name)}="), value))
        return append_query_params(url, *query_pairs, *map(lit, self.first_query()))

    def records_sql(self) -> str:
        """Return SQL that selects the records array from the parsed body in `PAGE`, or null if none is found."""
        if self.data_selector:
            return array_items_sql(PAGE, self.data_selector)
        top_level_values = f"map_values(try_cast({PAGE} AS MAP<STRING, VARIANT>))"
        arrays = f"array_compact(transform({top_level_values}, member -> {array_items_sql('member')}))"
        single_array = let_sql(
            "IF(array_size(arrays) = 1, arrays[0], NULL)", arrays=arrays
        )
        return f"coalesce({', '.join(array_items_sql(PAGE, path) for path in DEFAULT_RECORD_PATHS)}, {single_array})"

    def has_records(self, response: Response) -> bool:
        """Return whether `records_sql` will find any records, so a task can decide whether to request another page."""
        body = get_body_value(response, self.data_selector or "$")
        if isinstance(body, dict) and not self.data_selector:
            arrays = {
                key: value for key, value in body.items() if isinstance(value, list)
            }
            default_path_arrays = [
                arrays[key] for key in DEFAULT_RECORD_PATHS if key in arrays
            ]
            body = next(iter(default_path_arrays or arrays.values()), None)
        return isinstance(body, list) and bool(body)
