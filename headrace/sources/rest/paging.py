"""Pagination strategies for REST APIs.

With *linked* pages, each response provides the link or cursor for the next request. *Numbered* pages are requested by
page number or offset, so they can be fetched in parallel.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote_plus, urljoin

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, url_encode, when

from headrace.errors import DefinitionError
from headrace.functions import urls
from headrace.functions.documents import split_json_path, typed_field_sql
from headrace.sources.rest.client import Response

# The column that holds a response's parsed body.
PAGE = "_page"

# Common JSON paths to the next-page link in a response body, in priority order.
DEFAULT_LINK_PATHS = ("next", "links.next", "paging.next")


@dataclass(frozen=True)
class LinkPaginator:
    """Follows the `rel="next"` Link header if `in_header` is set, falling back to the first link at the body's `paths`.

    A response without a next link is the last or only page. The defaults auto-detect pagination for most APIs.
    """

    in_header: bool = True
    paths: tuple[str, ...] = DEFAULT_LINK_PATHS

    def next_url(self, url: str, response: Response) -> str | None:
        header_match = self.in_header and re.search(
            urls.NEXT_LINK_PATTERN, response.headers.get("link", "")
        )
        links = (
            header_match and header_match[1],
            *(get_body_value(response, path) for path in self.paths),
        )
        return next(
            (urljoin(url, link) for link in links if link and isinstance(link, str)),
            None,
        )

    def reference(self) -> Column:
        """Return the link that `next_url` follows, as a Column over responses with `url`, `link_header` and `PAGE`."""
        body_links = (
            expr(f"nullif({typed_field_sql(PAGE, path, 'text')}, '')")
            for path in self.paths
        )
        return coalesce(
            when(lit(self.in_header), urls.extract_next_link(col("link_header"))),
            *body_links,
        )


HEADER_LINK_PAGINATOR = LinkPaginator(paths=())


@dataclass(frozen=True)
class TokenPaginator:
    """Passes a cursor token from the response body as a query parameter. With `text_only`, numbers are ignored."""

    cursor_path: str = "cursors.next"
    cursor_param: str = "cursor"
    text_only: bool = False

    def next_url(self, url: str, response: Response) -> str | None:
        token = get_body_value(response, self.cursor_path)
        is_valid_token = token != "" and type(token) in (
            (str,) if self.text_only else (str, int)
        )
        return (
            _set_query_param(url, self.cursor_param, token) if is_valid_token else None
        )

    def reference(self) -> Column:
        numeric_token = (
            "NULL"
            if self.text_only
            else typed_field_sql(PAGE, self.cursor_path, "bigint")
        )
        token = expr(
            f"coalesce({typed_field_sql(PAGE, self.cursor_path, 'text')}, CAST({numeric_token} AS STRING))"
        )
        param_name = quote_plus(self.cursor_param)
        query_pair = concat(lit(f"{param_name}="), url_encode(token))
        return when(
            token != "",
            urls.append_query_params(
                urls.remove_query_param(col("url"), param_name), query_pair
            ),
        )


@dataclass(frozen=True)
class NumberedPaginator:
    """Increments `param` from `first` by `step` until it reaches an empty page or the first page's reported total."""

    param: str
    first: int
    step: int
    total_path: str | None
    fixed_params: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (
            isinstance(self.first, int) and isinstance(self.step, int) and self.step > 0
        ):
            raise DefinitionError(
                "a paginator's 'limit' must be a positive integer, and its first page an integer"
            )

    @classmethod
    def by_offset(
        cls,
        limit: int,
        offset: int = 0,
        limit_param: str = "limit",
        offset_param: str = "offset",
        total_path: str | None = "total",
    ) -> NumberedPaginator:
        """Create an offset paginator with `limit` items per page, starting at `offset`. The total is an item count."""
        return cls(offset_param, offset, limit, total_path, {limit_param: limit})

    @classmethod
    def by_number(
        cls,
        base_page: int = 0,
        page_param: str = "page",
        total_path: str | None = "total",
    ) -> NumberedPaginator:
        """Create a page-number paginator. The total is a page count."""
        return cls(page_param, base_page, 1, total_path)

    def page_url(self, start_url: str, page_no: int) -> str:
        return _set_query_param(start_url, self.param, self.first + page_no * self.step)


type Paging = LinkPaginator | TokenPaginator | NumberedPaginator

# Paginator factories by configured type. The remaining settings are passed as keyword arguments.
PAGINATORS = {
    "auto": LinkPaginator,
    "header_link": lambda: HEADER_LINK_PAGINATOR,
    "json_link": lambda next_url_path="next": LinkPaginator(
        in_header=False, paths=(next_url_path,)
    ),
    "cursor": TokenPaginator,
    "single_page": lambda: LinkPaginator(in_header=False, paths=()),
    "offset": NumberedPaginator.by_offset,
    "page_number": NumberedPaginator.by_number,
}


def paginator_from_settings(paginator: str | Mapping[str, Any] | None) -> Paging:
    options = (
        dict(paginator)
        if isinstance(paginator, Mapping)
        else {"type": paginator or "auto"}
    )
    try:
        return PAGINATORS[options.pop("type")](**options)
    except (KeyError, TypeError):
        raise DefinitionError(
            f"unsupported paginator {paginator!r}; the types are {tuple(PAGINATORS)}"
        ) from None


def get_body_value(response: Response, path: str) -> Any:
    """Return the value at `path` in the JSON response body, or None. Used only to determine the next request."""
    try:
        value = json.loads(response.text)
        for key in split_json_path(path):
            value = value[key]
        return value
    except (ValueError, TypeError, KeyError):
        return None


def _set_query_param(url: str, name: str, value: object) -> str:
    base_url, _, query = url.partition("?")
    prefix = f"{quote_plus(name)}="
    other_pairs = [
        pair for pair in query.split("&") if pair and not pair.startswith(prefix)
    ]
    return f"{base_url}?{'&'.join([*other_pairs, prefix + quote_plus(str(value))])}"
