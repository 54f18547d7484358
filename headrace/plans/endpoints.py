"""Resolve the entries of an API definition into the endpoints and slices that a run fetches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from threading import Lock
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from headrace.errors import DefinitionError
from headrace.functions.columns import quoted
from headrace.functions.documents import typed_field_sql
from headrace.operators.feeds import FEED_COL, FEED_WATERMARK_COL
from headrace.operators.joins import join_skewed
from headrace.operators.normalize import DOC_COL
from headrace.plans.batch import Bound
from headrace.plans.definition import Definition, Settings
from headrace.session import create_literal_df
from headrace.sources.extract import Extract
from headrace.sources.rest.endpoint import SLICE_URL, Endpoint
from headrace.sources.rest.pages import FetchResult
from headrace.sources.rest.paging import paginator_from_settings
from headrace.storage.scratch import materialize

# Prefix for the columns that propagate a parent row's values to the child items fetched for it.
PARENT_PREFIX = "_parent_"


class ApiSource(Protocol):
    def fetch(
        self, endpoint: Endpoint, slices: DataFrame | None = None
    ) -> FetchResult: ...


class EndpointFetcher:
    """Fetches endpoints for one run attempt. A parent endpoint is fetched once and shared with its dependents."""

    def __init__(
        self,
        spark: SparkSession,
        definition: Definition,
        api: ApiSource,
        table: Callable[[str], DataFrame],
    ) -> None:
        self._spark = spark
        self._api = api
        self._table = table
        self._entries = {
            entry["name"]: entry for entry in definition.entries("resources")
        }
        base_url = definition.config["base_url"]
        self._endpoints = {
            name: _build_endpoint(base_url, entry)
            for name, entry in self._entries.items()
        }
        self._locks = {name: Lock() for name in self._entries}
        self._unbounded: dict[str, tuple[FetchResult, DataFrame | None]] = {}
        for name in self._entries:
            self._check_ancestors(name)

    def read(self, name: str, lower_bound: Bound) -> Extract:
        """Fetch a resource's items. Items from a slice inherit the slice's underscore-prefixed columns."""
        has_start_param = "start_param" in self._entries[name].get("incremental", {})
        result, slices = (
            self._fetch_since(name, lower_bound)
            if has_start_param
            else self._fetch_all(name)
        )
        extract = result.extract()
        metadata_cols = (
            []
            if slices is None
            else [
                column for column in slices.drop(SLICE_URL).columns if column[0] == "_"
            ]
        )
        if not metadata_cols:
            return extract
        slice_metadata = slices.select(
            result.endpoint.start_url(slices).alias("_start_url"),
            *map(quoted, metadata_cols),
        )
        return replace(
            extract,
            rows=join_skewed(
                extract.rows,
                slice_metadata.dropDuplicates(["_start_url"]),
                ["_start_url"],
            ),
        )

    def _fetch_all(self, name: str) -> tuple[FetchResult, DataFrame | None]:
        with self._locks[name]:
            if name not in self._unbounded:
                self._unbounded[name] = self._fetch(
                    self._endpoints[name], self._slices(name)
                )
            return self._unbounded[name]

    def _fetch_since(
        self, name: str, lower_bound: Bound
    ) -> tuple[FetchResult, DataFrame | None]:
        endpoint = self._endpoints[name]
        slices = self._slices(name)
        incremental = self._entries[name]["incremental"]
        start_param = incremental["start_param"]
        if not isinstance(lower_bound, DataFrame):
            return self._fetch(
                replace(endpoint, params={**endpoint.params, start_param: lower_bound}),
                slices,
            )
        watermark = coalesce(
            FEED_WATERMARK_COL, lit(incremental.get("initial_value")).cast("string")
        )
        return self._fetch(
            endpoint,
            slices.join(lower_bound, FEED_COL, "left").withColumns(
                {FEED_WATERMARK_COL: watermark, start_param: watermark}
            ),
        )

    def _fetch(
        self, endpoint: Endpoint, slices: DataFrame | None
    ) -> tuple[FetchResult, DataFrame | None]:
        slices = None if slices is None else materialize(slices.distinct())
        result = self._api.fetch(endpoint, slices)
        if self._entries[endpoint.name].get("fail_if_broken"):
            result.raise_if_broken()
        return result, slices

    def _slices(self, name: str) -> DataFrame | None:
        """Return one row of request parameters per slice, from a parent's items, a table or an inline list."""
        entry = self._entries[name]
        if references := _get_resolved_params(entry):
            slices = self._from_parent(references)
        elif isinstance(slice_config := entry.get("slices"), list):
            param_names = dict.fromkeys(
                param for row in slice_config for param in row
            ) or [SLICE_URL]
            string_rows = [
                {param: str(value) for param, value in row.items() if value is not None}
                for row in slice_config
            ]
            slices = create_literal_df(
                self._spark,
                string_rows,
                ", ".join(f"{quoted(param)} string" for param in param_names),
            )
        elif slice_config:
            slices = self._table(slice_config)
        else:
            return None
        has_slice_watermarks = entry.get("incremental", {}).get("per_slice")
        return (
            slices.withColumn(FEED_COL, self._endpoints[name].start_url(slices))
            if has_slice_watermarks
            else slices
        )

    def _from_parent(self, references: Mapping[str, Settings]) -> DataFrame:
        (parent,) = {reference["resource"] for reference in references.values()}
        column_types = self._entries[parent].get("columns") or {}
        select_exprs = []
        for param, reference in references.items():
            value_expr = typed_field_sql(
                DOC_COL,
                reference["field"],
                column_types.get(reference["field"], "string"),
            )
            select_exprs += [
                f"{value_expr} AS {quoted(param)}",
                f"{value_expr} AS {quoted(PARENT_PREFIX + param)}",
            ]
        return self._fetch_all(parent)[0].items().selectExpr(*select_exprs).dropna()

    def _check_ancestors(self, name: str) -> None:
        entry, lineage = self._entries[name], [name]
        if entry.get("incremental", {}).get("per_slice") and not (
            _get_resolved_params(entry) or "slices" in entry
        ):
            raise DefinitionError(
                f"resource {name!r}: a cursor 'per_slice' needs slices or a parent"
            )
        while references := _get_resolved_params(self._entries[lineage[-1]]).values():
            parent, *other_parents = {
                reference.get("resource") for reference in references
            }
            if (
                other_parents
                or parent in lineage
                or parent not in self._entries
                or not all("field" in reference for reference in references)
            ):
                raise DefinitionError(
                    f"{lineage[-1]!r} must resolve a 'field' of one other 'resource', without a cycle"
                )
            lineage.append(parent)


def _get_resolved_params(entry: Settings) -> dict[str, Settings]:
    """Return the parameters whose values are resolved from another resource's items."""
    params = (entry.get("params") or {}).items()
    return {
        name: value
        for name, value in params
        if isinstance(value, Mapping) and value.get("type") == "resolve"
    }


def _build_endpoint(base_url: str, entry: Settings) -> Endpoint:
    path = entry["endpoint"]
    params = entry.get("params") or {}
    return Endpoint(
        name=entry["name"],
        url=(
            path
            if urlsplit(path).netloc
            else f"{base_url.rstrip('/')}/{path.lstrip('/')}"
        ),
        params={
            name: value
            for name, value in params.items()
            if name not in _get_resolved_params(entry)
        },
        paging=paginator_from_settings(entry.get("paginator")),
        data_selector=entry.get("data_selector"),
    )
