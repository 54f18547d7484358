"""Build a definition's resources, each paired with a source that is read lazily when a run needs it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from headrace.operators.cursor import Cursor, CursorValue
from headrace.operators.shapes import ALL_KEYS
from headrace.plans.definition import Definition, Settings
from headrace.plans.endpoints import ApiSource, EndpointFetcher
from headrace.plans.load import Sources
from headrace.plans.resource import ROW_DIGEST_KEY, Resource
from headrace.sources.buckets.listing import PATH, Bucket, list_files
from headrace.sources.buckets.records import FileRecords
from headrace.sources.extract import Extract
from headrace.sources.rest.client import Client, Credentials
from headrace.sources.rest.live import LiveApi
from headrace.sources.rest.pages import ARRIVAL_ORDER, ITEM_RECORDS
from headrace.sources.sql.database import Database

log = logging.getLogger(__name__)

# Files per partition: re-ingesting one file makes a merge rewrite the records of roughly this many files.
_PART_FILES = 1_000


@dataclass(frozen=True)
class Connectors:
    """Connector factories for a definition's sources. Override one to tune it, or to use a replica or a recording."""

    database: Callable[[str], Database] = Database.from_connection_string
    api: Callable[[SparkSession, Credentials], ApiSource] = (
        lambda spark, credentials: LiveApi(spark, Client(credentials))
    )
    bucket: Callable[[Bucket], Bucket] = lambda bucket: bucket
    table: Callable[[SparkSession, str], DataFrame] = SparkSession.table

    def sources(self, spark: SparkSession, definition: Definition) -> Sources:
        builders = {
            "sql_database": self._tables,
            "rest_api": self._endpoints,
            "filesystem": self._files,
        }
        return builders[definition.source_type](spark, definition)

    def _tables(self, spark: SparkSession, definition: Definition) -> Sources:
        database = self.database(definition.credentials["connection_string"])
        database = replace(
            database,
            max_connections=definition.config.get(
                "max_connections", database.max_connections
            ),
        )
        entries = definition.entries("tables_config")
        if entries and "tables" in definition.config:
            log.warning(
                "load %r: 'tables_config' overrides the plain 'tables' list, which is ignored",
                definition.name,
            )
        entries_by_name = {entry["name"]: entry for entry in entries}
        requested_tables = list(entries_by_name) or _as_tuple(
            definition.config.get("tables")
        )

        def read_table(
            table: str, entry: Settings, lower_bound: CursorValue | None
        ) -> Extract:
            cursor_col = entry.get("incremental", {}).get("cursor_path")
            return Extract(
                database.read(
                    spark, table, cursor_col, lower_bound, entry.get("split_column")
                ),
                read_once=True,
            )

        sources = {}
        for name, table in database.find_tables(spark, requested_tables).items():
            entry = entries_by_name.get(name, {"name": name})
            resource = _build_resource(
                definition,
                entry,
                natural_key=partial(database.primary_key, spark, table),
            )
            sources[resource] = partial(read_table, table, entry)
        return sources

    def _endpoints(self, spark: SparkSession, definition: Definition) -> Sources:
        api = self.api(spark, Credentials.from_settings(definition.credentials))
        if isinstance(api, LiveApi):
            api = replace(
                api,
                max_connections=definition.config.get(
                    "max_connections", api.max_connections
                ),
            )
        fetcher = EndpointFetcher(spark, definition, api, partial(self.table, spark))
        sources = {}
        for entry in definition.entries("resources"):
            resource = _build_resource(definition, entry)
            inferred_keys = entry.get("inferred_keys", ALL_KEYS)
            resource = replace(
                resource,
                content=replace(
                    ITEM_RECORDS,
                    types=entry.get("columns") or {},
                    inferred_keys=inferred_keys,
                ),
                order_by=(*resource.order_by, *ARRIVAL_ORDER),
                mixed_as_text=True,
            )
            sources[resource] = partial(fetcher.read, entry["name"])
        return sources

    def _files(self, spark: SparkSession, definition: Definition) -> Sources:
        config = definition.config
        credentials = definition.credentials
        provided_keys = filter(
            credentials.get,
            ("access_key_id", "secret_access_key", "endpoint_url", "region"),
        )
        bucket = self.bucket(
            Bucket(
                config["bucket_url"],
                **{name: credentials[name] for name in provided_keys},
            )
        )
        resource = _build_resource(
            definition, {"name": "filesystem", **config, "primary_key": PATH}
        )
        if resource.strategy != "scd2":
            # Paths are unique within a listing, so there is no need to deduplicate or apply partial updates.
            resource = replace(
                resource,
                strategy="replace-group",
                keys_per_part=resource.keys_per_part or _PART_FILES,
            )
        if "file_format" in config:
            resource = replace(
                resource,
                content=FileRecords(
                    bucket, config["file_format"], config.get("columns")
                ),
            )
        globs = _as_tuple(config.get("file_glob"))
        return {
            resource: lambda lower_bound: Extract(
                list_files(spark, bucket, *globs), read_once=lower_bound is not None
            )
        }


def _build_resource(
    definition: Definition,
    entry: Settings,
    natural_key: Callable[[], tuple[str, ...]] = tuple,
) -> Resource:
    """Build a resource from the settings common to all source types. A merge with no key set calls `natural_key`."""
    disposition = entry.get("write_disposition") or definition.disposition
    primary_key = _as_tuple(entry.get("primary_key"))
    if disposition == "merge" and not (primary_key := primary_key or natural_key()):
        log.warning(
            "load %r: %r has no primary key and is matched by whole rows",
            definition.name,
            entry["name"],
        )
        primary_key = ROW_DIGEST_KEY
    has_strategy = definition.disposition == "merge" and definition.merge_strategy
    return Resource(
        name=entry["name"],
        disposition=disposition,
        primary_key=primary_key,
        cursor=_build_cursor(entry["incremental"]) if "incremental" in entry else None,
        strategy=definition.merge_strategy if has_strategy else Resource.strategy,
        order_by=_as_tuple(entry.get("order_by")),
        delete_flag=entry.get("delete_flag"),
        key_range=entry.get("key_range"),
        keys_per_part=entry.get("keys_per_part"),
    )


def _build_cursor(incremental: Settings) -> Cursor:
    lookback_seconds = incremental.get("lookback_seconds")
    return Cursor(
        path=incremental["cursor_path"],
        start=incremental.get("initial_value"),
        lookback=timedelta(seconds=lookback_seconds) if lookback_seconds else None,
        strict=bool(incremental.get("strict")),
        per_feed=bool(incremental.get("per_slice")),
    )


def _as_tuple(value: str | list[str] | None) -> tuple[str, ...]:
    return (value,) if value and isinstance(value, str) else tuple(value or ())
