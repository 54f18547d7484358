"""DataFrame operations on a table of load definitions: validation, resource expansion and scheduling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from headrace.functions.cron import with_next_fire_time
from headrace.functions.documents import (
    has_path_sql,
    is_object_sql,
    array_items_sql,
    typed_field_sql,
    with_parsed_json,
)
from headrace.functions.times import Moment, parse_timestamp_sql, timestamp_literal_sql
from headrace.plans.definition import SOURCE_TYPES, RequiredKeys
from headrace.plans.resource import DISPOSITIONS

SPEC_COLUMNS = """
    spec_id string, tenant string, name string, source_type string, source_config string, source_credentials string,
    dataset_name string, schedule string, write_disposition string, merge_strategy string, enabled boolean,
    trigger_now boolean, pending_run_id string, last_run_at string
"""

_SETTINGS_ARE_OBJECTS = (
    f"({is_object_sql('config')} AND {is_object_sql('credentials')})"
)
_TABLE_ENTRIES = array_items_sql("config", "tables_config")
_HAS_TABLE_ENTRIES = (
    f"(source_type = 'sql_database' AND coalesce(array_size({_TABLE_ENTRIES}), 0) > 0)"
)


def _with_parsed_settings(specs: DataFrame) -> DataFrame:
    """Parse the JSON settings into `config` and `credentials`, treating null or empty strings as empty objects."""
    for name in ("config", "credentials"):
        specs = with_parsed_json(
            specs, f"coalesce(nullif(source_{name}, ''), '{{}}')", name
        )
    return specs


def _missing_key_cases_sql(doc: str, keys: Iterable[str]) -> str:
    return " ".join(f"WHEN NOT {has_path_sql(doc, key)} THEN '{key}'" for key in keys)


def _first_missing_setting_sql(required: RequiredKeys) -> str:
    setting_cases = f"{_missing_key_cases_sql('config', required.config)} {_missing_key_cases_sql('credentials', required.credentials)}"
    if required.entries is None:
        return f"CASE {setting_cases} END"
    missing_cursor_path = f"{has_path_sql('entry', 'incremental')} AND NOT {has_path_sql('entry', 'incremental.cursor_path')}"
    entry_error = f"CASE {_missing_key_cases_sql('entry', required.entry)} WHEN {missing_cursor_path} THEN 'cursor_path' END"
    entry_errors = f"array_compact(transform({array_items_sql('config', required.entries)}, entry -> {entry_error}))"
    return f"CASE {setting_cases} ELSE get({entry_errors}, 0) END"


def with_validation(specs: DataFrame) -> DataFrame:
    """Add an `error` column naming each definition's first invalid setting, and two warning flags for valid ones.

    `tables_ignored` flags a `tables` list that is overridden by `tables_config`. `replace_warning` flags an
    incremental cursor combined with `replace`, which keeps only the latest increment of a table.
    """
    source_type_cases = " ".join(
        f"WHEN '{name}' THEN {_first_missing_setting_sql(required)}"
        for name, required in SOURCE_TYPES.items()
    )
    error = f"""coalesce(
        IF({_SETTINGS_ARE_OBJECTS}, NULL, 'bad_json'),
        CASE source_type {source_type_cases} ELSE 'source_type' END,
        IF(write_disposition NOT IN {DISPOSITIONS}, 'write_disposition', NULL))"""
    warnings_apply = f"error IS NULL AND {_HAS_TABLE_ENTRIES}"
    has_cursor = (
        f"exists({_TABLE_ENTRIES}, entry -> {has_path_sql('entry', 'incremental')})"
    )
    return (
        _with_parsed_settings(specs)
        .selectExpr("*", f"{error} AS error")
        .selectExpr(
            "*",
            f"{warnings_apply} AND {has_path_sql('config', 'tables')} AS tables_ignored",
            f"{warnings_apply} AND {has_cursor} AND write_disposition <=> 'replace' AS replace_warning",
        )
        .drop("config", "credentials")
    )


def explode_resources(specs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per table or endpoint in each parseable definition, with its effective settings.

    Only `passthrough_cols` are kept from the input. Credentials are reduced to the authentication type.
    """
    entries = f"""
        CASE WHEN is_api THEN {array_items_sql("config", "resources")}
             WHEN has_table_entries THEN {_TABLE_ENTRIES}
             ELSE {array_items_sql("config", "tables")} END"""
    auth_type = typed_field_sql("credentials", "auth.type", "text")
    auth_kind = f"""
        CASE WHEN NOT is_api THEN NULL
             WHEN {has_path_sql("credentials", "auth")} THEN coalesce({auth_type}, 'none')
             WHEN {has_path_sql("credentials", "api_key")} THEN 'bearer'
             ELSE 'none' END"""

    def entry_field_sql(path: str) -> str:
        return typed_field_sql("entry", path, "text")

    return (
        _with_parsed_settings(
            specs.filter("source_type IN ('sql_database', 'rest_api')")
        )
        .filter(_SETTINGS_ARE_OBJECTS)
        .selectExpr(
            "*",
            "source_type = 'rest_api' AS is_api",
            f"{_HAS_TABLE_ENTRIES} AS has_table_entries",
        )
        .selectExpr("*", f"posexplode({entries}) AS (entry_no, entry)")
        .selectExpr(
            *passthrough_cols,
            "entry_no",
            f"IF(is_api OR has_table_entries, {entry_field_sql('name')}, {entry_field_sql('$')}) AS resource_name",
            f"coalesce(IF(is_api, {entry_field_sql('write_disposition')}, NULL), write_disposition, 'append') AS disposition",
            "IF(write_disposition = 'merge', nullif(merge_strategy, ''), NULL) AS strategy",
            f"{entry_field_sql('incremental.cursor_path')} AS cursor_path",
            f"{auth_kind} AS auth_kind",
        )
    )


def find_shared_tables(specs: DataFrame) -> DataFrame:
    """Return the tables written by more than one enabled, valid definition of the same tenant.

    Each of the `replacing_writers` overwrites the other writers' rows. State is keyed by load name, so fewer
    `load_names` than `writers` means that some definitions also advance each other's cursors.
    """
    active_specs = with_validation(specs).filter(
        "enabled IS NOT FALSE AND error IS NULL"
    )
    return (
        explode_resources(active_specs, "spec_id", "tenant", "dataset_name", "name")
        .filter("resource_name IS NOT NULL AND disposition != 'skip'")
        .groupBy("tenant", "dataset_name", col("resource_name").alias("table_name"))
        .agg(
            count_distinct("spec_id").alias("writers"),
            expr("count(DISTINCT IF(disposition = 'replace', spec_id, NULL))").alias(
                "replacing_writers"
            ),
            count_distinct("name").alias("load_names"),
        )
        .filter("writers > 1")
    )


def with_due_status(specs: DataFrame, now: Moment) -> DataFrame:
    """Add a `due` flag as of `now`, its `reason`, and `next_tick` where the cron schedule determines the status."""
    reason = f"""
        CASE WHEN NOT enabled THEN 'disabled'
             WHEN trigger_now THEN 'triggered'
             WHEN coalesce(schedule, '') = '' THEN 'unscheduled'
             WHEN coalesce(last_run_at, '') = '' THEN 'never_run'
             WHEN _tick IS NULL THEN 'invalid'
             WHEN _tick <= {timestamp_literal_sql(now)} THEN 'tick'
             ELSE 'waiting' END"""
    return (
        with_next_fire_time(
            specs, "schedule", parse_timestamp_sql("last_run_at"), "_tick"
        )
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "*",
            "reason IN ('triggered', 'never_run', 'tick') AS due",
            "IF(reason IN ('tick', 'waiting'), _tick, NULL) AS next_tick",
        )
        .drop("_tick")
    )
