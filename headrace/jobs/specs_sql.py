"""DuckDB reference queries for the jobs in `specs`. Cron ticks are tested against a brute-force search instead."""

from headrace.jobs import shared_sql as sql

_PARSED_SPECS = f"""(
    SELECT *, TRY_CAST(coalesce(nullif(source_config, ''), '{{}}') AS JSON) AS config,
           TRY_CAST(coalesce(nullif(source_credentials, ''), '{{}}') AS JSON) AS login,
           coalesce(json_type(config) = 'OBJECT' AND json_type(login) = 'OBJECT', false) AS is_readable,
           source_type = 'rest_api' AS is_api, source_type = 'sql_database' AS is_database,
           is_database AND len({sql.items("config", "$.tables_config")}) > 0 AS has_table_entries,
           CASE WHEN is_api THEN config -> '$.resources' WHEN has_table_entries THEN config -> '$.tables_config'
                WHEN is_database THEN config -> '$.tables' END AS entries
    FROM load_specs)"""

SPEC_FINDINGS = f"""
WITH specs AS {_PARSED_SPECS},
entries AS (
    SELECT spec_id, item_no, json_exists(item, '$.incremental') AS has_cursor,
           CASE WHEN json_exists(item, '$.name') IS NOT TRUE THEN 'name'
                WHEN is_api AND NOT json_exists(item, '$.endpoint') THEN 'endpoint'
                WHEN has_cursor AND NOT json_exists(item, '$.incremental.cursor_path') THEN 'cursor_path' END AS absent
    FROM (SELECT *, {sql.unnest_items("entries")} FROM specs WHERE is_api OR has_table_entries))
SELECT spec_id,
       CASE WHEN NOT is_readable THEN 'bad_json'
            WHEN source_type NOT IN ('sql_database', 'rest_api', 'filesystem') THEN 'source_type'
            WHEN is_database AND NOT json_exists(login, '$.connection_string') THEN 'connection_string'
            WHEN is_api AND NOT json_exists(config, '$.base_url') THEN 'base_url'
            WHEN absent IS NOT NULL THEN absent
            WHEN source_type = 'filesystem' AND NOT json_exists(config, '$.bucket_url') THEN 'bucket_url'
            WHEN source_type = 'filesystem' AND NOT json_exists(login, '$.access_key_id') THEN 'access_key_id'
            WHEN source_type = 'filesystem' AND NOT json_exists(login, '$.secret_access_key') THEN 'secret_access_key'
            WHEN write_disposition NOT IN ('skip', 'append', 'replace', 'merge') THEN 'write_disposition' END AS error,
       error IS NULL AND has_table_entries AND json_exists(config, '$.tables') AS tables_ignored,
       coalesce(error IS NULL AND has_table_entries AND has_cursor AND write_disposition = 'replace', false)
           AS replace_warning
FROM specs LEFT JOIN (
    SELECT spec_id, arg_min(absent, item_no) AS absent, bool_or(has_cursor) AS has_cursor FROM entries GROUP BY spec_id)
USING (spec_id)
"""

LISTED_RESOURCES = f"""
SELECT spec_id, item_no AS entry_no,
       CASE WHEN is_api OR has_table_entries THEN {sql.text("item", "$.name")} ELSE {sql.text("item")} END
           AS resource_name,
       coalesce(CASE WHEN is_api THEN {sql.text("item", "$.write_disposition")} END, write_disposition, 'append')
           AS disposition,
       CASE WHEN write_disposition = 'merge' AND merge_strategy != '' THEN merge_strategy END AS strategy,
       {sql.text("item", "$.incremental.cursor_path")} AS cursor_path,
       CASE WHEN NOT is_api THEN NULL
            WHEN json_exists(login, '$.auth') THEN coalesce({sql.text("login", "$.auth.type")}, 'none')
            WHEN json_exists(login, '$.api_key') THEN 'bearer' ELSE 'none' END AS auth_kind
FROM (SELECT *, {sql.unnest_items("entries")} FROM {_PARSED_SPECS} WHERE is_readable)
"""

SHARED_TABLES = f"""
SELECT tenant, dataset_name, resource_name AS table_name, count(DISTINCT spec_id) AS writers,
       count(DISTINCT spec_id) FILTER (disposition = 'replace') AS replacing_writers, count(DISTINCT name) AS load_names
FROM load_specs JOIN ({SPEC_FINDINGS}) USING (spec_id) JOIN ({LISTED_RESOURCES}) USING (spec_id)
WHERE enabled IS NOT FALSE AND error IS NULL AND resource_name IS NOT NULL AND disposition != 'skip'
GROUP BY ALL HAVING writers > 1
"""
