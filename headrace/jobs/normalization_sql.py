"""DuckDB reference queries for the jobs in `normalization`."""

from headrace.jobs import shared_sql as sql

NESTED_SCHEMAS = f"""
SELECT resource, substr(array_to_string([coalesce('.' || key, '[]') FOR key IN keys], ''), 2) AS path,
       {sql.COMMON_TYPE} AS data_type, count(kind) AS value_count
FROM {sql.json_values(enter_arrays=True)} GROUP BY resource, path
"""

SCHEMA_CHANGES = f"""
WITH columns AS (
    SELECT resource, batch_no, array_to_string(keys, '__') AS column_name, {sql.COMMON_TYPE} AS new_type
    FROM {sql.json_values(enter_arrays=False)} WHERE kind != 'struct' GROUP BY ALL),
runs AS (
    SELECT resource, batch_no, lag(batch_no) OVER (PARTITION BY resource ORDER BY batch_no) AS previous
    FROM {sql.objects()} GROUP BY resource, batch_no),
earlier AS (
    SELECT runs.resource, runs.batch_no, column_name, new_type AS old_type
    FROM runs JOIN columns ON columns.resource = runs.resource AND columns.batch_no = runs.previous)
SELECT resource, batch_no, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM earlier FULL JOIN columns USING (resource, batch_no, column_name) WHERE old_type IS DISTINCT FROM new_type
"""

COLLIDING_FIELDS = f"""
SELECT resource,
       translate(array_to_string(keys, '__'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS column_name,
       array_to_string(keys, '/') AS source_path, count(DISTINCT record_id) AS record_count
FROM {sql.json_values(enter_arrays=False)} WHERE kind IS DISTINCT FROM 'struct'
GROUP BY resource, column_name, source_path QUALIFY count(*) OVER (PARTITION BY resource, column_name) > 1
"""


def _text_columns_sql(*paths: str) -> str:
    return ", ".join(
        f"{sql.scalar_text('doc', f'$.{path}')} AS {path.replace('.', '__')}"
        for path in paths
    )


FLAT_TICKETS = f"""
SELECT record_id, {sql.integer("doc", "$.id")} AS id, {_text_columns_sql("subject", "status", "priority")},
       {sql.number("doc", "$.score")} AS score, {_text_columns_sql("closed_by", "channel", "meta.updated_at")},
       {sql.integer("doc", "$.meta.rev")} AS meta__rev,
       {_text_columns_sql("requester.name", "requester.address.city", "requester.address.country")},
       {sql.boolean("doc", "$.sla.breached")} AS sla__breached
FROM {sql.objects("tickets")}
"""

_TICKET_ARRAY_CTES = f"""
tickets AS {sql.objects("tickets")},
tags AS (SELECT record_id, {sql.unnest_items("doc", "$.tags")} FROM tickets),
comments AS (SELECT record_id, {sql.unnest_items("doc", "$.comments")} FROM tickets),
files AS (
    SELECT record_id, comment_no, {sql.unnest_items("parent", "$.files")}
    FROM (SELECT record_id, item_no AS comment_no, item AS parent FROM comments))
"""

TICKET_CHILD_ROWS = f"""
WITH {_TICKET_ARRAY_CTES}
SELECT 'tickets__tags' AS table_name, record_id, CAST(item_no AS VARCHAR) AS item_path, {sql.text("item")} AS value
FROM tags
UNION ALL BY NAME
SELECT 'tickets__comments' AS table_name, record_id, CAST(item_no AS VARCHAR) AS item_path,
       {sql.text("item", "$.author")} AS author, {sql.text("item", "$.body")} AS body
FROM comments
UNION ALL BY NAME
SELECT 'tickets__comments__files' AS table_name, record_id, comment_no || '.' || item_no AS item_path,
       {sql.text("item", "$.name")} AS name, {sql.integer("item", "$.bytes")} AS bytes
FROM files
"""

RENESTED_TICKETS = f"""
WITH {_TICKET_ARRAY_CTES},
children AS (
    SELECT record_id, 'tag' AS kind, [item_no] AS place, {sql.text("item")} AS label FROM tags
    UNION ALL SELECT record_id, 'comment', [item_no], {sql.text("item", "$.author")} FROM comments
    UNION ALL SELECT record_id, 'file', [comment_no, item_no], {sql.text("item", "$.name")} FROM files)
SELECT record_id,
       coalesce(string_agg(coalesce(label, '?'), '|' ORDER BY place) FILTER (kind = 'tag'), '') AS tags,
       coalesce(string_agg(coalesce(label, '?'), '|' ORDER BY place) FILTER (kind = 'comment'), '') AS authors,
       coalesce(string_agg(coalesce(label, '?'), '|' ORDER BY place) FILTER (kind = 'file'), '') AS file_names,
       count(kind) AS child_rows
FROM tickets LEFT JOIN children USING (record_id) GROUP BY record_id
"""

FOLDER_NODES = f"""
WITH RECURSIVE nodes AS (
    SELECT record_id, '' AS node_path, CAST(NULL AS VARCHAR) AS parent_path, 0 AS depth, doc AS node
    FROM {sql.objects("folders")}
    UNION ALL
    SELECT record_id, concat_ws('.', nullif(node_path, ''), item_no), node_path, depth + 1, item
    FROM (SELECT *, {sql.unnest_items("node", "$.children")} FROM nodes))
SELECT record_id, node_path, parent_path, depth, {sql.text("node", "$.name")} AS name,
       CAST(len({sql.items("node", "$.children")}) AS INT) AS child_count
FROM nodes
"""

RECORD_VALIDATION_RESULTS = rf"""
SELECT record_id, resource,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN {sql.integer("doc", "$.id")} IS NULL THEN 'no_key'
            WHEN resource = 'tickets' AND {sql.parse_timestamp(sql.text("doc", "$.meta.updated_at"))} IS NULL THEN 'no_cursor'
            ELSE 'ok' END AS verdict
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM api_records)
"""
