"""DuckDB SQL fragments shared by the reference queries in the `*_sql` modules."""

from __future__ import annotations

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
)


def at(iso_date: str) -> str:
    return f"TIMESTAMPTZ '{iso_date} 00:00:00+00'"


def run_time(batch_no: str) -> str:
    return (
        f"to_timestamp(epoch({at('2024-01-01')}) + 604800 * CAST({batch_no} AS BIGINT))"
    )


def parse_timestamp(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def utc_date(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def _extract_typed(doc: str, path: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string({doc}, '{path}') AS {sql_type})"
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ({json_types}) THEN {cast_expr} END"
    )


def integer(doc: str, path: str) -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def number(doc: str, path: str) -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def boolean(doc: str, path: str) -> str:
    return _extract_typed(doc, path, "'BOOLEAN'", "BOOLEAN")


def text(doc: str, path: str = "$") -> str:
    return _extract_typed(doc, path, "'VARCHAR'", "VARCHAR")


def scalar_text(doc: str, path: str) -> str:
    return _extract_typed(
        doc, path, "'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR"
    )


def items(doc: str, path: str = "$") -> str:
    """Build an expression that extracts a JSON array as a list, or an empty list if there is no array at `path`."""
    return f"coalesce(json_extract({doc}, '{path}[*]'), [])"


def unnest_items(doc: str, path: str = "$") -> str:
    """Build select expressions that explode a JSON array into one row per `item`, with a zero-based `item_no`."""
    return f"unnest({items(doc, path)}) AS item, CAST(generate_subscripts({items(doc, path)}, 1) - 1 AS INT) AS item_no"


def objects(resource: str | None = None) -> str:
    """Build a subquery of the `api_records` rows whose payload is a JSON object, parsed into the `doc` column."""
    predicate = f"resource = '{resource}'" if resource else "true"
    return f"(SELECT *, TRY_CAST(payload AS JSON) AS doc FROM api_records WHERE {predicate} AND json_type(doc) = 'OBJECT')"


def json_values(enter_arrays: bool) -> str:
    """Build a subquery that recursively flattens the JSON objects into one row per nested value.

    `kind` is the value's data type and `keys` is its path, in which a null denotes an array element.
    """
    container_types = "'OBJECT', 'ARRAY'" if enter_arrays else "'OBJECT'"
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT record_id, resource, batch_no, CAST([] AS VARCHAR[]) AS keys, doc AS node FROM {objects()}
            UNION ALL
            SELECT record_id, resource, batch_no,
                   list_append(keys, CASE WHEN json_type(node) = 'OBJECT' THEN member.key END), member.value
            FROM nodes, json_each(node) AS member WHERE json_type(node) IN ({container_types}))
        SELECT *, CASE WHEN {integer("node", "$")} IS NOT NULL THEN 'bigint'
                       WHEN json_type(node) IN ('UBIGINT', 'DOUBLE') THEN 'double'
                       WHEN json_type(node) = 'VARCHAR' THEN 'string'
                       WHEN json_type(node) = 'OBJECT' THEN 'struct'
                       WHEN json_type(node) != 'NULL' THEN lower(json_type(node)) END AS kind
        FROM nodes WHERE len(keys) > 0)"""


COMMON_TYPE = """
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"""


def with_previous_watermark(table: str, cursor_col: str) -> str:
    """Build a subquery that adds `mark_before`, the maximum cursor value across all earlier batches, to `table`."""
    return f"""(
        SELECT * FROM {table} JOIN (
            SELECT batch_no, max(max({cursor_col})) OVER (
                ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
            FROM {table} GROUP BY batch_no) USING (batch_no))"""


def incrementally_loaded_rows(
    table: str, cursor_col: str, key_cols: str, initial_value: str = "NULL"
) -> str:
    """Build a subquery of the rows at or above the watermark whose key and cursor value no earlier run loaded."""
    return f"""(
        SELECT *, CAST(batch_no AS BIGINT) AS load_seq FROM {with_previous_watermark(table, cursor_col)}
        WHERE {cursor_col} >= coalesce(greatest(mark_before, {initial_value}), {cursor_col})
        QUALIFY batch_no = min(batch_no) OVER (PARTITION BY {key_cols}, {cursor_col}))"""


EVENT_COLUMNS = "event_id, customer_id, field_name, old_value, new_value, logged_at"
LOADED_ORDERS = incrementally_loaded_rows(
    "db_orders", "updated_at", "order_id", at("2024-01-01")
)
LOADED_EVENTS = incrementally_loaded_rows("db_events", "event_id", EVENT_COLUMNS)
QUALIFY_LATEST_ORDER = """
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY batch_no DESC, updated_at DESC NULLS LAST, row_version DESC) = 1"""
