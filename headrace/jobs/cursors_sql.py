"""DuckDB SQL reference queries for the jobs in `cursors`."""

from headrace.jobs import shared_sql as sql

INITIAL_LOAD_ROWS = """
SELECT 'db_orders' AS resource, order_id AS record_id, batch_no
FROM db_orders WHERE updated_at >= TIMESTAMPTZ '2024-01-14 23:59:59+00'
UNION ALL SELECT 'db_stock', product_id, batch_no FROM db_stock WHERE counted_on >= DATE '2024-01-15'
UNION ALL SELECT 'db_events', event_id, batch_no FROM db_events
"""

INITIAL_LOAD_TICKETS = f"""
SELECT record_id, {sql.integer("doc", "$.id")} AS id, {sql.parse_timestamp(sql.text("doc", "$.meta.updated_at"))} AS cursor_at
FROM {sql.objects("tickets")} WHERE cursor_at >= {sql.at("2024-01-01")}
"""

HIGH_WATER_MARKS = """
WITH offered AS (
    SELECT 'db_orders' AS resource, batch_no, updated_at AS cursor_at, [order_id] AS key FROM db_orders
    UNION ALL SELECT 'db_stock', batch_no, to_timestamp(epoch(counted_on)), [product_id, depot_id] FROM db_stock),
marks AS (
    SELECT resource, batch_no, max(max(cursor_at)) OVER (PARTITION BY resource ORDER BY batch_no) AS mark
    FROM offered GROUP BY resource, batch_no)
SELECT marks.*, count(DISTINCT key) AS keys_at_mark
FROM marks LEFT JOIN offered
  ON offered.resource = marks.resource AND offered.batch_no <= marks.batch_no AND cursor_at = mark
GROUP BY ALL
"""

RESUMED_EVENTS = f"SELECT {sql.EVENT_COLUMNS}, load_seq FROM {sql.LOADED_EVENTS}"

ORDERS_BY_DISPOSITION = f"""
WITH loaded AS {sql.LOADED_ORDERS}
SELECT disposition, order_id, row_version, updated_at, load_seq FROM (
    SELECT 'append' AS disposition, * FROM loaded
    UNION ALL SELECT 'replace', * FROM loaded WHERE batch_no = (SELECT max(batch_no) FROM db_orders)
    UNION ALL SELECT 'merge', * FROM loaded {sql.QUALIFY_LATEST_ORDER})
"""

RESUMED_STOCK = f"""
SELECT product_id, depot_id, counted_on, on_hand, load_seq
FROM {sql.incrementally_loaded_rows("db_stock", "counted_on", "product_id, depot_id")}
"""

STRICT_STOCK_LEDGER = f"""
WITH runs AS (SELECT batch_no, count(*) - count(counted_on) AS undated FROM db_stock GROUP BY batch_no),
sound AS (SELECT db_stock.* FROM db_stock JOIN runs USING (batch_no) WHERE undated = 0)
SELECT batch_no, CASE WHEN undated = 0 THEN 'success' ELSE 'failed' END AS status, count(counted_on) AS rows_loaded,
       max(max(counted_on)) OVER (ORDER BY batch_no) AS mark,
       CASE WHEN undated = 0 THEN ''
            ELSE '''db_stock'' has ' || undated || ' rows without ''counted_on''' END AS error_message
FROM runs LEFT JOIN {sql.incrementally_loaded_rows("sound", "counted_on", "product_id, depot_id")} USING (batch_no)
GROUP BY batch_no, undated
"""
