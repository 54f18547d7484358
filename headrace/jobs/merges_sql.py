"""DuckDB SQL reference queries for the jobs in `merges`."""

from headrace.jobs import shared_sql as sql

MERGED_ORDERS = f"""
SELECT order_id, row_version, customer_id, status, amount, note, updated_at, CAST(batch_no AS BIGINT) AS load_seq
FROM db_orders {sql.QUALIFY_LATEST_ORDER}
"""

LATEST_EVENTS = """
SELECT user_id, event_type, event_id, ts, value,
       CAST(CASE WHEN ts < TIMESTAMP '2024-01-28' THEN 1 ELSE 2 END AS BIGINT) AS load_seq
FROM events WHERE ts >= TIMESTAMP '2024-01-25' AND user_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST) = 1
"""


def _last_present_value_sql(field: str, extract_sql=sql.text) -> str:
    is_present = f"json_exists(doc, '$.{field}')"
    return f"last({extract_sql('doc', f'$.{field}')} ORDER BY batch_no, record_id) FILTER ({is_present}) AS {field}"


PATCHED_CONTACTS = f"""
SELECT {sql.integer("doc", "$.id")} AS id, {_last_present_value_sql("email")}, {_last_present_value_sql("company")},
       {_last_present_value_sql("plan")}, {_last_present_value_sql("seats", sql.integer)}, CAST(max(batch_no) AS BIGINT) AS load_seq
FROM {sql.objects("contacts")} WHERE id IS NOT NULL GROUP BY id
"""


def customer_versions_sql(tracked_columns: str) -> str:
    """Return SQL with one SCD2 row per customer and run of consecutive snapshots with unchanged `tracked_columns`."""
    return f"""
    SELECT customer_id, {sql.run_time("min(batch_no)")} AS valid_from,
           {sql.run_time("last(next_batch ORDER BY turn)")} AS valid_to, {tracked_columns}
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY customer_id, {tracked_columns} ORDER BY turn) AS series
          FROM db_customers JOIN (
              SELECT batch_no, row_number() OVER runs AS turn, lead(batch_no) OVER runs AS next_batch
              FROM db_customers GROUP BY batch_no WINDOW runs AS (ORDER BY batch_no)) USING (batch_no))
    GROUP BY customer_id, {tracked_columns}, series"""


CUSTOMER_HISTORY = customer_versions_sql(
    "full_name, email, country, tier, credit_limit"
)

SYNCED_CUSTOMERS = f"""
SELECT customer_id, full_name, email, country, tier, credit_limit,
       CAST((epoch(valid_from) - epoch({sql.at("2024-01-01")})) / 604800 AS BIGINT) AS load_seq
FROM ({CUSTOMER_HISTORY}) WHERE valid_to IS NULL
"""

STOCK_HISTORY = f"""
WITH changes AS (
    SELECT *, {sql.run_time("batch_no")} AS valid_from FROM db_stock
    WINDOW earlier AS (PARTITION BY product_id, depot_id ORDER BY batch_no)
    QUALIFY lag(batch_no) OVER earlier IS NULL OR on_hand IS DISTINCT FROM lag(on_hand) OVER earlier
         OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER earlier
         OR counted_on IS DISTINCT FROM lag(counted_on) OVER earlier)
SELECT product_id, depot_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id, depot_id ORDER BY batch_no) AS valid_to,
       on_hand, unit_cost, counted_on
FROM changes
"""

CURRENT_TICKET_COMMENTS = f"""
WITH tickets AS (
    SELECT *, {sql.integer("doc", "$.id")} AS id FROM {sql.objects("tickets")} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, record_id DESC) = 1)
SELECT id, item_no, record_id, {sql.text("item", "$.author")} AS author, {sql.text("item", "$.body")} AS body,
       len({sql.items("item", "$.files")}) AS file_count, CAST(batch_no AS BIGINT) AS load_seq
FROM (SELECT *, {sql.unnest_items("doc", "$.comments")} FROM tickets)
"""

ORDERS_MERGED_WITH_LOOKBACK = f"""
SELECT order_id, row_version, status, amount, updated_at, CAST(batch_no AS BIGINT) AS load_seq
FROM {sql.with_previous_watermark("db_orders", "updated_at")}
WHERE updated_at >= coalesce(mark_before - INTERVAL 48 HOUR, updated_at)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, row_version DESC, batch_no) = 1
"""

BACKFILLED_ORDERS = f"""
SELECT order_id, row_version, updated_at,
       CAST(CASE WHEN updated_at >= {sql.at("2024-01-15")} THEN 1 WHEN updated_at >= {sql.at("2024-01-08")} THEN 2
                 WHEN updated_at >= {sql.at("2024-01-01")} THEN 3 ELSE 4 END AS BIGINT) AS load_seq
FROM db_orders WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, row_version DESC) = 1
"""

COMPACTED_ORDERS = """
SELECT order_id, row_version, customer_id, status, amount, updated_at, CAST(batch_no AS BIGINT) AS load_seq,
       count(DISTINCT row_version) OVER per_order AS version_count, count(*) OVER per_order AS row_count
FROM db_orders WINDOW per_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, row_version DESC, batch_no) = 1
"""

STOCK_WITHOUT_SECOND_LOAD = """
SELECT product_id, depot_id, on_hand, unit_cost, counted_on, CAST(batch_no AS BIGINT) AS load_seq, restored
FROM (SELECT *, max(batch_no) OVER (PARTITION BY product_id, depot_id) = 2 AS restored FROM db_stock)
WHERE batch_no != 2 QUALIFY row_number() OVER (PARTITION BY product_id, depot_id ORDER BY batch_no DESC) = 1
"""
