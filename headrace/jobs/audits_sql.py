"""DuckDB SQL reference queries for the jobs in `audits`."""

from headrace.jobs import shared_sql as sql
from headrace.jobs.merges_sql import customer_versions_sql

LATE_WRITES = f"""
WITH writes AS (
    SELECT *, coalesce(updated_at < mark_before, false) AS is_late
    FROM {sql.with_previous_watermark("db_orders", "updated_at")} WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, row_version, updated_at ORDER BY batch_no) = 1)
SELECT order_id, row_version, updated_at, batch_no,
       (epoch_us(mark_before) - epoch_us(updated_at)) // 1000000 AS lag_seconds,
       EXISTS (SELECT 1 FROM writes AS other WHERE other.order_id = writes.order_id AND NOT other.is_late
               AND other.updated_at > writes.updated_at) AS superseded
FROM writes WHERE is_late
"""

LOOKBACK_OUTCOMES = f"""
WITH offered AS (
    SELECT *, updated_at < mark_before AS is_below,
           row_number() OVER (PARTITION BY order_id, row_version, updated_at ORDER BY batch_no) = 1 AS is_new
    FROM {sql.with_previous_watermark("db_orders", "updated_at")}),
tried AS (
    SELECT *, updated_at >= mark_before - to_hours(lookback_hours) AS is_read
    FROM (SELECT *, unnest([1, 6, 24, 48, 168]) AS lookback_hours FROM offered))
SELECT batch_no, lookback_hours, count(*) FILTER (is_below AND is_read) AS extra_rows,
       count(*) FILTER (is_new AND is_below AND is_read) AS caught_writes,
       count(*) FILTER (is_new AND NOT is_read) AS missed_writes
FROM tried GROUP BY ALL
"""

MISSING_AND_STALE_ORDERS = f"""
WITH target AS (
    SELECT order_id, row_version AS target_version
    FROM {sql.incrementally_loaded_rows("db_orders", "updated_at", "order_id")} {sql.QUALIFY_LATEST_ORDER})
SELECT order_id, CASE WHEN target_version IS NULL THEN 'missing' ELSE 'stale' END AS finding,
       source_version, target_version
FROM (SELECT order_id, max(row_version) AS source_version FROM db_orders GROUP BY order_id)
LEFT JOIN target USING (order_id) WHERE source_version IS DISTINCT FROM target_version
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN older.{name} IS DISTINCT FROM newer.{name} THEN '{name}' END"
    for name in ("full_name", "email", "country", "tier", "credit_limit")
)

CUSTOMER_CHANGES = f"""
WITH older AS (
    SELECT * REPLACE (next_batch AS batch_no) FROM db_customers JOIN (
        SELECT batch_no, lead(batch_no) OVER (ORDER BY batch_no) AS next_batch FROM db_customers GROUP BY batch_no)
    USING (batch_no) WHERE next_batch IS NOT NULL)
SELECT batch_no, customer_id,
       CASE WHEN older.batch_no IS NULL THEN 'insert' WHEN newer.batch_no IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       CASE WHEN change = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS}) ELSE '' END AS changed_columns
FROM older FULL JOIN db_customers AS newer USING (batch_no, customer_id)
WHERE change != 'update' OR changed_columns != ''
"""

ORDERS_WITH_CUSTOMER_VERSION = f"""
WITH orders_now AS (
    SELECT * FROM db_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC, batch_no DESC) = 1)
SELECT order_id, orders_now.customer_id, created_at, valid_from, tier, country
FROM orders_now LEFT JOIN ({customer_versions_sql("tier, country")}) AS versions
  ON versions.customer_id = orders_now.customer_id AND created_at >= valid_from
 AND created_at < coalesce(valid_to, 'infinity')
"""

ORPHANED_ROWS = """
WITH referring AS (
    SELECT 'db_orders' AS table_name, batch_no, customer_id FROM db_orders
    UNION ALL SELECT 'db_events', batch_no, customer_id FROM db_events),
known AS (SELECT customer_id, min(batch_no) AS first_batch FROM db_customers GROUP BY customer_id)
SELECT table_name, batch_no, customer_id, count(*) AS row_count,
       CASE WHEN first_batch < batch_no THEN 'deleted' WHEN first_batch > batch_no THEN 'early'
            ELSE 'unknown' END AS cause
FROM referring ANTI JOIN db_customers USING (batch_no, customer_id) LEFT JOIN known USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def _key_quality_sql(table: str, *key_columns: str) -> str:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key_columns)
    return f"""
    SELECT '{table}' AS table_name, '{",".join(key_columns)}' AS key_columns, batch_no,
           CAST(sum(copies) AS BIGINT) AS row_count,
           CAST(coalesce(sum(copies) FILTER (is_null), 0) AS BIGINT) AS null_key_rows,
           count(*) FILTER (NOT is_null) AS distinct_keys,
           count(*) FILTER (NOT is_null AND copies > 1) AS repeated_keys,
           count(*) FILTER (NOT is_null AND variants > 1) AS conflicting_keys
    FROM (SELECT batch_no, {has_null_key} AS is_null, sum(copies) AS copies, count(*) AS variants
          FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY batch_no, {", ".join(key_columns)})
    GROUP BY batch_no"""


CANDIDATE_KEY_QUALITY = " UNION ALL ".join(
    [
        _key_quality_sql("db_orders", "order_id"),
        _key_quality_sql("db_orders", "order_id", "updated_at"),
        _key_quality_sql("db_customers", "email"),
        _key_quality_sql("db_stock", "product_id"),
        _key_quality_sql("db_stock", "product_id", "depot_id"),
        _key_quality_sql("db_events", "event_id", "field_name"),
    ]
)

DUPLICATE_FILES = """
SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path,
       octet_length(content) AS size_bytes, count(*) OVER (PARTITION BY content) AS group_size
FROM (SELECT * FROM bucket_files QUALIFY batch_no = max(batch_no) OVER (PARTITION BY path))
WHERE size_bytes > 0 QUALIFY path != original_path
"""

PATHS_BY_GLOB = r"""
SELECT DISTINCT pattern, path FROM bucket_files JOIN (
    VALUES ('**/*', '.*'), ('*.csv', '[^/]*\.csv'), ('**/*.jsonl', '.*\.jsonl'),
           ('shipments/*/*/*.csv', 'shipments/[^/]*/[^/]*/[^/]*\.csv'),
           ('archive/**/drop-*', 'archive/(.*/)?drop-[^/]*')
) AS globs(pattern, regex) ON regexp_full_match(path, regex, 's')
"""
