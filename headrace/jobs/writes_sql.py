"""DuckDB reference queries for the jobs in `writes`."""

from headrace.jobs import shared_sql as sql

APPENDED_EVENTS = (
    f"SELECT {sql.EVENT_COLUMNS}, CAST(batch_no AS BIGINT) AS load_seq FROM db_events"
)

COMPACTED_EVENT_RUNS = """
SELECT CAST(batch_no AS BIGINT) AS load_seq, count(*) AS row_count,
       CASE WHEN batch_no = max(batch_no) OVER () THEN 1 ELSE count(*) OVER () - 1 END AS runs_together
FROM db_events GROUP BY batch_no
"""

LATEST_CUSTOMER_SNAPSHOT = """
SELECT * EXCLUDE (batch_no), CAST(batch_no AS BIGINT) AS load_seq
FROM db_customers WHERE batch_no = (SELECT max(batch_no) FROM db_customers)
"""

_SHOP_RUNS = """(
    SELECT unnest(coalesce(list(batch_no), [1])) AS batch_no FROM (
        SELECT batch_no FROM db_orders UNION SELECT batch_no FROM db_customers
        UNION SELECT batch_no FROM db_events))"""

SHOP_ROWS_BY_DISPOSITION = f"""
SELECT 'db_orders' AS table_name, order_id AS record_id, CAST(max(batch_no) AS BIGINT) AS load_seq
FROM db_orders GROUP BY order_id
UNION ALL
SELECT 'db_customers', customer_id, batch_no FROM db_customers WHERE batch_no = (SELECT max(batch_no) FROM {_SHOP_RUNS})
UNION ALL
SELECT 'db_events', event_id, batch_no FROM db_events
"""

SHOP_COMMITS = f"""
WITH commits AS (
    SELECT 'db_orders' AS table_name, batch_no AS load_seq, 'merge' AS operation,
           count(DISTINCT order_id) AS rows_committed
    FROM {_SHOP_RUNS} LEFT JOIN db_orders USING (batch_no) GROUP BY batch_no
    UNION ALL
    SELECT 'db_customers', batch_no, 'replace', count(customer_id)
    FROM {_SHOP_RUNS} LEFT JOIN db_customers USING (batch_no) GROUP BY batch_no
    UNION ALL
    SELECT 'db_events', batch_no, 'append', count(event_id)
    FROM {_SHOP_RUNS} LEFT JOIN db_events USING (batch_no) GROUP BY batch_no)
SELECT table_name, CAST(load_seq AS BIGINT) AS load_seq, operation, rows_committed,
       count(record_id) AS rows_still_current
FROM commits LEFT JOIN ({SHOP_ROWS_BY_DISPOSITION}) USING (table_name, load_seq) GROUP BY ALL
"""

EVOLVED_METERS = f"""
WITH RECURSIVE offered AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn, map(list(name), list(family)) AS families
    FROM (SELECT batch_no, keys[1] AS name, replace({sql.COMMON_TYPE}, 'bigint', 'double') AS family
          FROM {sql.json_values(enter_arrays=False)}
          WHERE resource = 'meters' AND len(keys) = 1 AND kind IS NOT NULL GROUP BY ALL)
    GROUP BY batch_no),
runs AS (
    SELECT turn, batch_no, families, true AS accepted FROM offered WHERE turn = 1
    UNION ALL
    SELECT turn, batch_no, CASE WHEN fits THEN map_concat(known, families) ELSE known END, fits
    FROM (SELECT offered.*, runs.families AS known,
                 len([name FOR name IN map_keys(known) IF known[name] != offered.families[name]]) = 0 AS fits
          FROM runs JOIN offered ON offered.turn = runs.turn + 1))
SELECT record_id, CAST(batch_no AS BIGINT) AS load_seq, {sql.integer("doc", "$.id")} AS id,
       {sql.number("doc", "$.reading")} AS reading, {sql.boolean("doc", "$.sealed")} AS sealed,
       {sql.text("doc", "$.site")} AS site, {sql.text("doc", "$.legacy_code")} AS legacy_code,
       {sql.integer("doc", "$.voltage")} AS voltage
FROM {sql.objects("meters")} WHERE batch_no NOT IN (SELECT batch_no FROM runs WHERE NOT accepted)
"""
