"""DuckDB reference queries for the jobs in `rest`."""

from headrace.jobs import shared_sql as sql

_ACCOUNT = "regexp_extract(start_url, '[?&]account=([^&]*)', 1)"


def _responses_sql(resources: str) -> str:
    return f"""(
        SELECT *, TRY_CAST(body AS JSON) AS page, count(*) OVER (PARTITION BY batch_no, url) AS attempts,
               nullif(regexp_extract(link_header, '<([^>]*)>; *rel="next"', 1), '') AS next_url
        FROM api_pages WHERE resource IN ({resources})
        QUALIFY row_number() OVER (PARTITION BY batch_no, url ORDER BY response_id DESC) = 1)"""


def _pagination_steps_sql(resources: str, predicate: str = "true") -> str:
    """Build a subquery that follows next-page links from each first page. Only the final step has an `outcome`."""
    return f"""(
        WITH RECURSIVE answers AS {_responses_sql(resources)},
        steps AS (
            SELECT batch_no, url AS start_url, url, CAST([] AS VARCHAR[]) AS visited
            FROM answers WHERE NOT regexp_matches(url, '[?&]page=') AND {predicate}
            UNION ALL
            SELECT batch_no, start_url, next_url, list_append(visited, url)
            FROM steps JOIN answers USING (batch_no, url)
            WHERE NOT list_contains(visited, url) AND status_code = 200 AND json_type(page) = 'ARRAY'
              AND next_url IS NOT NULL)
        SELECT batch_no, start_url, CAST(len(visited) AS INT) AS page_no, response_id, page, attempts,
               CASE WHEN list_contains(visited, url) THEN 'cycle' WHEN response_id IS NULL THEN 'missing_page'
                    WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                    WHEN json_type(page) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
                    WHEN next_url IS NULL THEN 'complete' END AS outcome
        FROM steps LEFT JOIN answers USING (batch_no, url))"""


def _paginated_items_sql(resources: str, predicate: str = "true") -> str:
    return f"""(
        SELECT batch_no, start_url, page_no, response_id, {sql.unnest_items("page")}
        FROM (SELECT * FROM {_pagination_steps_sql(resources, predicate)}
              QUALIFY max(outcome) OVER (PARTITION BY batch_no, start_url) = 'complete'))"""


INVOICE_ITEMS = _paginated_items_sql("'invoices'")

OFFSET_PAGINATED_USERS = f"""
WITH RECURSIVE pages AS (
    SELECT batch_no, regexp_extract(url, '[?&]account=([^&]*)', 1) AS account, page,
           TRY_CAST(regexp_extract(url, '[?&]offset=([^&]*)', 1) AS BIGINT) AS page_offset,
           len({sql.items("page", "$.data")}) AS size
    FROM {_responses_sql("'users'")} WHERE status_code = 200 AND json_type(page, '$.data') = 'ARRAY'),
steps AS (
    SELECT *, {sql.integer("page", "$.total")} AS total FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT pages.*, total FROM steps JOIN pages USING (batch_no, account)
    WHERE pages.page_offset = steps.page_offset + 100 AND steps.size > 0
      AND (total IS NULL OR pages.page_offset < total)),
complete AS (
    SELECT * FROM steps
    QUALIFY bool_or(size = 0 OR page_offset + 100 >= total) OVER (PARTITION BY batch_no, account))
SELECT batch_no, account, page_offset, item_no, {sql.integer("item", "$.id")} AS id,
       {sql.text("item", "$.name")} AS name, {sql.boolean("item", "$.active")} AS active
FROM (SELECT *, {sql.unnest_items("page", "$.data")} FROM complete)
"""

LINK_PAGINATED_INVOICES = f"""
SELECT batch_no, start_url, page_no, item_no, {sql.integer("item", "$.id")} AS id,
       {sql.text("item", "$.status")} AS status, {sql.integer("item", "$.total_cents")} AS total_cents
FROM {INVOICE_ITEMS}
"""

ACTIVE_PLANS = f"""
SELECT batch_no, {_ACCOUNT} AS account, {sql.integer("item", "$.id")} AS id, {sql.text("item", "$.title")} AS title,
       {sql.number("item", "$.price")} AS price
FROM {_paginated_items_sql("'plans'", "regexp_matches(url, '[?&]state=active(&|$)')")}
"""

MERGED_INVOICES = f"""
WITH invoices AS (
    SELECT *, {sql.integer("item", "$.id")} AS id, {sql.parse_timestamp(sql.text("item", "$.updated_at"))} AS updated_at
    FROM {INVOICE_ITEMS} WHERE id IS NOT NULL)
SELECT id, {sql.text("item", "$.status")} AS status, {sql.integer("item", "$.total_cents")} AS total_cents,
       {sql.text("item", "$.payer.country")} AS payer__country, updated_at,
       len({sql.items("item", "$.lines")}) AS line_count, load_seq
FROM {sql.incrementally_loaded_rows("invoices", "updated_at", "id", sql.at("2024-01-01"))}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, updated_at DESC, response_id DESC, item_no DESC) = 1
"""

PAGINATION_OUTCOMES = f"""
SELECT batch_no, start_url, max(outcome) AS outcome, count(*) FILTER (is_good) AS pages,
       CAST(coalesce(sum(json_array_length(page)) FILTER (is_good), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(attempts - 1) FILTER (outcome IS DISTINCT FROM 'cycle'), 0) AS BIGINT) AS extra_attempts
FROM (SELECT *, coalesce(outcome = 'complete', true) AS is_good FROM {_pagination_steps_sql("'invoices', 'plans'")})
GROUP BY batch_no, start_url
"""

DUPLICATE_INVOICES = f"""
SELECT batch_no, start_url, count(DISTINCT id) AS ids, count(id) - ids AS extra_items,
       count(DISTINCT id) FILTER (page_no > first_page) AS ids_on_several_pages
FROM (SELECT *, {sql.integer("item", "$.id")} AS id,
             min(page_no) OVER (PARTITION BY batch_no, start_url, id) AS first_page
      FROM {INVOICE_ITEMS})
GROUP BY batch_no, start_url HAVING extra_items > 0
"""

RETRY_OUTCOMES = """
SELECT batch_no, resource,
       CASE WHEN statuses[1] IS NULL THEN 'timeout' WHEN statuses[1] = 200 THEN 'none'
            WHEN statuses[1] = 429 THEN 'throttled' WHEN statuses[1] IN (401, 403) THEN 'denied'
            WHEN statuses[1] >= 500 THEN 'server_error' ELSE 'other' END AS first_failure,
       count(*) AS requests, CAST(sum(len(statuses)) AS BIGINT) AS attempts, max(len(statuses)) AS most_attempts,
       count(*) FILTER (statuses[-1] = 200) AS answered
FROM (SELECT batch_no, resource, list(status_code ORDER BY response_id) AS statuses
      FROM api_pages GROUP BY batch_no, resource, url)
GROUP BY ALL
"""
