"""DuckDB SQL equivalents for the query columns that can be expressed in SQL."""

# Water-filling: a source's target is its weight times a common level, capped at what the source can supply. Compute
# one candidate level as each source is exhausted in turn; the maximum is the correct level.
MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER run_out - source_size))
           / (sum(weight) OVER () - sum(weight) OVER run_out + weight) AS level
    FROM sources WINDOW run_out AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
