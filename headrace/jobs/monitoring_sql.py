"""DuckDB reference queries for the jobs in `monitoring`."""

from headrace.jobs import shared_sql as sql

_PARSED_METRICS = f"""(
    SELECT *, TRY_CAST(items_count AS JSON) AS doc, NOT starts_with(table_name, '_ingest_') AS is_data,
           coalesce({sql.integer("doc", "$")}, TRY_CAST(trunc({sql.number("doc", "$")}) AS BIGINT), 0) AS counted
    FROM load_metrics)"""

_REPORTS = f"""(
    SELECT DISTINCT report_id, spec_id, coalesce(run_id, '') AS run_id, status,
           {sql.parse_timestamp("started_at")} AS started_at, {sql.parse_timestamp("completed_at")} AS completed_at,
           coalesce(rows_loaded, 0) AS rows_loaded, coalesce(error_message, '') AS error_message
    FROM run_reports)"""

FINAL_REPORTS = f"""(
    SELECT *, status = 'failed' AS failed, epoch_us(completed_at) - epoch_us(started_at) AS micros
    FROM {_REPORTS} WHERE status IN ('success', 'failed'))"""

RUN_AGGREGATES = """
    count(*) AS runs, count(*) FILTER (failed) AS failures,
    CAST(coalesce(sum(rows_loaded) FILTER (NOT failed), 0) AS BIGINT) AS rows_loaded"""

ROWS_PER_LOAD = f"""
SELECT load_id, CAST(coalesce(sum(counted) FILTER (is_data), 0) AS BIGINT) AS rows_loaded
FROM {_PARSED_METRICS} GROUP BY load_id
"""

ROWS_PER_ROOT_TABLE = f"""
SELECT tenant, dataset_name, split_part(table_name, '__', 1) AS root_table, count(DISTINCT load_id) AS loads,
       count(DISTINCT spec_id) AS writers, CAST(sum(counted) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(counted) FILTER (contains(table_name, '__')), 0) AS BIGINT) AS child_rows
FROM {_PARSED_METRICS} JOIN load_specs USING (spec_id) WHERE is_data GROUP BY ALL
"""

CURRENT_RUNS = f"""
SELECT *, count(*) OVER run AS report_count FROM {_REPORTS}
WINDOW run AS (PARTITION BY spec_id, run_id, CASE WHEN run_id = '' THEN report_id END)
QUALIFY row_number() OVER (run ORDER BY status IN ('success', 'failed') DESC, report_id DESC) = 1
"""

ABANDONED_RUNS = f"""
WITH unfinished AS (
    SELECT spec_id, run_id, min(started_at) AS started_at
    FROM {_REPORTS} ANTI JOIN {FINAL_REPORTS} USING (spec_id, run_id) WHERE run_id != '' GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM {FINAL_REPORTS} AS later WHERE later.spec_id = unfinished.spec_id
                  AND NOT later.failed AND later.started_at > unfinished.started_at) AS made_up_for
FROM unfinished WHERE started_at < {sql.at("2024-01-29")} - INTERVAL 6 HOUR
"""

DAILY_RUN_TOTALS = f"""
SELECT tenant, dataset_name, {sql.utc_date("started_at")} AS run_date, {RUN_AGGREGATES},
       coalesce(sum(micros) FILTER (micros >= 0), 0) / 1e6 AS busy_seconds
FROM {FINAL_REPORTS} JOIN load_specs USING (spec_id) WHERE started_at IS NOT NULL GROUP BY ALL
"""

DATASET_FRESHNESS = f"""
WITH last_successes AS (
    SELECT spec_id, max(completed_at) AS last_success FROM {FINAL_REPORTS}
    WHERE NOT failed AND completed_at <= {sql.at("2024-01-29")} GROUP BY spec_id)
SELECT tenant, dataset_name, count(*) AS specs, count(*) - count(last_success) AS never_loaded,
       count(*) FILTER (last_success < {sql.at("2024-01-28")}) AS stale_specs,
       min(last_success) AS oldest_success, max(last_success) AS newest_success
FROM load_specs LEFT JOIN last_successes USING (spec_id) WHERE enabled IS NOT FALSE GROUP BY ALL
"""

FAILURE_STREAKS = f"""
SELECT first(report_id ORDER BY started_at, report_id) AS first_report_id, spec_id, min(started_at) AS first_failed_at,
       count(*) FILTER (failed) AS failures,
       last(error_message ORDER BY started_at, report_id) FILTER (failed) AS last_error,
       min(started_at) FILTER (NOT failed) AS recovered_at
FROM (SELECT *, count(*) FILTER (NOT failed) OVER (
          PARTITION BY spec_id ORDER BY started_at DESC, report_id DESC) AS successes_from_here
      FROM {FINAL_REPORTS} WHERE started_at IS NOT NULL)
GROUP BY spec_id, successes_from_here HAVING failures > 0
"""

VOLUME_ANOMALIES = f"""
SELECT report_id, spec_id, rows_loaded, baseline,
       CASE WHEN rows_loaded > 3 * CAST(baseline AS HUGEINT) THEN 'spike'
            WHEN 3 * CAST(rows_loaded AS HUGEINT) < baseline THEN 'drop' END AS kind
FROM (SELECT *, quantile_disc(rows_loaded, 0.5) OVER recent AS baseline FROM {FINAL_REPORTS}
      WHERE NOT failed AND started_at IS NOT NULL
      WINDOW recent AS (PARTITION BY spec_id ORDER BY started_at, report_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
      QUALIFY count(*) OVER recent = 7)
WHERE baseline > 0 AND kind IS NOT NULL
"""

DURATION_REGRESSIONS = f"""
SELECT source_type, count(*) AS runs, min(intercept) AS fixed_seconds, min(slope) AS seconds_per_row,
       sqrt(avg((seconds - intercept - slope * rows_loaded) ** 2)) AS rmse_seconds
FROM (SELECT source_type, rows_loaded, micros / 1e6 AS seconds,
             regr_intercept(seconds, rows_loaded) OVER kind AS intercept,
             regr_slope(seconds, rows_loaded) OVER kind AS slope
      FROM {FINAL_REPORTS} JOIN load_specs USING (spec_id) WHERE NOT failed AND micros >= 0
      WINDOW kind AS (PARTITION BY source_type) QUALIFY count(DISTINCT rows_loaded) OVER kind > 1)
GROUP BY source_type
"""
