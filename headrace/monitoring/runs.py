"""Run history built from posted reports, which can be late or duplicated and have string timestamps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from headrace.functions.times import (
    MICROS_PER_SECOND,
    parse_timestamp_sql,
    micros_between,
    timestamp_literal_sql,
    utc_date,
)
from headrace.operators.joins import join_skewed
from headrace.operators.merge import top_row_sql
from headrace.operators.ordered import Timeline

IS_FINAL_SQL = "status IN ('success', 'failed')"
RUN_ORDER = ("started_at", "report_id")


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Parse timestamps (null if invalid) and fill null run IDs, row counts and error messages with '' or 0."""
    return reports.selectExpr(
        "report_id",
        "spec_id",
        "coalesce(run_id, '') AS run_id",
        "status",
        f"{parse_timestamp_sql('started_at')} AS started_at",
        f"{parse_timestamp_sql('completed_at')} AS completed_at",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "coalesce(error_message, '') AS error_message",
    )


def get_final_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated success and failure reports with `report_id`, `spec_id`, `failed` and the given `columns`."""
    final_reports = normalize_reports(reports.filter(IS_FINAL_SQL))
    return final_reports.selectExpr(
        "report_id", "spec_id", "status = 'failed' AS failed", *columns
    ).distinct()


def get_started_runs(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of `get_final_reports` that have a valid `started_at`."""
    return get_final_reports(reports, "started_at", *columns).filter(
        "started_at IS NOT NULL"
    )


def get_timed_successes(reports: DataFrame) -> DataFrame:
    """Return successful runs that have valid timestamps, with `rows_loaded` and the duration in `micros`."""
    runs = get_started_runs(reports, "completed_at", "rows_loaded").filter(
        "NOT failed AND completed_at >= started_at"
    )
    return runs.select(
        "spec_id",
        "rows_loaded",
        micros_between("started_at", "completed_at").alias("micros"),
    )


def run_aggregates() -> list[Column]:
    """Return aggregate expressions over final reports: `runs`, `failures` and `rows_loaded` by successful runs."""
    return [
        count("*").alias("runs"),
        count_if("failed").alias("failures"),
        expr("sum(IF(failed, 0, rows_loaded))").alias("rows_loaded"),
    ]


def get_current_runs(reports: DataFrame) -> DataFrame:
    """Return one report per run, preferring final reports and then the latest one.

    Reports are grouped by run ID. A report without one is treated as a separate run.
    """
    deduplicated = normalize_reports(reports.distinct())
    top_report = expr(top_row_sql(deduplicated.columns, [IS_FINAL_SQL, "report_id"]))
    return (
        deduplicated.groupBy(
            "spec_id", "run_id", when(col("run_id") == "", col("report_id"))
        )
        .agg(top_report.alias("deciding"), count("*").alias("report_count"))
        .select("deciding.*", "report_count")
    )


def find_abandoned_runs(reports: DataFrame, started_before: datetime) -> DataFrame:
    """Find runs claimed before `started_before` that never finished, and flag whether the load has since succeeded."""
    normalized = normalize_reports(reports)
    abandoned_runs = (
        normalized.filter("run_id != ''")
        .groupBy("spec_id", "run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            expr(f"bool_or({IS_FINAL_SQL})").alias("has_ended"),
        )
        .filter(
            f"NOT has_ended AND started_at < {timestamp_literal_sql(started_before)}"
        )
    )
    last_successes = (
        normalized.filter("status = 'success'")
        .groupBy("spec_id")
        .agg(F.max("started_at").alias("last_success"))
    )
    return join_skewed(abandoned_runs, last_successes, ["spec_id"], "left").selectExpr(
        "spec_id",
        "run_id",
        "started_at",
        "coalesce(last_success > started_at, false) AS made_up_for",
    )


def daily_summary(reports: DataFrame, specs: DataFrame) -> DataFrame:
    """Total runs, failures, rows and run time per tenant, dataset and UTC day, pre-aggregating before the join."""
    duration_micros = greatest(micros_between("started_at", "completed_at"), lit(0))
    per_spec = (
        get_started_runs(reports, "completed_at", "rows_loaded")
        .groupBy("spec_id", utc_date("started_at").alias("run_date"))
        .agg(*run_aggregates(), F.sum(duration_micros).alias("busy_micros"))
    )
    return (
        per_spec.join(specs.select("spec_id", "tenant", "dataset_name"), "spec_id")
        .groupBy("tenant", "dataset_name", "run_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("runs", "failures", "rows_loaded")),
            (F.sum("busy_micros") / MICROS_PER_SECOND).alias("busy_seconds"),
        )
    )


def compute_freshness(
    reports: DataFrame, specs: DataFrame, now: datetime, stale_after: timedelta
) -> DataFrame:
    """Summarize how recently enabled loads last succeeded as of `now`, per tenant and dataset."""
    last_successes = (
        normalize_reports(reports.filter("status = 'success'"))
        .filter(f"completed_at <= {timestamp_literal_sql(now)}")
        .groupBy("spec_id")
        .agg(F.max("completed_at").alias("last_success"))
    )
    return (
        specs.filter("enabled IS NOT FALSE")
        .join(last_successes, "spec_id", "left")
        .groupBy("tenant", "dataset_name")
        .agg(
            count("*").alias("specs"),
            count_if(isnull("last_success")).alias("never_loaded"),
            expr(
                f"count_if(last_success < {timestamp_literal_sql(now - stale_after)})"
            ).alias("stale_specs"),
            F.min("last_success").alias("oldest_success"),
            F.max("last_success").alias("newest_success"),
        )
    )


def find_outages(reports: DataFrame) -> DataFrame:
    """Find each load's streaks of consecutive failures by grouping failures on the next successful run."""
    timeline = Timeline.of(
        get_started_runs(reports, "error_message"), ["spec_id"], RUN_ORDER
    )
    sort_key = struct(*RUN_ORDER)
    return (
        timeline.with_next("recovery", when(~col("failed"), sort_key))
        .rows.filter("failed")
        .groupBy("spec_id", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("failures"),
            max_by("error_message", sort_key).alias("last_error"),
        )
        .selectExpr(
            "first.report_id AS first_report_id",
            "spec_id",
            "first.started_at AS first_failed_at",
            "failures",
            "last_error",
            "recovery.started_at AS recovered_at",
        )
    )


def find_volume_anomalies(
    reports: DataFrame, baseline_runs: int = 7, factor: int = 3
) -> DataFrame:
    """Find successful runs whose row count is over `factor` times above or below the load's trailing median."""
    successes = Timeline.of(
        get_started_runs(reports, "rows_loaded").filter("NOT failed"),
        ["spec_id"],
        RUN_ORDER,
    )
    rows_loaded, baseline = (
        col(name).cast("decimal(20, 0)") for name in ("rows_loaded", "baseline")
    )
    anomaly_type = when(rows_loaded > factor * baseline, "spike").when(
        factor * rows_loaded < baseline, "drop"
    )
    return (
        successes.with_recent("recent", col("rows_loaded"), baseline_runs)
        .rows.filter(size("recent") == baseline_runs)
        .withColumn("baseline", get(sort_array("recent"), baseline_runs // 2))
        .select(
            "report_id",
            "spec_id",
            "rows_loaded",
            "baseline",
            anomaly_type.alias("kind"),
        )
        .filter("baseline > 0 AND kind IS NOT NULL")
    )
