"""Monitoring reports on historical load runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headrace.functions.times import timestamp_literal_sql
from headrace.jobs.inputs import NOW, RUN_INTERVAL, read_table, read_reports_and_specs
from headrace.jobs.outputs import write_result_table
from headrace.monitoring import failure_risk, runs, volumes
from headrace.monitoring.durations import fit_duration_model
from headrace.monitoring.error_groups import group_errors
from headrace.monitoring.schedules import compute_schedule_delays
from headrace.storage.scratch import materialize


def rows_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each load, summed over its jobs and data tables."""
    return volumes.rows_per_load(read_table(spark, sf_dir, "load_metrics"))


def table_volume_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize loaded row counts and the number of writers per destination table."""
    return volumes.rows_per_table(
        read_table(spark, sf_dir, "load_metrics"),
        read_table(spark, sf_dir, "load_specs"),
    )


def run_status_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate run reports to one row per run with its current status, and write the result to a table."""
    return write_result_table(
        runs.get_current_runs(read_table(spark, sf_dir, "run_reports")), "runs"
    )


def abandoned_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find triggered runs claimed over six hours ago that have no final report, most likely due to a lost worker."""
    return runs.find_abandoned_runs(
        read_table(spark, sf_dir, "run_reports"), NOW - timedelta(hours=6)
    )


def schedule_delay_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each load's scheduled runs that started early or over five minutes late, and report the maximum delay."""
    return compute_schedule_delays(
        *read_reports_and_specs(spark, sf_dir), allowance=timedelta(minutes=5)
    )


def run_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate run counts, failures, loaded rows and run duration by tenant, dataset and day."""
    return runs.daily_summary(*read_reports_and_specs(spark, sf_dir))


def dataset_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the freshness of each dataset, treating a load as stale after 24 hours without a successful run."""
    return runs.compute_freshness(
        *read_reports_and_specs(spark, sf_dir), NOW, stale_after=timedelta(hours=24)
    )


def failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each load's streaks of consecutive failures, with their length, last error and recovery time."""
    return runs.find_outages(read_table(spark, sf_dir, "run_reports"))


def load_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful runs whose row count is over 3x or under 1/3 of the median of the previous seven."""
    return runs.find_volume_anomalies(read_table(spark, sf_dir, "run_reports"))


def run_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the fixed and per-row run duration of each source type, for planning large loads and backfills."""
    return fit_duration_model(*read_reports_and_specs(spark, sf_dir))


def run_failure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and persist a failure risk model on all but the last week of runs, then score the held-out week."""
    features_df = materialize(
        failure_risk.build_run_features(*read_reports_and_specs(spark, sf_dir))
    )
    is_training = expr(f"started_at < {timestamp_literal_sql(NOW - RUN_INTERVAL)}")
    model_df = write_result_table(
        failure_risk.fit(features_df.filter(is_training)), "failure_model"
    )
    scored_df = failure_risk.score(features_df.filter(~is_training), model_df)
    return scored_df.select("report_id", "spec_id", "failed", "failure_risk")


def error_message_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and count failed runs by error message template to identify recurring causes."""
    return group_errors(read_table(spark, sf_dir, "run_reports"))
