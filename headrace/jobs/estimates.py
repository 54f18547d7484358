"""Approximate profiling jobs that help choose keys, cursors, lookback windows and timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from headrace.functions.times import utc_date
from headrace.jobs.inputs import PAYLOADS, read_table, read_reports_and_specs
from headrace.jobs.outputs import labelled, write_result_table
from headrace.monitoring.durations import duration_quantiles
from headrace.operators import lateness, sketches
from headrace.operators.normalize import DOC_COL

_KEY_COLUMNS = {
    "db_orders": ("customer_id", "order_id"),
    "db_events": ("customer_id",),
    "db_stock": ("depot_id",),
}


def approx_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the completeness and approximate cardinality of each raw JSON field to find key and cursor candidates."""
    return sketches.profile_fields(
        PAYLOADS.objects(read_table(spark, sf_dir, "api_records")),
        DOC_COL,
        ["resource"],
    )


def approx_key_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct order counts from persisted daily sketches."""
    order_writes = read_table(spark, sf_dir, "db_orders").filter(
        "updated_at IS NOT NULL"
    )
    daily_sketches = sketches.daily_key_sketches(
        order_writes, utc_date("updated_at"), "order_id"
    )
    return sketches.estimate_key_growth(
        write_result_table(daily_sketches, "order_key_sketches")
    )


def approx_lateness_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-run quantiles of how many seconds late order writes lag the watermark, to size a lookback window."""
    orders = read_table(spark, sf_dir, "db_orders")
    watermarks = lateness.watermarks_by_run(orders, "updated_at")
    late_writes = lateness.find_late_writes(
        orders, watermarks, "updated_at", ["order_id", "row_version"]
    )
    return late_writes.groupBy("batch_no").agg(
        count("*").alias("late_writes"),
        *sketches.approx_quantile_aggs(
            "lag_seconds", {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
        ),
        F.max("lag_seconds").alias("max_lag"),
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values that make up over 1% of a key column, to detect skew before partitioning reads or merging on it."""
    hot_keys_by_table = {
        name: sketches.find_heavy_hitters(
            read_table(spark, sf_dir, name), columns, min_share=0.01
        )
        for name, columns in _KEY_COLUMNS.items()
    }
    return labelled("table_name", hot_keys_by_table)


def approx_run_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail run durations per tenant and source type, to set schedules and timeouts."""
    return duration_quantiles(*read_reports_and_specs(spark, sf_dir))
