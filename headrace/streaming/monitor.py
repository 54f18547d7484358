"""Streaming aggregation of run metrics from run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from headrace.functions.times import truncate_to_utc_hour
from headrace.monitoring.runs import IS_FINAL_SQL, run_aggregates, normalize_reports
from headrace.streaming.sinks import RunningTotals


def completed_runs(reports_df: DataFrame) -> DataFrame:
    """Return the final reports from a stream or table with their UTC completion hour. Duplicates are kept."""
    final_df = normalize_reports(reports_df.filter(IS_FINAL_SQL)).filter(
        "completed_at IS NOT NULL"
    )
    is_failed = col("status") == "failed"
    hour_start = truncate_to_utc_hour("completed_at")
    return final_df.select(
        "report_id",
        "spec_id",
        is_failed.alias("failed"),
        "rows_loaded",
        hour_start.alias("hour_start"),
    )


def create_hourly_totals_sink(table: str, specs_df: DataFrame) -> RunningTotals:
    """Create a sink for `completed_runs` that totals runs, failures and rows by source type and hour in `table`."""

    def aggregate_runs(runs_df: DataFrame) -> DataFrame:
        spec_totals_df = runs_df.groupBy("spec_id", "hour_start").agg(*run_aggregates())
        return (
            spec_totals_df.join(
                specs_df.select("spec_id", "source_type"), "spec_id", "left"
            )
            .groupBy(
                coalesce("source_type", lit("unknown")).alias("source_type"),
                "hour_start",
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("runs", "failures", "rows_loaded")
                )
            )
        )

    return RunningTotals(
        table, ("report_id",), ("source_type", "hour_start"), aggregate_runs
    )
