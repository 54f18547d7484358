"""Schedule adherence metrics for loads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from headrace.functions.cron import with_next_fire_time
from headrace.functions.times import seconds_between
from headrace.monitoring.runs import RUN_ORDER, get_started_runs
from headrace.operators.joins import join_skewed
from headrace.operators.ordered import Timeline


def compute_schedule_delays(
    reports: DataFrame, specs: DataFrame, allowance: timedelta
) -> DataFrame:
    """Summarize the start delays of each load's scheduled runs, to help detect an overloaded worker.

    A run is due at the first cron fire time after the load's previous run started. Triggered runs are not evaluated.
    A run is late if its delay exceeds `allowance`, and early if it started before it was due.
    """
    timeline = Timeline.of(get_started_runs(reports, "run_id"), ["spec_id"], RUN_ORDER)
    runs = timeline.with_previous("previous_start", col("started_at")).rows.filter(
        "run_id = ''"
    )
    scheduled_runs = join_skewed(runs, specs.select("spec_id", "schedule"), ["spec_id"])
    delay = col("delay")
    return (
        with_next_fire_time(scheduled_runs, "schedule", "previous_start", "due_at")
        .filter("due_at IS NOT NULL")
        .withColumn("delay", seconds_between("due_at", "started_at"))
        .groupBy("spec_id")
        .agg(
            count("*").alias("runs"),
            count_if(delay < 0).alias("early_runs"),
            count_if(delay > allowance.total_seconds()).alias("late_runs"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
