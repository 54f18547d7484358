"""Analysis of an incremental cursor across runs: its watermarks and the late-arriving writes it misses.

The input contains every row the source offered, with the run number in `batch_no`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lag

from headrace.functions.times import MICROS_PER_HOUR, micros_between, seconds_between
from headrace.operators.joins import broadcast_if_small, join_skewed
from headrace.operators.merge import latest_per_key


def watermarks_by_run(df: DataFrame, cursor_col: str) -> DataFrame:
    """Return the watermark before (`mark_before`) and after (`mark`) each run.

    The unpartitioned window only processes one row per run.
    """
    run_window = Window.orderBy("batch_no")
    max_cursor_df = df.groupBy("batch_no").agg(F.max(cursor_col).alias("greatest"))
    watermarks_df = max_cursor_df.select(
        "batch_no", F.max("greatest").over(run_window).alias("mark")
    )
    return broadcast_if_small(
        watermarks_df.withColumn("mark_before", lag("mark").over(run_window))
    )


def count_keys_at_watermarks(
    df: DataFrame, watermarks_df: DataFrame, cursor_col: str, key: Sequence[str]
) -> DataFrame:
    """Return each run's watermark with the cumulative count of distinct keys seen at exactly that cursor value."""
    first_seen_df = (
        df.join(watermarks_df, "batch_no")
        .filter(f"{cursor_col} = mark")
        .groupBy("mark", *key)
        .agg(F.min("batch_no").alias("batch_no"))
    )
    running_key_count = F.sum("new_keys").over(
        Window.partitionBy("mark").orderBy("batch_no")
    )
    return (
        first_seen_df.selectExpr("batch_no", "mark", "1 AS new_keys")
        .unionByName(watermarks_df.selectExpr("batch_no", "mark", "0 AS new_keys"))
        .groupBy("batch_no", "mark")
        .agg(F.sum("new_keys").alias("new_keys"))
        .select("batch_no", "mark", running_key_count.alias("keys_at_mark"))
    )


def filter_on_time(
    df: DataFrame, watermarks_df: DataFrame, cursor_col: str
) -> DataFrame:
    """Return the rows whose cursor is at or above their run's starting watermark."""
    return (
        df.join(watermarks_df, "batch_no")
        .filter(f"{cursor_col} >= coalesce(mark_before, {cursor_col})")
        .select(*df.columns)
    )


def find_late_writes(
    df: DataFrame,
    watermarks_df: DataFrame,
    cursor_col: str,
    identity_cols: Sequence[str],
) -> DataFrame:
    """Return the distinct writes that first arrived below the watermark, with their `batch_no` and `lag_seconds`."""
    first_seen_df = (
        df.dropna(subset=[cursor_col])
        .groupBy(*identity_cols, cursor_col)
        .agg(F.min("batch_no").alias("batch_no"))
    )
    return (
        first_seen_df.join(watermarks_df, "batch_no")
        .filter(f"{cursor_col} < mark_before")
        .select(
            *identity_cols,
            cursor_col,
            "batch_no",
            seconds_between(cursor_col, "mark_before").alias("lag_seconds"),
        )
    )


def flag_superseded(
    late_df: DataFrame, seen_df: DataFrame, cursor_col: str, key: Sequence[str]
) -> DataFrame:
    """Flag the late writes whose key has a newer write in `seen_df`, which makes missing them harmless."""
    max_cursor_df = seen_df.groupBy(*key).agg(F.max(cursor_col).alias("_newest"))
    superseded_sql = f"coalesce(_newest > {cursor_col}, false) AS superseded"
    return join_skewed(late_df, max_cursor_df, key, "left").selectExpr(
        *late_df.columns, superseded_sql
    )


def evaluate_lookback_windows(
    df: DataFrame,
    cursor_col: str,
    identity_cols: Sequence[str],
    lookback_hours: Sequence[int],
) -> DataFrame:
    """For each run and lookback window, count the extra rows read and the late writes caught or missed."""
    watermarks_df = watermarks_by_run(df, cursor_col)
    source_df = df.selectExpr("batch_no", cursor_col, "false AS is_late_write")
    late_df = find_late_writes(df, watermarks_df, cursor_col, identity_cols).selectExpr(
        "batch_no", cursor_col, "true AS is_late_write"
    )
    lags_df = (
        source_df.unionByName(late_df)
        .join(watermarks_df, "batch_no")
        .withColumn("lag", micros_between(cursor_col, "mark_before"))
    )
    outcome_exprs = [
        f"""struct({lookback} AS lookback_hours,
                   count_if(NOT is_late_write AND lag BETWEEN 1 AND {lookback * MICROS_PER_HOUR}) AS extra_rows,
                   count_if(is_late_write AND lag <= {lookback * MICROS_PER_HOUR}) AS caught_writes,
                   count_if(is_late_write AND lag > {lookback * MICROS_PER_HOUR}) AS missed_writes)"""
        for lookback in lookback_hours
    ]
    per_run_df = lags_df.groupBy("batch_no").agg(
        expr(f"array({', '.join(outcome_exprs)}) AS outcomes")
    )
    return per_run_df.select("batch_no", inline("outcomes"))


def replay_incremental_merges(
    df: DataFrame, cursor_col: str, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute, in one pass, the table that incrementally merging every run would produce.

    The watermark never decreases, so each key ends up with its highest on-time cursor value. If several runs contain
    that value, only the first one loads it.
    """
    on_time_df = filter_on_time(df, watermarks_by_run(df, cursor_col), cursor_col)
    return latest_per_key(on_time_df, key, [cursor_col, "-batch_no", *order_by])
