"""Run duration statistics and regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    regr_intercept,
    regr_slope,
    sqrt,
)

from headrace.functions.times import MICROS_PER_SECOND
from headrace.monitoring.runs import get_timed_successes
from headrace.operators.joins import broadcast_if_small, join_skewed
from headrace.operators.sketches import approx_quantile_aggs
from headrace.storage.scratch import materialize


def _get_timed_runs(reports: DataFrame, specs: DataFrame) -> DataFrame:
    return join_skewed(
        get_timed_successes(reports),
        specs.select("spec_id", "tenant", "source_type"),
        ["spec_id"],
    )


def duration_quantiles(reports: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum run duration in ms, per tenant and source type."""
    return (
        _get_timed_runs(reports, specs)
        .selectExpr("tenant", "source_type", "micros DIV 1000 AS millis")
        .groupBy("tenant", "source_type")
        .agg(
            count("*").alias("runs"),
            *approx_quantile_aggs(
                "millis", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("millis").alias("max_ms"),
        )
    )


def fit_duration_model(reports: DataFrame, specs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of run duration on rows loaded for each source type, and report its RMSE.

    The RMSE is computed in a second pass over the residuals, because deriving it from the moments suffers from
    catastrophic cancellation when the fit is close.
    """
    seconds_sql = f"micros / {MICROS_PER_SECOND} AS seconds"
    runs = materialize(
        _get_timed_runs(reports, specs).selectExpr(
            "source_type", "rows_loaded", seconds_sql
        )
    )
    coefficients = runs.groupBy("source_type").agg(
        regr_intercept("seconds", "rows_loaded").alias("fixed_seconds"),
        regr_slope("seconds", "rows_loaded").alias("seconds_per_row"),
        (F.min("rows_loaded") < F.max("rows_loaded")).alias("is_determined"),
    )
    residual = (
        col("seconds")
        - col("fixed_seconds")
        - col("seconds_per_row") * col("rows_loaded")
    )
    return (
        runs.join(
            broadcast_if_small(coefficients.filter("is_determined")), "source_type"
        )
        .groupBy("source_type")
        .agg(
            count("*").alias("runs"),
            first("fixed_seconds").alias("fixed_seconds"),
            first("seconds_per_row").alias("seconds_per_row"),
            sqrt(avg(residual * residual)).alias("rmse_seconds"),
        )
    )
