"""Predict a run's failure probability from features available at its start.

Failures tend to be consecutive, and failure rates vary by load and by source type. The model is the failure rate of
runs with the same feature values, shrunk toward the rate of the parent group with a prior weight of `PRIOR_RUNS`
runs (hierarchical smoothing as in MacKay and Peto, 1995). It is fitted from integer counts in a single aggregation,
so scores are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
)

from headrace.monitoring.runs import get_started_runs
from headrace.operators.joins import join_skewed
from headrace.operators.ordered import Timeline
from headrace.plans.definition import SOURCE_TYPES

HISTORY_RUNS = 10
PRIOR_RUNS = 30

# Ordered from coarse to fine. Each feature has at most four values, so the model has fewer than a hundred rows.
FEATURES = ("last_outcome", "recent_failures", "source_kind")


def build_run_features(reports: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the `FEATURES` to each final report. Runs with the same start time are excluded from each other's history."""
    runs = get_started_runs(reports)
    outcomes = runs.groupBy("spec_id", "started_at").agg(
        bool_or("failed").alias("any_failed")
    )
    history = Timeline.of(outcomes, ["spec_id"], ["started_at"]).with_recent(
        "before", col("any_failed"), HISTORY_RUNS
    )
    source_types = specs.filter(col("source_type").isin(*SOURCE_TYPES)).select(
        "spec_id", "source_type"
    )
    features = join_skewed(history.rows, source_types, ["spec_id"], "left").selectExpr(
        "spec_id",
        "started_at",
        "coalesce(map(true, 'failed', false, 'success')[try_element_at(before, -1)], 'none') AS last_outcome",
        "least(size(array_remove(before, false)), 3) AS recent_failures",
        "coalesce(source_type, 'unknown') AS source_kind",
    )
    return join_skewed(runs, features, ["spec_id", "started_at"])


def fit(training_df: DataFrame) -> DataFrame:
    """Count `runs` and `failures` per group at each rollup `level`, from no features to all of them."""
    level = sum(1 - grouping(name) for name in FEATURES)
    counts = count("*").alias("runs"), count_if("failed").alias("failures")
    return training_df.rollup(*FEATURES).agg(level.alias("level"), *counts)


def score(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add a `failure_risk` column. Groups not seen in training fall back to the risk of their parent group."""
    scored = runs.withColumn("failure_risk", lit(0.5))
    for level in range(len(FEATURES) + 1):
        groups = model.filter(col("level") == level).select(
            "level", *FEATURES[:level], "runs", "failures"
        )
        if level:
            scored = scored.join(broadcast(groups), list(FEATURES[:level]), "left")
        else:
            scored = scored.withColumns(
                {
                    name: groups.agg(F.max(name)).scalar()
                    for name in ("runs", "failures")
                }
            )
        prior_weight = PRIOR_RUNS if level else 2
        smoothed = expr(
            f"(coalesce(failures, 0) + {prior_weight} * failure_risk) / (coalesce(runs, 0) + {prior_weight})"
        )
        scored = scored.select(*runs.columns, smoothed.alias("failure_risk"))
    return scored
