"""Approximate statistics from fixed-size sketches, which are built per task and merged without rereading the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
)

from headrace.operators.inference import flat_name_column, summarize_leaves

# 2^14 HyperLogLog buckets give a standard error of about 0.8%.
HLL_LOG_BUCKETS = 14
QUANTILE_ACCURACY = 2_000

# The count error of a frequent-items sketch is at most about 3.5 * total rows / sketch size.
_FREQUENT_ITEMS_TRACKED = 8_192

# Equal numbers map to the same string regardless of notation, and values of different kinds never collide.
_CANONICAL_VALUE_SQL = """
    CASE WHEN kind = 'bigint' THEN 'n' || CAST(value AS STRING)
         WHEN kind = 'double' THEN 'n' || IF(
             try_cast(CAST(value AS DOUBLE) AS BIGINT) = CAST(value AS DOUBLE),
             CAST(try_cast(CAST(value AS DOUBLE) AS BIGINT) AS STRING), CAST(CAST(value AS DOUBLE) AS STRING))
         WHEN kind IN ('string', 'boolean') THEN left(kind, 1) || CAST(value AS STRING) END
"""


def profile_fields(
    records: DataFrame, doc_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return `value_count` and `approx_distinct` for each flattened scalar column, with its group's `record_count`."""
    sketch = hll_sketch_agg(expr(_CANONICAL_VALUE_SQL), HLL_LOG_BUCKETS).alias("sketch")
    leaves = summarize_leaves(records, doc_col, group_cols, sketch)
    column_stats = (
        leaves.filter("kind NOT IN ('struct', 'array')")
        .groupBy(*group_cols, flat_name_column().alias("column_name"))
        .agg(
            F.sum("occurrences").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    record_counts = (
        leaves.filter("first_below = 0")
        .groupBy(*group_cols)
        .agg(F.sum("occurrences").alias("record_count"))
    )
    return column_stats.join(record_counts, list(group_cols)).select(
        *group_cols, "column_name", "record_count", "value_count", "approx_distinct"
    )


def daily_key_sketches(df: DataFrame, date_col: Column, key_col: str) -> DataFrame:
    """Return one row per `change_date` with its `row_count` and a HyperLogLog `sketch` of its keys."""
    return df.groupBy(date_col.alias("change_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_col, HLL_LOG_BUCKETS).alias("sketch"),
    )


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct key counts from the output of `daily_key_sketches`.

    The unpartitioned window is safe because its input has only one row per day.
    """
    cumulative_window = Window.orderBy("change_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "change_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_keys_to_date"
        ),
    )


def approx_quantile_aggs(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregates for the named quantiles. They share one sketch, and each result is a value from the input."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that account for more than `min_share` of each column's non-null rows, in a single pass.

    The threshold is 75% of `min_share`, which leaves a margin well beyond the sketch's error on both sides: no value
    above `min_share` is missed, and none below half of it is reported.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k({name}, {ceil(2 / min_share)}, {_FREQUENT_ITEMS_TRACKED})"
            ).alias("top"),
            count(name).alias("total_rows"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") >= 0.75 * min_share * col("total_rows"))
        )
    )
