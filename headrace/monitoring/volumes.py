"""Row counts from the per-job, per-table metrics that loads emit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    substring_index,
    when,
)

from headrace.functions.documents import truncate_to_long
from headrace.operators.inference import SEPARATOR
from headrace.storage.tables import INTERNAL_PREFIX


def _is_data_table() -> Column:
    return ~col("table_name").startswith(INTERNAL_PREFIX)


def _sum_item_counts(condition: Column) -> Column:
    """Sum the raw JSON `items_count` where `condition` holds, truncating fractions and ignoring non-numeric values."""
    return coalesce(
        F.sum(when(condition, truncate_to_long(col("items_count")))), lit(0)
    )


def rows_per_load(metrics: DataFrame) -> DataFrame:
    """Return `rows_loaded` for each load, excluding internal tables."""
    return metrics.groupBy("load_id").agg(
        _sum_item_counts(_is_data_table()).alias("rows_loaded")
    )


def rows_per_table(metrics: DataFrame, specs: DataFrame) -> DataFrame:
    """Count loads, writers and rows per tenant, dataset and root table, rolling child tables up into their root."""
    is_child = col("table_name").contains(SEPARATOR)
    per_load = (
        metrics.filter(_is_data_table())
        .groupBy(
            "spec_id",
            "load_id",
            substring_index("table_name", SEPARATOR, 1).alias("root_table"),
        )
        .agg(
            _sum_item_counts(~is_child).alias("root_rows"),
            _sum_item_counts(is_child).alias("child_rows"),
        )
    )
    return (
        per_load.join(specs.select("spec_id", "tenant", "dataset_name"), "spec_id")
        .groupBy("tenant", "dataset_name", "root_table")
        .agg(
            count_distinct("load_id").alias("loads"),
            count_distinct("spec_id").alias("writers"),
            F.sum(col("root_rows") + col("child_rows")).alias("rows_loaded"),
            F.sum("child_rows").alias("child_rows"),
        )
    )
