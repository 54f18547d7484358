"""Derive change events and SCD2 history from a series of full snapshots, numbered by `batch_no`.

Each key has at most one row per snapshot, so a per-key window partition is bounded by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, struct, when

from headrace.functions.columns import quoted, sql_text
from headrace.operators.history import VALID_FROM_COL, VALID_TO_COL
from headrace.operators.joins import broadcast_if_small


def diff_snapshots(
    snapshots: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per snapshot and key that changed since the previous snapshot.

    `change` is insert, update or delete, `changed_columns` lists the columns an update modified, and `after` holds the
    tracked values after the change.
    """
    batches = snapshots.select("batch_no").distinct()
    batches = batches.withColumn(
        "next_batch", lead("batch_no").over(Window.orderBy("batch_no"))
    )
    key_window = Window.partitionBy(*key_cols).orderBy("batch_no")
    tracked_values = struct(*tracked_cols)
    was_in_previous = lag("next_batch").over(key_window) == col("batch_no")
    is_in_next = lead("batch_no").over(key_window).eqNullSafe(col("next_batch"))
    compared_df = snapshots.join(broadcast_if_small(batches), "batch_no").select(
        *key_cols,
        "batch_no",
        tracked_values.alias("after"),
        when(was_in_previous, lag(tracked_values).over(key_window)).alias("before"),
        when(~is_in_next, col("next_batch")).alias("gone_in"),
    )
    changed_col_exprs = [
        f"IF(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {sql_text(name)})"
        for name in tracked_cols
    ]
    changes_expr = f"""array(
        struct(batch_no,
               CASE WHEN before IS NULL THEN 'insert' WHEN before != after THEN 'update' END AS change,
               IF(before IS NULL, '', concat_ws(',', {", ".join(changed_col_exprs)})) AS changed_columns,
               after),
        struct(gone_in AS batch_no,
               CASE WHEN gone_in IS NOT NULL THEN 'delete' END AS change,
               '' AS changed_columns,
               NULL AS after))"""
    return compared_df.selectExpr(*key_cols, f"inline({changes_expr})").filter(
        "change IS NOT NULL"
    )


def build_scd2_from_snapshots(
    snapshots: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    snapshot_time_expr: str,
) -> DataFrame:
    """Build the SCD2 history that merging each snapshot in order would produce.

    `snapshot_time_expr` is a SQL expression for the timestamp of a `batch_no`.
    """
    next_valid_from = lead(VALID_FROM_COL).over(
        Window.partitionBy(*key_cols).orderBy("batch_no")
    )
    return (
        diff_snapshots(snapshots, key_cols, tracked_cols)
        .withColumn(VALID_FROM_COL, expr(snapshot_time_expr))
        .withColumn(VALID_TO_COL, next_valid_from)
        .filter("change != 'delete'")
        .select(*key_cols, VALID_FROM_COL, VALID_TO_COL, "after.*")
    )
