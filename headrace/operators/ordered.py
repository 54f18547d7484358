"""Skew-tolerant lag and lead operations over the ordered rows of each key.

A window partitioned by key sorts all of a key's rows in a single task. When a key is too large for that, the rows are
range-partitioned by the key and order columns, which splits the key into consecutive blocks. Windows then run per
block, and values needed from neighbouring blocks are broadcast in a table with a few rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    last,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from headrace.session import get_parallelism
from headrace.storage.scratch import materialize, compute_metrics

# Keys with at most this many rows are never worth splitting.
SMALL_KEY_ROWS = 20_000

_BLOCK_COL = "_block"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. The order columns must uniquely identify a row within its key."""

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Build a timeline, range-partitioning the rows if a large key exceeds the average row count per task."""
        num_blocks = get_parallelism(rows.sparkSession)
        row_counts = compute_metrics(
            rows.groupBy(*key).count(), largest="max(count)", total="sum(count)"
        )
        if row_counts["total"] and row_counts["largest"] > max(
            SMALL_KEY_ROWS, row_counts["total"] / num_blocks
        ):
            # Range boundaries are sampled, so materialize the block IDs before anything depends on them.
            rows = materialize(
                rows.repartitionByRange(num_blocks, *key, *order_cols).withColumn(
                    _BLOCK_COL, spark_partition_id()
                )
            )
        return cls(rows, tuple(key), tuple(order_cols))

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_BLOCK_COL)

    @property
    def is_split(self) -> bool:
        return _BLOCK_COL in self.frame.columns

    def with_previous(self, name: str, value: Column) -> Timeline:
        """Add the nearest non-null `value` among the key's earlier rows."""
        return self._with_nearest(name, value, step=1)

    def with_next(self, name: str, value: Column) -> Timeline:
        """Add the nearest non-null `value` among the key's later rows."""
        return self._with_nearest(name, value, step=-1)

    def with_recent(self, name: str, value: Column, count: int) -> Timeline:
        """Add an array of `value` from the key's previous `count` rows, oldest first. `value` must not be null."""
        recent_values = collect_list(value).over(
            self._window().orderBy(*self.order).rowsBetween(-count, -1)
        )
        if not self.is_split:
            return replace(self, frame=self.frame.withColumn(name, recent_values))
        descending_window = Window.partitionBy(_BLOCK_COL).orderBy(
            *(desc(column) for column in (*self.key, *self.order))
        )
        tails_df = (
            self.frame.withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= count)
            .groupBy(_BLOCK_COL, struct(*self.key).alias("_key"))
            .agg(sort_array(collect_list(self._placed(value)))["value"].alias("_tail"))
        )
        block_window = (
            Window.partitionBy("_key").orderBy(_BLOCK_COL).rowsBetween(1 - count, 0)
        )
        df = self._hand_over(
            tails_df, flatten(collect_list("_tail").over(block_window)), step=1
        )
        newest_first = reverse(concat(coalesce("_carried", array()), recent_values))
        return replace(
            self,
            frame=df.withColumn(name, reverse(F.slice(newest_first, 1, count))).drop(
                "_carried"
            ),
        )

    def _with_nearest(self, name: str, value: Column, step: int) -> Timeline:
        sort_order, boundary_agg = (asc, F.max) if step > 0 else (desc, F.min)
        preceding_window = (
            self._window()
            .orderBy(*map(sort_order, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        nearest_value = last(value, ignorenulls=True).over(preceding_window)
        if not self.is_split:
            return replace(self, frame=self.frame.withColumn(name, nearest_value))
        # Only a block's last key in scan order can continue into the next block. `_filled` prefers its non-null values.
        boundary = struct(
            struct(*self.key).alias("_key"),
            (value.isNotNull().cast("int") * step).alias("_filled"),
            self._placed(value).alias("_placed"),
        )
        boundaries_df = (
            self.frame.groupBy(_BLOCK_COL)
            .agg(boundary_agg(boundary).alias("_edge"))
            .select(_BLOCK_COL, "_edge.*")
        )
        block_window = Window.partitionBy("_key").orderBy(sort_order(_BLOCK_COL))
        df = self._hand_over(
            boundaries_df,
            last("_placed.value", ignorenulls=True).over(block_window),
            step,
        )
        return replace(
            self,
            frame=df.withColumn(name, coalesce(nearest_value, "_carried")).drop(
                "_carried"
            ),
        )

    def _hand_over(
        self, boundaries_df: DataFrame, carry_value: Column, step: int
    ) -> DataFrame:
        """Join each block to its neighbour's `carry_value`. The broadcast size is bounded by the number of blocks."""
        carry_df = boundaries_df.select(
            (col(_BLOCK_COL) + step).alias("_to"), "_key", carry_value.alias("_carried")
        )
        join_condition = (col(_BLOCK_COL) == col("_to")) & struct(*self.key).eqNullSafe(
            col("_key")
        )
        return self.frame.join(broadcast(carry_df), join_condition, "left").drop(
            "_to", "_key"
        )

    def _placed(self, value: Column) -> Column:
        return struct(struct(*self.order).alias("place"), value.alias("value"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.key, *([_BLOCK_COL] if self.is_split else []))
