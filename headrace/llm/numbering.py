"""Assign consecutive row numbers without moving a whole table or key into a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from headrace.operators.joins import broadcast_if_small
from headrace.session import get_parallelism
from headrace.storage.scratch import materialize

_BUCKETS_PER_TASK = 4


def with_row_number_per_key(
    df: DataFrame, key: str, id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number per non-null `key`, in a pseudorandom order determined only by `id_columns`.

    Each key's rows are bucketed by hash range, so only the bucket counts are sent to a single task. `df` is read twice.
    """
    shift = 64 - (_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    id_hash = xxhash64(*id_columns)
    return _number_bucketed_rows(
        df.withColumn("_cell", shiftright(id_hash, shift)),
        [key],
        [id_hash, *id_columns],
        output_column,
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a zero-based row number across all rows in the given order."""
    # Range boundaries are sampled, so materialise the partitioning before anything depends on it.
    bucketed_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_cell", spark_partition_id())
    )
    return _number_bucketed_rows(bucketed_df, [], order_by, output_column)


def _number_bucketed_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_cell"))
    offsets = (
        df.groupBy(*keys, "_cell")
        .count()
        .select(*keys, "_cell", (running_count - col("count")).alias("_first"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order_by)) - 1
    )
    joined = df.join(broadcast_if_small(offsets), [*keys, "_cell"])
    return joined.withColumn(output_column, col("_first") + index_in_bucket).drop(
        "_cell", "_first"
    )
