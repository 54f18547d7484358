"""Choose partition counts based on the size of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000


def partition_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `df` to at most the number of partitions needed for `row_count` narrow rows.

    The session's shuffle partition count is tuned for the full corpus. On much smaller tables, each stage would be
    dominated by the overhead of scheduling that many tasks and writing that many files.
    """
    return df.coalesce(row_count // ROWS_PER_TASK + 1)
