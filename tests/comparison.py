"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `tables_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as timezone-aware datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _to_comparable(value):
    if isinstance(value, float):
        return f"{round(value, 9) + 0.0:.10g}"
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return _to_comparable(list(value.values())) if isinstance(value, dict) else value


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_to_comparable, collect_tuples(result)))
    expected_counts = Counter(map(_to_comparable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} extra rows like {extra[:3]}; {len(missing)} missing like {missing[:3]}"


def assert_same_as_sql(result: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    expected = run_sql(sql, tables_dir)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, collect_tuples(expected))
