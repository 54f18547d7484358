"""The extracted data that a source passes to a load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Extract:
    """The rows extracted from one resource in one run, plus any `rejects` from the source.

    Set `read_once` if the rows are expensive to read or non-deterministic. A load that needs them more than once then
    materializes the rows it keeps.
    """

    rows: DataFrame
    rejects: DataFrame | None = None
    read_once: bool = False


def to_rejects(
    df: DataFrame, reason: str, origin: str = "NULL", record: str = "NULL"
) -> DataFrame:
    """Build quarantine rows from SQL expressions for the rejection reason, the origin and the raw record."""
    exprs = {"reason": reason, "origin": origin, "record": record}
    return df.selectExpr(
        *(f"CAST({expr} AS STRING) AS {name}" for name, expr in exprs.items())
    )
