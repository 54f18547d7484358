"""Incremental cursors that resume from a saved watermark without dropping or duplicating rows at the boundary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal, InvalidOperation
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from headrace.errors import DefinitionError
from headrace.functions.columns import quoted, row_digest_sql, sql_text
from headrace.functions.times import format_iso_timestamp_sql, to_utc
from headrace.operators.joins import KeyFilter

IDENTITY_COL = "_identity"

type CursorValue = str | int | float | Decimal | date


@dataclass(frozen=True)
class Cursor:
    """A column or JSON path whose values increase as the source changes, used for incremental loads.

    `start` is the inclusive lower bound of the first run. `lookback` starts later runs that far before the watermark
    to catch late commits; a numeric cursor is then interpreted as seconds. Rows with a null cursor are quarantined,
    or fail the run if `strict` is set. With `per_feed`, each value of the `_feed` column has its own watermark.
    """

    path: str
    start: CursorValue | None = None
    lookback: timedelta | None = None
    strict: bool = False
    per_feed: bool = False

    def __post_init__(self) -> None:
        if self.per_feed and self.lookback:
            raise DefinitionError("a cursor with a mark per feed cannot look back")

    @property
    def label(self) -> str:
        """The key for this cursor's saved state. State saved under a different label does not apply."""
        return f"{self.path} per feed" if self.per_feed else self.path

    def lower_bound(self, watermark: str | None) -> CursorValue | None:
        """Return the inclusive lower bound for a run. A saved watermark takes precedence over `start`."""
        if watermark is None:
            return self.start
        if not self.lookback:
            return watermark
        try:
            return Decimal(watermark) - Decimal(str(self.lookback.total_seconds()))
        except InvalidOperation:
            return (to_utc(watermark) - self.lookback).isoformat()


def cast_bound(value: CursorValue, data_type: DataType) -> CursorValue:
    """Convert a start value or watermark, often a string, to the cursor column's type."""
    try:
        if isinstance(data_type, TimestampType | TimestampNTZType):
            return to_utc(value)
        if isinstance(data_type, DateType):
            return to_utc(value).date()
        if isinstance(data_type, IntegralType):
            return ceil(Decimal(value))
        return Decimal(str(value)) if isinstance(data_type, NumericType) else str(value)
    except (ValueError, TypeError, ArithmeticError):
        raise DefinitionError(
            f"{value!r} is no value for a cursor of type {data_type.simpleString()}"
        ) from None


def bound_sql(df: DataFrame, cursor_col: str, value: CursorValue) -> str:
    """Render `value` as a SQL constant of the cursor column's type to enable predicate pushdown."""
    data_type = df.schema[cursor_col].dataType
    bound = cast_bound(value, data_type)
    return (
        str(bound)
        if isinstance(bound, int)
        else f"CAST({sql_text(str(bound))} AS {data_type.simpleString()})"
    )


def serialize_watermark_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to serialize a cursor value so it round-trips through `bound_sql` in any session time zone."""
    return (
        format_iso_timestamp_sql(value_sql)
        if isinstance(data_type, TimestampType)
        else f"CAST({value_sql} AS STRING)"
    )


def filter_since(
    df: DataFrame, cursor_col: str, start: CursorValue | None, keep_nulls: bool = False
) -> DataFrame:
    """Keep rows whose cursor is at or above `start`, if given. Null cursors are dropped unless `keep_nulls` is set."""
    if start is None:
        return df if keep_nulls else df.filter(f"{quoted(cursor_col)} IS NOT NULL")
    predicate = f"{quoted(cursor_col)} >= {bound_sql(df, cursor_col, start)}"
    return df.filter(
        f"{predicate} OR {quoted(cursor_col)} IS NULL" if keep_nulls else predicate
    )


def filter_before(df: DataFrame, cursor_col: str, end: CursorValue) -> DataFrame:
    """Keep rows whose cursor is below `end`."""
    return df.filter(f"{quoted(cursor_col)} < {bound_sql(df, cursor_col, end)}")


def hash_rows_at_watermark(
    df: DataFrame, cursor_col: str, watermark: CursorValue, identity_cols: Sequence[str]
) -> DataFrame:
    """Return a hash of `identity_cols` for each row whose cursor equals `watermark`."""
    boundary_df = df.filter(
        f"{quoted(cursor_col)} = {bound_sql(df, cursor_col, watermark)}"
    )
    return boundary_df.selectExpr(f"{row_digest_sql(identity_cols)} AS {IDENTITY_COL}")


def drop_already_loaded(
    df: DataFrame,
    cursor_col: str,
    watermark: CursorValue,
    identity_cols: Sequence[str],
    boundary_keys: KeyFilter,
) -> DataFrame:
    """Drop rows at `watermark` whose hash, as computed by `hash_rows_at_watermark`, is in `boundary_keys`.

    A small key set is broadcast and the source is scanned once. Otherwise only rows at the watermark are shuffled.
    """
    at_watermark = f"{quoted(cursor_col)} <=> {bound_sql(df, cursor_col, watermark)}"
    hashed_df = df.selectExpr(
        "*",
        f"CASE WHEN {at_watermark} THEN {row_digest_sql(identity_cols)} END AS {IDENTITY_COL}",
    )
    if boundary_keys.are_few:
        return boundary_keys.remove_from(hashed_df).drop(IDENTITY_COL)
    return df.filter(f"NOT {at_watermark}").unionByName(
        boundary_keys.remove_from(hashed_df.filter(at_watermark)).drop(IDENTITY_COL)
    )
