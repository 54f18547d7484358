"""Scalable join helpers: broadcast joins based on measured size, and skew joins that can split a hot key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from headrace.errors import DefinitionError
from headrace.functions.columns import quote_identifiers, quoted
from headrace.storage.scratch import materialize_with_metrics, compute_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = NumericType | DateType | TimestampType | TimestampNTZType
_BYTES_PER_ROW = 16
_BYTES_PER_VALUE = 8
_KEY_HASH_COL = "_key_hash"


def broadcast_size_sql(schema: StructType, names: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the broadcast size of the named columns, in bytes."""
    variable_width_cols = [
        name
        for name in names
        if not isinstance(schema[name].dataType, _FIXED_WIDTH_TYPES)
    ]
    width_exprs = [
        f"coalesce(octet_length(CAST({name} AS STRING)), 0)"
        for name in quote_identifiers(variable_width_cols)
    ]
    return f"coalesce(sum({' + '.join([f'{_BYTES_PER_ROW + _BYTES_PER_VALUE * len(names)}L', *width_exprs])}), 0)"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the measured size is within the broadcast threshold."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=broadcast_size_sql(rows.schema, rows.columns)
    )
    return (
        materialized_df.hint("broadcast")
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup_df`, which must have one row per key and matching key types.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on their partitioning. Neither holds next to an aggregation on the same key, so a hash
    of the key is added to the join keys to give the join its own shuffles.
    """
    key_hash = expr(f"xxhash64({', '.join(quote_identifiers(key))})")
    rows, lookup_df = (
        df.withColumn(_KEY_HASH_COL, key_hash) for df in (rows, lookup_df)
    )
    return rows.join(lookup_df, [*key, _KEY_HASH_COL], how).drop(_KEY_HASH_COL)


@dataclass(frozen=True)
class KeyFilter:
    """Filters a much larger table by the values of the key columns `names` in `rows`.

    `size` is the `broadcast_size_sql` estimate for the keys, or for a superset of them. `span_sql` is a predicate that
    all keys satisfy, used for file skipping. Keys containing a null never match.
    """

    rows: DataFrame
    names: Sequence[str]
    size: int | None = None
    span_sql: str = "true"

    def __post_init__(self) -> None:
        if not self.names:
            raise DefinitionError("a merge needs a primary key")

    @classmethod
    def measured(cls, rows: DataFrame, names: Sequence[str]) -> KeyFilter:
        integer_cols = quote_identifiers(
            name
            for name in names
            if isinstance(rows.schema[name].dataType, IntegralType)
        )
        bounds_sql = ", ".join(
            f"array(coalesce(min({name}), 0), coalesce(max({name}), 0))"
            for name in integer_cols
        )
        metrics = compute_metrics(
            rows,
            size=broadcast_size_sql(rows.schema, names),
            ends=f"array({bounds_sql})",
        )
        range_predicates = [
            f"{name} >= {low} AND {name} <= {high}"
            for name, (low, high) in zip(integer_cols, metrics["ends"])
        ]
        return cls(
            rows, names, metrics["size"], " AND ".join(range_predicates) or "true"
        )

    @property
    def are_few(self) -> bool:
        """Whether the keys are small enough to broadcast, which avoids shuffling the table."""
        return self.size is not None and self.size <= MAX_BROADCAST_BYTES

    def renamed(self, names: Sequence[str]) -> KeyFilter:
        return replace(
            self,
            rows=self.rows.selectExpr(*quote_identifiers(self.names)).toDF(*names),
            names=names,
        )

    def keep_in(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match one of the keys (semi join)."""
        return self._filter(table.filter(self.span_sql), "left_semi")

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match none of the keys (anti join)."""
        return self._filter(table, "left_anti")

    def _filter(self, table: DataFrame, how: str) -> DataFrame:
        column_types = dict(table.dtypes)
        cast_exprs = [
            f"try_cast({quoted(name)} AS {column_types[name]}) AS {quoted(name)}"
            for name in self.names
        ]
        keys_df = self.rows.selectExpr(*cast_exprs)
        if self.are_few:
            filtered_df = table.join(keys_df.hint("broadcast"), list(self.names), how)
        else:
            filtered_df = join_skewed(table, keys_df.distinct(), self.names, how)
        return filtered_df.selectExpr(*quote_identifiers(table.columns))
