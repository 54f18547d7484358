"""Balanced range partitioning for parallel JDBC reads.

One wide range per connection causes skew when ids have gaps or grow denser over time. Instead, a column's value range
is split into many narrow buckets, which are assigned to connections round-robin.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import batched, pairwise

from pyspark.sql import Row

_RANGES_PER_CONNECTION = 6

type Point = int | date | datetime


def jdbc_literal(value: Point | Decimal) -> str:
    """Format a value as a SQL literal in JDBC escape syntax, which every driver translates to its own dialect."""
    if isinstance(value, datetime):
        return f"{{ts '{value.replace(tzinfo=None).isoformat(' ', 'seconds')}'}}"
    return (
        f"{{d '{value.isoformat()}'}}"
        if isinstance(value, date)
        else f"{Decimal(value):f}"
    )


@dataclass(frozen=True)
class ColumnRanges:
    """Range buckets over `column`, with the SQL literals in `cuts` as boundaries. Nulls go to the first bucket."""

    column: str
    cuts: Sequence[str]

    @classmethod
    def between(
        cls, column: str, low: Point, high: Point, num_buckets: int
    ) -> ColumnRanges:
        boundaries = sorted(
            {high - (high - low) * i // num_buckets for i in range(1, num_buckets)}
        )
        return cls(column, [jdbc_literal(boundary) for boundary in boundaries])

    def dealt_to(self, num_connections: int) -> list[str]:
        """Return one predicate per connection. Every row matches exactly one, even outside the measured min/max."""
        column = self.column
        inner_buckets = (
            f"({column} >= {low} AND {column} < {high})"
            for low, high in pairwise(self.cuts)
        )
        buckets = [
            f"{column} IS NULL OR {column} < {self.cuts[0]}",
            *inner_buckets,
            f"{column} >= {self.cuts[-1]}",
        ]
        return [
            " OR ".join(buckets[i::num_connections])
            for i in range(min(num_connections, len(buckets)))
        ]

    def number_sql(self, first: int = 0, last: int | None = None) -> str:
        """Build a SQL expression that finds a value's bucket index by binary search."""
        last = len(self.cuts) if last is None else last
        if first == last:
            return str(first)
        mid = (first + last) // 2
        lower_sql = self.number_sql(first, mid)
        upper_sql = self.number_sql(mid + 1, last)
        return f"CASE WHEN {self.column} >= {self.cuts[mid]} THEN {upper_sql} ELSE {lower_sql} END"


@dataclass(frozen=True)
class SourceQuery:
    """A query to partition. `source` is the SQL after `FROM`, and `ask` runs a query against the source database."""

    ask: Callable[[str], list[Row]]
    source: str

    def divide(
        self, columns: Sequence[str], max_connections: int, min_rows: int
    ) -> list[str]:
        """Return predicates that partition the rows by one of `columns`, or none if there are too few to split."""
        if not columns or max_connections < 2:
            return []
        min_max_sql = ", ".join(
            f"MIN({name}) AS low_{i}, MAX({name}) AS high_{i}"
            for i, name in enumerate(columns)
        )
        row_count, *bounds = self.ask(
            f"SELECT COUNT(*) AS total, {min_max_sql} FROM {self.source}"
        )[0]
        num_connections = min(max_connections, int(row_count) // min_rows)
        candidates = [
            ColumnRanges.between(
                name, low, high, num_connections * _RANGES_PER_CONNECTION
            )
            for name, (low, high) in zip(columns, batched(bounds, 2))
            if low != high
        ]
        if num_connections < 2 or not candidates:
            return []
        return self._evenest(
            candidates, share=int(row_count) // num_connections
        ).dealt_to(num_connections)

    def _evenest(self, candidates: Sequence[ColumnRanges], share: int) -> ColumnRanges:
        """Return the first candidate with no bucket larger than `share` rows, or else the least skewed one.

        Each candidate checked costs one scan of the source.
        """
        if len(candidates) == 1:
            return candidates[0]
        max_bucket_sizes = []
        for candidate in candidates:
            bucket_query = f"SELECT {candidate.number_sql()} AS slot FROM {self.source}"
            bucket_counts = self.ask(
                f"SELECT COUNT(*) AS total FROM ({bucket_query}) numbered GROUP BY slot"
            )
            max_bucket_sizes.append(
                max((count for (count,) in bucket_counts), default=0)
            )
            if max_bucket_sizes[-1] <= share:
                break
        return candidates[max_bucket_sizes.index(min(max_bucket_sizes))]
