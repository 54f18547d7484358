"""JDBC source: table and primary key discovery, and partitioned reads over parallel connections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from headrace.errors import DefinitionError
from headrace.functions.columns import quoted
from headrace.operators.cursor import (
    CursorValue,
    bound_sql,
    serialize_watermark_sql,
    cast_bound,
)
from headrace.sources.sql import ranges
from headrace.sources.sql.dialects import DIALECTS, Dialect
from headrace.storage.scratch import compute_metrics

_TIME_TYPES = TimestampType | TimestampNTZType | DateType
_SCHEME_ALIASES = {"postgres": "postgresql", "mssql": "sqlserver"}
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Read parallelism scales with the row count, up to `max_connections`."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    min_rows_per_connection: int = 20_000

    @classmethod
    def from_connection_string(cls, connection_string: str) -> Database:
        """Parse a JDBC URL or a URL of the form `postgresql://user:password@host:port/database?options`."""
        if connection_string.startswith("jdbc:"):
            return cls(connection_string)
        parsed = urlsplit(connection_string)
        scheme = parsed.scheme.partition("+")[0]
        scheme = _SCHEME_ALIASES.get(scheme, scheme)
        host = parsed.netloc.rpartition("@")[2]
        if scheme == "sqlserver":
            options = [
                f"databaseName={parsed.path.lstrip('/')}",
                *filter(None, parsed.query.split("&")),
            ]
            url = f"jdbc:sqlserver://{host};{';'.join(options)}"
        else:
            url = f"jdbc:{scheme}://{host}{parsed.path}" + (
                f"?{parsed.query}" if parsed.query else ""
            )
        credentials = {"user": parsed.username, "password": parsed.password}
        return cls(
            url,
            {
                name: unquote(value)
                for name, value in credentials.items()
                if value is not None
            },
        )

    @property
    def dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def find_tables(
        self, spark: SparkSession, table_names: Sequence[str] = ()
    ) -> dict[str, str]:
        """Map each requested table or view to its exact name in the database. Defaults to all user tables."""
        if self.dialect.tables is None:
            if not table_names:
                raise DefinitionError(
                    f"list the tables to load; they can be found only in {sorted(DIALECTS)}"
                )
            return {name: name for name in table_names}
        discovered = sorted(self._ask(spark, self.dialect.tables))
        if not table_names:
            return {
                _normalize_case(name): name
                for name, is_view in discovered
                if not is_view
            }
        name_lookup = {name.lower(): name for name, _ in discovered} | {
            name: name for name, _ in discovered
        }
        resolved = {
            name: name_lookup.get(name) or name_lookup.get(name.lower())
            for name in table_names
        }
        if missing := [
            name for name, exact_name in resolved.items() if exact_name is None
        ]:
            raise DefinitionError(
                f"the database has no table {', '.join(map(repr, missing))}"
            )
        return resolved

    def primary_key(self, spark: SparkSession, table: str) -> tuple[str, ...]:
        """Return the table's primary key columns, or an empty tuple if it has none or the dialect cannot query them."""
        if self.dialect.key_columns is None:
            return ()
        query = self.dialect.key_columns.format(
            table="'" + table.replace("'", "''") + "'"
        )
        return tuple(
            _normalize_case(name) for _, name in sorted(self._ask(spark, query))
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        cursor: str | None = None,
        lower_bound: CursorValue | None = None,
        split_column: str | None = None,
    ) -> DataFrame:
        """Read the table with range partitioning. Filters on the result are pushed down to the database.

        Pass `cursor` and `lower_bound` if the result will be filtered to `cursor >= lower_bound`. The ranges are then
        computed over the matching rows only, which would otherwise be skewed into the last few ranges.
        """
        identifier = self.dialect.quoted(table)
        df = spark.read.jdbc(self.url, identifier, properties=self._properties())
        cursor_field = next(
            (column for column in df.schema if _normalize_case(column.name) == cursor),
            None,
        )
        query = ranges.SourceQuery(
            partial(self._ask, spark),
            f"{identifier} {self._where(cursor_field, lower_bound)}",
        )
        candidates = [
            self.dialect.quoted(name)
            for name in self._split_candidates(df, table, split_column)
        ]
        if predicates := query.divide(
            candidates, self.max_connections, self.min_rows_per_connection
        ):
            df = spark.read.jdbc(
                self.url,
                identifier,
                predicates=predicates,
                properties=self._properties(),
            )
            if cursor_field:
                df = self._up_to_now(df, identifier, cursor_field.name)
        # Strip column metadata: it carries the source's string length limits, which the target must not enforce.
        return df.select(
            [
                df[i].alias(_normalize_case(name), metadata={})
                for i, name in enumerate(df.columns)
            ]
        )

    def _split_candidates(
        self, df: DataFrame, table: str, split_column: str | None
    ) -> list[str]:
        """Return the candidate columns for partitioning the read.

        Unless `split_column` is set, prefer the primary key: it is indexed, has no hot values and does not change
        during the read. Without a usable key, fall back to integer columns, then date and timestamp columns.
        """
        integer_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        time_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, _TIME_TYPES)
        ]
        preferred_cols = (
            (split_column,)
            if split_column
            else self.primary_key(df.sparkSession, table)
        )
        matching_cols = [
            name
            for name in integer_cols + time_cols
            if (_normalize_case(name),) == preferred_cols
        ]
        if split_column and not matching_cols:
            raise DefinitionError(
                f"split_column {split_column!r} is no integer, date or timestamp column of {table!r}"
            )
        return matching_cols or integer_cols or time_cols

    def _where(self, cursor: StructField | None, bound: CursorValue | None) -> str:
        """Build the cursor's WHERE clause. It is only used to balance partitions, so it may be inexact or empty."""
        if (
            cursor is None
            or bound is None
            or not isinstance(cursor.dataType, NumericType | _TIME_TYPES)
        ):
            return ""
        return f"WHERE {self.dialect.quoted(cursor.name)} >= {ranges.jdbc_literal(cast_bound(bound, cursor.dataType))}"

    def _up_to_now(self, df: DataFrame, table: str, cursor: str) -> DataFrame:
        """Cap the read at the current maximum cursor value, deferring newer rows to the next run.

        Partitions are read at different times. Without the cap, a write seen by a later partition could advance the
        watermark past a write that an earlier partition missed.
        """
        max_df = self._query(
            df.sparkSession,
            f"SELECT MAX({self.dialect.quoted(cursor)}) AS latest FROM {table}",
        )
        upper_bound = compute_metrics(
            max_df.toDF("latest"),
            end=serialize_watermark_sql("latest", df.schema[cursor].dataType),
        )["end"]
        predicate = (
            "false"
            if upper_bound is None
            else f"{quoted(cursor)} <= {bound_sql(df, cursor, upper_bound)}"
        )
        return df.filter(f"{predicate} OR {quoted(cursor)} IS NULL")

    def _ask(self, spark: SparkSession, query: str) -> list[Row]:
        """Run a metadata or statistics query and collect its small result to the driver."""
        return self._query(spark, query).collect()

    def _query(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        return {
            "fetchsize": str(_FETCH_SIZE),
            **self.dialect.properties,
            **self.properties,
        }


def _normalize_case(name: str) -> str:
    """Lowercase all-uppercase identifiers, which is how case-insensitive databases report names."""
    return name.lower() if name.isupper() else name
