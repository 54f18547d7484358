"""Helpers for quoting, hashing and evaluating columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def sql_text(value: str) -> str:
    """Quote `value` as a Spark SQL string literal, escaping `${` to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def struct_sql(names: Iterable[str]) -> str:
    return f"struct({', '.join(quote_identifiers(names))})"


def any_null_sql(names: Iterable[str]) -> str:
    return (
        "(" + " OR ".join(f"{name} IS NULL" for name in quote_identifiers(names)) + ")"
    )


def row_json_sql(names: Iterable[str]) -> str:
    """Serialize the columns as a JSON object, with microsecond-precision UTC timestamps and null fields omitted."""
    options = ", ".join(
        sql_text(item) for option in _LOSSLESS_JSON_OPTIONS.items() for item in option
    )
    return f"to_json({struct_sql(names)}, map({options}))"


def row_digest_sql(names: Iterable[str]) -> str:
    """Compute a 32-byte SHA-256 digest of the columns, unaffected by column order or added null columns."""
    return f"unhex(sha2({row_json_sql(sorted(names))}, 256))"


def row_hash_sql(names: Iterable[str]) -> str:
    """Compute a fast 64-bit hash of the columns. Unlike plain `xxhash64`, it is sensitive to the position of nulls."""
    return (
        "xxhash64("
        + ", ".join(f"{name}, {name} IS NULL" for name in quote_identifiers(names))
        + ")"
    )


def let_sql(body: str, **bindings: str) -> str:
    """Wrap `body` in let bindings. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(array_sql: str, combine: str = "{} + {}") -> str:
    """Compute the prefix sums of a non-empty array in O(log n) steps. 0 must be the identity for `combine`."""
    step_sql = combine.format(
        "total", "coalesce(get(totals, spot - shiftleft(1, doubling)), 0)"
    )
    exponents_sql = "sequence(0, int(log2(size(numbers))))"
    scan_sql = f"aggregate({exponents_sql}, numbers, (totals, doubling) -> transform(totals, (total, spot) -> {step_sql}))"
    return let_sql(scan_sql, numbers=array_sql)


def with_column_evaluated_once(df: DataFrame, name: str, value_sql: str) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst inlines a regular column's expression into every pushed-down predicate, but does not inline generators.
    """
    return df.withColumn(name, expr(f"explode(array({value_sql}))"))
