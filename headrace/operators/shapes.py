"""Efficiently infer the value kinds at each path in a batch of JSON records.

Spark can merge the schemas of all records as part of an existing pass, with two limitations. It reports a path with
mixed types as just `VARIANT`, so those paths need another pass that merges objects, arrays and scalars separately. It
may also conflate keys that differ only in case, so records with uppercase keys fall back to a value-by-value scan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    NullType,
    StructType,
    VariantType,
)

from headrace.functions.columns import sql_text
from headrace.functions.documents import field_sql, is_object_sql, array_items_sql
from headrace.operators.inference import count_path_kinds, top_level_kinds

# Patterns that select the keys to infer. WORD_KEYS matches lowercase words only, which excludes IDs, codes and dates.
ALL_KEYS = "(?s:.*)"
WORD_KEYS = "[a-z_]+"
NO_KEYS = "(?!)"

type KeyPath = tuple[str, ...]

# A path through nested objects and arrays, where None denotes an array element.
type Steps = tuple[str | None, ...]

# A path and the kind of a value observed there. The kind is None for null.
type _Finding = tuple[Steps, str | None]

# Matches a key's suffix from its last potentially uppercase character: A-Z, an escape or a non-ASCII character.
_KEY_WITH_CAPITAL = r'[A-Z\\\P{ASCII}][^"A-Z\\\P{ASCII}]*+"\s*:'
_UNRELIABLE_TYPES = (None, "BOOLEAN", "VARIANT")
_MIXED = "mixed"


def merged_schema_sql(doc_expr: str, json_expr: str, key_pattern: str) -> str:
    """Build a SQL aggregate that merges record schemas, so that `infer_kinds_by_path` can skip scanning the values.

    Takes each record both parsed and as JSON text. A key that does not match `key_pattern` forces a fallback to the
    value scan, so that excluded keys cannot bloat the schema.
    """
    excluded_key_pattern = rf'"(?!(?:{key_pattern})")(?:[^"\\]++|\\.)*+"\s*:'
    patterns = (
        [_KEY_WITH_CAPITAL]
        if key_pattern == ALL_KEYS
        else [_KEY_WITH_CAPITAL, excluded_key_pattern]
    )
    needs_value_scan = " OR ".join(
        f"{json_expr} RLIKE {sql_text(pattern)}" for pattern in patterns
    )
    # Merging a scalar with objects collapses the schema to VARIANT, which triggers the fallback.
    return f"schema_of_variant_agg(IF({needs_value_scan}, CAST(true AS VARIANT), {doc_expr}))"


def split_path_at_arrays(path: Steps) -> tuple[tuple[KeyPath, ...], KeyPath]:
    """Split a path into the key paths of the arrays it traverses and the keys after the last array."""
    segments: list[list[str]] = [[]]
    for step in path:
        if step is None:
            segments.append([])
        else:
            segments[-1].append(step)
    return tuple(map(tuple, segments[:-1])), tuple(segments[-1])


@dataclass(frozen=True)
class PathScope:
    """The paths to infer kinds for: those in `named`, plus those whose keys all match the `keys` pattern.

    Paths in `pinned` and their descendants are excluded. If `nested` is false, only top-level paths are included.
    """

    keys: str
    named: frozenset[Steps]
    pinned: frozenset[Steps]
    nested: bool

    def __contains__(self, path: Steps) -> bool:
        if (
            any(path[: depth + 1] in self.pinned for depth in range(len(path)))
            or len(path) > 1
            and not self.nested
        ):
            return False
        return path in self.named or all(
            step is None or re.fullmatch(self.keys, step) for step in path
        )

    def may_hold_sql(self, path_col: str) -> str:
        """Build a SQL predicate on `path_col` that filters out-of-scope paths before they are collected."""

        def to_array_literal(path: Steps) -> str:
            return f"array({', '.join('NULL' if step is None else sql_text(step) for step in path)})"

        keys_match = f"forall({path_col}, step -> step IS NULL OR step RLIKE {sql_text(rf'\A(?:{self.keys})\z')})"
        is_included = " OR ".join(
            [
                keys_match,
                *(f"{path_col} = {to_array_literal(path)}" for path in self.named),
            ]
        )
        not_pinned = (
            f"slice({path_col}, 1, {len(path)}) != {to_array_literal(path)}"
            for path in self.pinned
        )
        return " AND ".join(
            [
                f"({is_included})",
                f"({self.nested} OR size({path_col}) = 1)",
                *not_pinned,
            ]
        )


def infer_kinds_by_path(
    records: DataFrame, doc_col: str, scope: PathScope, merged_schema: str | None = None
) -> dict[Steps, set[str]]:
    """Return the non-null value kinds at each in-scope path found. A reliable `merged_schema` avoids a value scan."""
    needs_value_scan = merged_schema in _UNRELIABLE_TYPES
    kinds: dict[Steps, set[str]] = defaultdict(set)
    for path, kind in (
        _kinds_from_values(records, doc_col, scope)
        if needs_value_scan
        else _kinds_from_schemas(records, doc_col, scope, merged_schema)
    ):
        if path and path in scope:
            kinds[path].update([kind] if kind else [])
    return kinds


def _kinds_from_values(
    records: DataFrame, doc_col: str, scope: PathScope
) -> Iterator[_Finding]:
    path_kinds = (
        count_path_kinds(records, doc_col)
        if scope.nested
        else top_level_kinds(records, doc_col)
    )
    distinct_kinds = (
        path_kinds.filter(scope.may_hold_sql("path")).select("path", "kind").distinct()
    )
    return ((tuple(row.path), row.kind) for row in distinct_kinds.collect())


def _kinds_from_schemas(
    records: DataFrame, doc_col: str, scope: PathScope, merged_schema: str
) -> Iterator[_Finding]:
    pending_schemas = [((), merged_schema)]
    while pending_schemas:
        mixed_paths = []
        for root_path, schema_ddl in pending_schemas:
            for path, kind in _walk_schema(
                root_path, _parse_variant_schema(schema_ddl)
            ):
                if kind != _MIXED:
                    yield path, kind
                elif path == root_path:
                    yield path, "string"
                elif path in scope:
                    mixed_paths.append(path)
                    yield path, None
        pending_schemas = (
            _infer_schemas_per_path(records, doc_col, mixed_paths)
            if mixed_paths
            else []
        )


def _parse_variant_schema(schema_ddl: str) -> DataType:
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", schema_ddl)
    )


def _walk_schema(path: Steps, data_type: DataType) -> Iterator[_Finding]:
    match data_type:
        case StructType():
            yield path, "struct"
            for field in data_type:
                yield from _walk_schema((*path, field.name), field.dataType)
        case ArrayType():
            yield path, "array"
            yield from _walk_schema((*path, None), data_type.elementType)
        case VariantType():
            yield path, _MIXED
        case NullType():
            yield path, None
        case FractionalType():
            yield path, "double"
        case _:
            yield path, data_type.simpleString()


def _path_values_sql(doc_col: str, path: Steps) -> str:
    """Build a SQL expression for the array of a record's values at `path`."""
    array_paths, leaf_keys = split_path_at_arrays(path)
    values_expr = f"array({doc_col})"
    for array_path in array_paths:
        values_expr = f"flatten(transform({values_expr}, it -> coalesce({array_items_sql('it', array_path)}, array())))"
    return f"transform({values_expr}, it -> {field_sql('it', leaf_keys)})"


def _infer_schemas_per_path(
    records: DataFrame, doc_col: str, paths: Sequence[Steps]
) -> list[tuple[Steps, str]]:
    value_exprs = ", ".join(_path_values_sql(doc_col, path) for path in paths)
    schemas = (
        records.selectExpr(f"posexplode(array({value_exprs})) AS (path_no, found)")
        .selectExpr("path_no", "explode(found) AS value")
        .groupBy(
            "path_no",
            expr(is_object_sql("value")),
            expr(f"{array_items_sql('value')} IS NOT NULL"),
        )
        .agg(expr("schema_of_variant_agg(value) AS shape"))
    )
    return [(paths[row.path_no], row.shape) for row in schemas.collect()]
