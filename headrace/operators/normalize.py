"""Normalize nested JSON records into flat, typed tables, and nest them again.

The field `a.b` becomes the column `a__b`. The array `xs` of table `t` becomes the child table `t__xs`, whose rows have
their root record's link columns as `_root_<name>` and one position per array level as `_pos_0`, `_pos_1` and so on.
Array elements that are not objects are stored in the column `value`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json
from pyspark.sql.types import VariantType

from headrace.errors import DefinitionError
from headrace.functions import documents
from headrace.functions.columns import quote_identifiers, quoted, struct_sql
from headrace.functions.folding import FOLD_MARKER
from headrace.operators import naming
from headrace.operators.inference import SEPARATOR
from headrace.operators.shapes import (
    ALL_KEYS,
    NO_KEYS,
    KeyPath,
    PathScope,
    Steps,
    infer_kinds_by_path,
    split_path_at_arrays,
)

DOC_COL = "_doc"
RECORD_COL = "_record"

# Maps each stored type to the inferred types that it can neither hold nor be widened to.
_MISMATCHED_KINDS = {
    "bigint": ("boolean", "string"),
    "double": ("boolean", "string"),
    "boolean": ("bigint", "double", "string"),
}


@dataclass(frozen=True)
class JsonRecords:
    """Settings for rows that contain a JSON record, as text or already parsed, in `column`.

    `link` lists the other columns that child rows use to reference a record. `types` declares the types of specific
    paths, such as `comments[].author`; those columns always exist, and are null where a value does not match the type.
    `hints` work the same way, but only once their path has occurred. All other columns and types are inferred. If
    `nested` is false, objects and arrays are stored as JSON text.

    Dynamic keys would each become a column. If `inferred_keys` is restricted, only paths whose keys all match it are
    inferred, and each record's raw text is also stored in `_record` so that no data is lost.
    """

    column: str = "payload"
    link: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    hints: Mapping[str, str] = field(default_factory=dict)
    nested: bool = True
    inferred_keys: str = ALL_KEYS

    def __post_init__(self) -> None:
        if unknown_types := {*self.types.values(), *self.hints.values()} - set(
            documents.VALUE_TYPES
        ):
            raise DefinitionError(
                f"unknown column types {sorted(unknown_types)}; choose from {documents.VALUE_TYPES}"
            )

    @property
    def uses_shape(self) -> bool:
        """Whether the records' merged shape is useful for inference and no larger than the resulting tables."""
        return (
            self.inferred_keys != NO_KEYS
            and self.nested
            and "json" not in self.types.values()
        )

    def parse(self, df: DataFrame, fold_marker: str = "") -> DataFrame:
        """Return `df` with the JSON text in `column` and the parsed record in `DOC_COL`."""
        if isinstance(df.schema[self.column].dataType, VariantType):
            df = df.withColumnRenamed(self.column, DOC_COL).withColumn(
                self.column, to_json(DOC_COL)
            )
        else:
            df = documents.with_parsed_json(
                df, quoted(self.column), DOC_COL, fold_marker
            )
        return (
            df
            if self.inferred_keys == ALL_KEYS
            else df.withColumn(RECORD_COL, col(quoted(self.column)))
        )

    def objects(self, df: DataFrame, fold_marker: str = FOLD_MARKER) -> DataFrame:
        """Return the rows whose record is a complete JSON object, parsed into `DOC_COL`.

        With the default `fold_marker`, the parsed records can be traversed to their full depth.
        """
        return (
            self.parse(df, fold_marker)
            .filter(documents.is_object_sql(DOC_COL))
            .drop(self.column)
        )


@dataclass(frozen=True)
class FlatField:
    """A JSON field and its flattened name. A field that never holds a scalar has no `value_type` and no column.

    If `misfits_of` is set, the column holds only the values that do not match that type.
    """

    name: str
    keys: KeyPath
    value_type: str | None
    misfits_of: str | None = None

    def column_sql(self, has_raw_text: bool) -> str:
        value_sql = documents.typed_field_sql(DOC_COL, self.keys, self.value_type)
        if has_raw_text and self.value_type == "string":
            value_sql = documents.raw_text_sql(DOC_COL, self.keys, RECORD_COL)
        if self.misfits_of:
            value_sql = f"IF({documents.typed_field_sql(DOC_COL, self.keys, self.misfits_of)} IS NULL, {value_sql}, NULL)"
        return f"{value_sql} AS {quoted(self.name)}"

    def fitted_to(self, stored_type: str | None) -> tuple[FlatField, ...]:
        """Return this field or, on a type conflict, a copy with `stored_type` plus a text field for the mismatches."""
        if self.value_type not in _MISMATCHED_KINDS.get(stored_type, ()):
            return (self,)
        mismatch_field = FlatField(
            self.name + naming.TYPE_MISMATCH_SUFFIX, self.keys, "string", stored_type
        )
        return replace(self, value_type=stored_type), mismatch_field


@dataclass(frozen=True)
class FlatTable:
    """One table of a normalized resource.

    A route is the sequence of nested arrays that leads to the table's rows, and is empty for the root table. There
    are multiple routes only if an ancestor field is an array in some records and an object in others.
    """

    name: str
    routes: tuple[tuple[KeyPath, ...], ...]
    fields: tuple[FlatField, ...]

    def flatten(self, records_df: DataFrame) -> DataFrame:
        """Add this table's columns to `records_df`, extracting them from `DOC_COL`."""
        has_raw_text = self.routes == ((),) and RECORD_COL in records_df.columns
        return records_df.selectExpr(
            "*",
            *(
                flat_field.column_sql(has_raw_text)
                for flat_field in self.fields
                if flat_field.value_type
            ),
        )

    def keeping_types(self, stored_types: Mapping[str, str]) -> FlatTable:
        """Return a copy that preserves `stored_types`, so that one mismatched value cannot force a table rewrite."""
        conformed_fields = (
            flat_field.fitted_to(stored_types.get(flat_field.name))
            for flat_field in self.fields
        )
        return replace(self, fields=tuple(chain.from_iterable(conformed_fields)))

    def unnest(self, records_df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
        """Explode root records into child rows. A null element keeps its position and produces a row of nulls."""
        item_dfs = (
            self._items(records_df, link_cols, array_paths)
            for array_paths in self.routes
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), item_dfs
        )
        return self.flatten(combined_df).drop(DOC_COL)

    @staticmethod
    def _items(
        records_df: DataFrame, link_cols: Sequence[str], array_paths: Sequence[KeyPath]
    ) -> DataFrame:
        child_link_cols = [naming.root_column(name) for name in link_cols]
        df = records_df.selectExpr(*quote_identifiers(link_cols), DOC_COL).toDF(
            *child_link_cols, DOC_COL
        )
        for level, key_path in enumerate(array_paths):
            position_col = naming.position_column(level)
            explode_sql = f"posexplode({documents.array_items_sql(DOC_COL, key_path)}) AS ({position_col}, {DOC_COL})"
            df = df.selectExpr(*quote_identifiers(child_link_cols), explode_sql)
            child_link_cols.append(position_col)
        return df

    def name_of(self, path: str) -> str:
        key_path = documents.split_json_path(path)
        return next(
            (
                flat_field.name
                for flat_field in self.fields
                if flat_field.keys == key_path
            ),
            naming.column_name(key_path),
        )

    def mentions_sql(self, name: str) -> str:
        """Return a SQL predicate for whether a record, read as a JSON Merge Patch (RFC 7386), updates column `name`.

        It does if it contains the field, even as null, or replaces an ancestor object with a non-object.
        """
        name, keys_by_name = name.lower(), self._keys_by_name
        prefixes = (
            name[:end] for end in range(len(name)) if name.startswith(SEPARATOR, end)
        )
        ancestor_paths = [
            keys_by_name[prefix] for prefix in prefixes if prefix in keys_by_name
        ]
        ancestor_replaced = (
            f"{documents.has_path_sql(DOC_COL, key_path)} AND NOT {documents.is_object_sql(DOC_COL, key_path)}"
            for key_path in ancestor_paths
        )
        return " OR ".join(
            [
                (
                    documents.has_path_sql(DOC_COL, keys_by_name[name])
                    if name in keys_by_name
                    else "false"
                ),
                *ancestor_replaced,
            ]
        )

    @cached_property
    def _keys_by_name(self) -> dict[str, KeyPath]:
        return {flat_field.name: flat_field.keys for flat_field in self.fields}


def infer_tables(
    records_df: DataFrame,
    root_table: str,
    settings: JsonRecords,
    reserved_names: Sequence[str] = (),
    shape: str | None = None,
) -> list[FlatTable]:
    """Infer the root table, followed by its child tables, from the objects in `DOC_COL`.

    Field names never collide with the columns of `records_df` or with `reserved_names`. Passing the records' merged
    `shape` saves a pass over the data.
    """
    declared_types, inferred_kinds = _get_declared_and_inferred_types(
        records_df, settings, shape
    )
    routes = defaultdict(dict, {root_table: {(): None}})
    kinds = defaultdict(lambda: defaultdict(set))
    types = {}
    ancestor_paths = (
        steps[:depth] for steps in declared_types for depth in range(1, len(steps))
    )
    for steps in (
        *declared_types,
        *sorted({*inferred_kinds, *ancestor_paths}, key=str),
    ):
        array_paths, key_path = split_path_at_arrays(steps)
        table = naming.table_name(root_table, array_paths)
        routes[table].setdefault(array_paths)
        kinds[table][key_path].update(inferred_kinds.get(steps, ()))
        types.setdefault((table, key_path), declared_types.get(steps))

    def build_fields(table: str) -> Iterator[FlatField]:
        used_names = {
            column.lower()
            for column in (
                *reserved_names,
                *(records_df.columns if table == root_table else [DOC_COL]),
            )
        }
        for key_path, field_kinds in kinds[table].items():
            value_type = types[table, key_path] or _resolve_value_type(
                field_kinds, settings.nested
            )
            yield FlatField(
                naming.column_name(key_path, table != root_table, used_names),
                key_path,
                value_type,
            )

    return [
        FlatTable(table, tuple(routes[table]), tuple(build_fields(table)))
        for table in routes
    ]


def _get_declared_and_inferred_types(
    records_df: DataFrame, settings: JsonRecords, shape: str | None
) -> tuple[dict[Steps, str], dict[Steps, set[str]]]:
    """Return the types declared in `settings` and the value kinds inferred from the data, both keyed by path."""
    declared_types, type_hints = (
        {_parse_path(path): path_types[path] for path in path_types}
        for path_types in (settings.types, settings.hints)
    )
    if settings.inferred_keys == NO_KEYS and not type_hints:
        return declared_types, {}
    scope = PathScope(
        settings.inferred_keys,
        frozenset(type_hints),
        frozenset(declared_types),
        settings.nested,
    )
    inferred_kinds = infer_kinds_by_path(records_df, DOC_COL, scope, shape)
    return (
        declared_types
        | {
            steps: hint for steps, hint in type_hints.items() if steps in inferred_kinds
        },
        inferred_kinds,
    )


def _parse_path(path: str) -> Steps:
    return tuple(
        None if step == "[]" else step
        for step in re.findall(r"\[\]|[^.\[\]]+", path.removeprefix("$."))
    )


def _resolve_value_type(kinds: set[str], nested: bool) -> str | None:
    """Resolve a path's column type from the kinds of its values.

    With `nested`, objects and arrays get their own columns and tables, so only scalars determine the type.
    """
    scalar_kinds = kinds - {"struct", "array"}
    if not nested and scalar_kinds != kinds:
        return "json"
    if len(scalar_kinds) > 1:
        return "double" if scalar_kinds == {"bigint", "double"} else "string"
    return next(iter(scalar_kinds), None)


def nest_children(
    parent_df: DataFrame, child_df: DataFrame, output_col: str
) -> DataFrame:
    """Nest child rows into their parents as the array column `output_col`, preserving their original order.

    Each collected group comes from a single source record, so it is no larger than that record.
    """
    positions_sql = ", ".join(
        column
        for column in child_df.columns
        if column.startswith(naming.POSITION_PREFIX)
    )
    item_sql = struct_sql(
        column for column in child_df.columns if not naming.is_link_column(column)
    )
    sorted_items_sql = (
        f"sort_array(collect_list(struct({positions_sql}, {item_sql} AS item))).item"
    )
    return _join_child_aggregate(
        parent_df, child_df, output_col, sorted_items_sql, "array()"
    )


def with_child_count(
    parent_df: DataFrame, child_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each parent's number of child rows as `output_col`."""
    return _join_child_aggregate(parent_df, child_df, output_col, "count(*)", "0")


def _join_child_aggregate(
    parent_df: DataFrame,
    child_df: DataFrame,
    output_col: str,
    agg_sql: str,
    default_sql: str,
) -> DataFrame:
    """Aggregate the child rows and left join the result to their parents.

    The join keys are the child's link columns that the parent also has, with or without the root prefix.
    """
    *link_cols, _ = filter(naming.is_link_column, child_df.columns)
    parent_col_by_link = {
        link: (
            link if link in parent_df.columns else link.removeprefix(naming.ROOT_PREFIX)
        )
        for link in link_cols
    }
    join_keys = {
        link: column
        for link, column in parent_col_by_link.items()
        if column in parent_df.columns
    }
    aggregated_df = (
        child_df.groupBy(*quote_identifiers(join_keys))
        .agg(expr(agg_sql))
        .toDF(*join_keys.values(), output_col)
    )
    joined_df = parent_df.join(aggregated_df, list(join_keys.values()), "left")
    return joined_df.selectExpr(
        *quote_identifiers(parent_df.columns),
        f"coalesce({quoted(output_col)}, {default_sql}) AS {quoted(output_col)}",
    )
