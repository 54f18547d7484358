"""Schema inference for JSON records, with no sampling and no limit on nesting depth.

A `path` column is an array of keys in which null denotes an array element.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    isnull,
    lead,
    translate,
    when,
)

from headrace.functions.documents import json_type_sql
from headrace.functions.folding import (
    is_fold_sql,
    parse_json_structure,
    expand_folded_json,
)
from headrace.storage.scratch import materialize, materialize_with_metrics

SEPARATOR = "__"

# Nesting levels exploded per pass. Few records need more than the first pass, so later passes can afford more levels.
_FIRST_PASS_LEVELS = 6
_LATER_PASS_LEVELS = 24

_SUBTREE_KIND = "fold"


def _explode_levels(
    nodes_df: DataFrame, group_cols: Sequence[str], levels: int, enter_arrays: bool
) -> DataFrame:
    """Explode containers into their members, up to `levels` deep. Scalars and empty containers are left unchanged.

    `first_below` is the depth from which a value is the first descendant of each of its ancestors. It allows
    containers to be counted from the leaves alone, and is 0 for exactly one leaf per record.
    """
    skip_condition = (
        "is_leaf"
        if enter_arrays
        else "is_leaf OR try_variant_get(value, '$[0]') IS NOT NULL"
    )
    query = "(SELECT *, false AS is_leaf FROM {nodes})"
    for _ in range(levels):
        query = f"""(
            SELECT {"".join(f"{name}, " for name in group_cols)}
                   IF(member.pos IS NULL, path, concat(path, array(member.key))) AS path,
                   IF(member.pos > 0, size(path) + 1, first_below) AS first_below,
                   coalesce(member.item, value) AS value,
                   member.pos IS NULL AS is_leaf
            FROM {query}, LATERAL variant_explode_outer(IF({skip_condition}, NULL, value)) AS member(pos, key, item))"""
    container_kinds = "'struct', 'array'" if enter_arrays else "'struct'"
    return (
        nodes_df.sparkSession.sql(query, nodes=nodes_df)
        .drop("is_leaf")
        .selectExpr(
            "*",
            f"IF({is_fold_sql('value')}, '{_SUBTREE_KIND}', {json_type_sql('value')}) AS kind",
        )
        .selectExpr(
            "*",
            f"coalesce(kind IN ({container_kinds}) AND length(to_json(value)) > 2, false) AS unopened",
        )
    )


def _extract_subtree_leaves(
    subtrees_df: DataFrame, group_cols: Sequence[str], enter_arrays: bool
) -> DataFrame:
    """Extract the leaves of folded JSON subtrees as `_explode_levels` would, but in one step regardless of depth."""

    def iter_leaves(text: str) -> Iterator[tuple[list[str | None], int, str]]:
        stack = [([], 0, parse_json_structure(text))]
        while stack:
            path, first_below, (start, end, members) = stack.pop()
            if members is None:
                yield path, first_below, text[start:end]
            elif not members or isinstance(members, list) and not enter_arrays:
                yield path, first_below, text[start] + text[end - 1]
            else:
                entries = (
                    members.items()
                    if isinstance(members, dict)
                    else ((None, item) for item in members)
                )
                for index, (key, member) in enumerate(entries):
                    stack.append(
                        ([*path, key], len(path) + 1 if index else first_below, member)
                    )

    leaves_df = expand_folded_json(
        subtrees_df,
        [*group_cols, "path", "first_below"],
        "value",
        iter_leaves,
        "rest array<string>, first int, leaf string",
    )
    return leaves_df.selectExpr(
        *group_cols,
        "concat(path, rest) AS path",
        "IF(first = 0, first_below, size(path) + first) AS first_below",
        "parse_json(leaf) AS value",
    ).selectExpr("*", f"{json_type_sql('value')} AS kind")


def summarize_leaves(
    records_df: DataFrame,
    doc_col: str,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
    enter_arrays: bool = False,
) -> DataFrame:
    """Count the leaf values of the parsed objects in `doc_col`, grouped by `group_cols`, `path` and `kind`.

    A group may span several rows, whose `occurrences` must be summed. `extra_aggs` are additional aggregates over the
    variant column `value`. Nodes too deep for one pass are materialized for the next, which reads only the range of
    `group_cols` values that contains such nodes.
    """
    nodes_df = records_df.selectExpr(
        *group_cols,
        "CAST(array() AS ARRAY<STRING>) AS path",
        "0 AS first_below",
        f"{doc_col} AS value",
    )
    range_exprs = {
        name: f"array(min(IF(unopened, {name}, NULL)), max(IF(unopened, {name}, NULL)))"
        for name in group_cols
    }
    summaries = []
    levels = _FIRST_PASS_LEVELS
    is_subtree = f"kind <=> '{_SUBTREE_KIND}'"

    def count_leaves(leaves_df: DataFrame, *extra_cols: str) -> DataFrame:
        return leaves_df.groupBy(
            *group_cols, "path", "kind", "first_below", *extra_cols
        ).agg(count("*").alias("occurrences"), *extra_aggs)

    while True:
        nodes_df = _explode_levels(nodes_df, group_cols, levels, enter_arrays)
        count_exprs = {
            "unopened": "count_if(unopened)",
            "folds": f"count_if({is_subtree})",
        }
        summary_df, metrics = materialize_with_metrics(
            count_leaves(nodes_df, "unopened"), **count_exprs, **range_exprs
        )
        summaries.append(
            summary_df.filter(f"NOT unopened AND NOT {is_subtree}").drop("unopened")
        )
        if metrics["folds"]:
            summaries.append(
                materialize(
                    count_leaves(
                        _extract_subtree_leaves(
                            nodes_df.filter(is_subtree), group_cols, enter_arrays
                        )
                    )
                )
            )
        if not metrics["unopened"]:
            return reduce(DataFrame.unionByName, summaries)
        for name in group_cols:
            nodes_df = nodes_df.filter(col(name).between(*metrics[name]) | isnull(name))
        nodes_df = materialize(nodes_df.filter("unopened").drop("kind", "unopened"))
        levels = _LATER_PASS_LEVELS


def count_path_kinds(
    records_df: DataFrame, doc_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count values like `summarize_leaves`, but descend into arrays and include intermediate objects and arrays."""
    leaves_df = summarize_leaves(
        records_df, doc_col, group_cols, enter_arrays=True
    ).filter("size(path) > 0")
    return leaves_df.selectExpr(
        "*", "explode(sequence(greatest(first_below, 1), size(path))) AS depth"
    ).selectExpr(
        *group_cols,
        "slice(path, 1, depth) AS path",
        "CASE WHEN depth = size(path) THEN kind WHEN path[depth] IS NULL THEN 'array' ELSE 'struct' END AS kind",
        "occurrences",
    )


def top_level_kinds(records_df: DataFrame, doc_col: str) -> DataFrame:
    """Return the `path` and `kind` of each top-level value."""
    query = f"SELECT array(key) AS path, {json_type_sql('value')} AS kind FROM {{records}}, LATERAL variant_explode({doc_col})"
    return records_df.sparkSession.sql(query, records=records_df.select(doc_col))


def common_kind_agg() -> Column:
    """Aggregate `kind` to a common type: the kind itself if unique, double for mixed numbers, otherwise string."""
    return expr(
        "CASE WHEN min(kind) = max(kind) THEN min(kind) "
        "WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"
    )


def flat_name_column() -> Column:
    return array_join("path", SEPARATOR)


def infer_nested_schema(
    records_df: DataFrame, doc_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per path (e.g. `comments[].files[].bytes`) with its data type and non-null value count."""
    dotted_path = expr(
        "substring(array_join(transform(path, key -> coalesce('.' || key, '[]')), ''), 2)"
    )
    return (
        count_path_kinds(records_df, doc_col, group_cols)
        .groupBy(*group_cols, dotted_path.alias("path"))
        .agg(
            common_kind_agg().alias("data_type"),
            expr("sum(IF(kind IS NULL, 0, occurrences)) AS value_count"),
        )
    )


def detect_schema_changes(
    records_df: DataFrame, doc_col: str, group_cols: Sequence[str], run_col: str
) -> DataFrame:
    """Return the flattened columns that were `added`, `dropped` or `retyped` in each run since the previous run.

    Arrays are treated as leaf values. A column that is entirely null in a run is considered absent from that run.
    """
    leaves_df = summarize_leaves(records_df, doc_col, [*group_cols, run_col])
    columns_df = (
        leaves_df.filter("kind != 'struct'")
        .groupBy(*group_cols, run_col, flat_name_column().alias("column_name"))
        .agg(common_kind_agg().alias("new_type"))
    )
    next_run = lead(run_col).over(Window.partitionBy(*group_cols).orderBy(run_col))
    runs_df = (
        leaves_df.select(*group_cols, run_col)
        .distinct()
        .withColumn("next_run", next_run)
        .filter("next_run IS NOT NULL")
    )
    previous_df = columns_df.join(runs_df, [*group_cols, run_col]).selectExpr(
        *group_cols, f"next_run AS {run_col}", "column_name", "new_type AS old_type"
    )
    change_type = (
        when(isnull("old_type"), "added")
        .when(isnull("new_type"), "dropped")
        .otherwise("retyped")
    )
    return (
        previous_df.join(
            columns_df, [*group_cols, run_col, "column_name"], "full_outer"
        )
        .filter("old_type IS DISTINCT FROM new_type")
        .select(
            *group_cols,
            run_col,
            "column_name",
            change_type.alias("change"),
            "old_type",
            "new_type",
        )
    )


def find_name_collisions(
    records_df: DataFrame, doc_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the fields whose flattened names collide, ignoring ASCII case."""
    column_name = translate(flat_name_column(), ascii_uppercase, ascii_lowercase)
    fields_df = (
        summarize_leaves(records_df, doc_col, group_cols)
        .filter("kind IS DISTINCT FROM 'struct'")
        .groupBy(
            *group_cols,
            column_name.alias("column_name"),
            array_join("path", "/").alias("source_path"),
        )
        .agg(F.sum("occurrences").alias("record_count"))
    )
    source_path_count = count("*").over(Window.partitionBy(*group_cols, "column_name"))
    return (
        fields_df.withColumn("spellings", source_path_count)
        .filter("spellings > 1")
        .drop("spellings")
    )
