"""Flatten arbitrarily nested records into a single table of nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from headrace.functions.columns import quote_identifiers
from headrace.functions.documents import array_items_sql, with_parsed_json
from headrace.functions.folding import (
    is_fold_sql,
    parse_json_structure,
    expand_folded_json,
)
from headrace.operators.normalize import DOC_COL
from headrace.storage.scratch import materialize_with_metrics

_LEVELS_PER_PASS = 8


def flatten_tree(
    records: DataFrame, children: str, field_exprs: Sequence[str]
) -> DataFrame:
    """Flatten records that nest recursively through the `children` array into one row per node.

    Each row has its record's other columns, the SQL `field_exprs` evaluated against `DOC_COL`, `node_path` (the child
    indices from the root), `parent_path`, `depth` and `child_count`. No shuffle is needed, and each pass reads only
    the branches that the previous pass left unexpanded.
    """
    passthrough_cols = quote_identifiers(
        name for name in records.columns if name != DOC_COL
    )
    children_expr = f"coalesce({array_items_sql(DOC_COL, (children,))}, array())"
    folded_json_expr = (
        f"CASE WHEN {is_fold_sql(DOC_COL)} THEN CAST({DOC_COL} AS STRING) END"
    )
    node_expr = f"struct({', '.join(field_exprs)}, size({children_expr}) AS child_count, {folded_json_expr} AS _fold)"
    root_path_expr = "CAST(array() AS ARRAY<INT>)"
    nodes = records.selectExpr(
        *passthrough_cols,
        f"{root_path_expr} AS _steps",
        f"{node_expr} AS _own",
        f"{children_expr} AS _below",
    )
    flattened_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_children(nodes, passthrough_cols, node_expr, children_expr)
        metric_exprs = {
            "unfinished": "count_if(size(_below) > 0)",
            "folds": "count(_own._fold)",
        }
        nodes, metrics = materialize_with_metrics(nodes, **metric_exprs)
        flattened_dfs.append(
            nodes.filter("size(_below) = 0 AND _own._fold IS NULL").drop("_below")
        )
        if metrics["folds"]:
            flattened_dfs.append(
                _extract_subtree_nodes(
                    nodes.filter("_own._fold IS NOT NULL"),
                    passthrough_cols,
                    children,
                    node_expr,
                )
            )
        if not metrics["unfinished"]:
            break
        nodes = nodes.filter("size(_below) > 0")
    return (
        reduce(DataFrame.unionByName, flattened_dfs)
        .selectExpr(
            *passthrough_cols,
            "array_join(_steps, '.') AS node_path",
            "CASE WHEN size(_steps) > 0 THEN array_join(slice(_steps, 1, size(_steps) - 1), '.') END AS parent_path",
            "size(_steps) AS depth",
            "_own.*",
        )
        .drop("_fold")
    )


def _extract_subtree_nodes(
    folded_df: DataFrame, passthrough_cols: Sequence[str], children: str, node_expr: str
) -> DataFrame:
    output_schema = "_rest array<int>, _node string"
    expanded_df = expand_folded_json(
        folded_df,
        [*passthrough_cols, "_steps"],
        "_own._fold",
        partial(_walk_json_tree, children),
        output_schema,
    )
    return with_parsed_json(expanded_df, "_node", DOC_COL).selectExpr(
        *passthrough_cols, "concat(_steps, _rest) AS _steps", f"{node_expr} AS _own"
    )


def _walk_json_tree(children: str, text: str) -> Iterator[tuple[list[int], str]]:
    """Yield each node's index path and its JSON, with each child replaced by a 0 placeholder."""
    stack = [([], parse_json_structure(text))]
    while stack:
        path, node = stack.pop()
        child_array = (
            node.members.get(children) if isinstance(node.members, dict) else None
        )
        if child_array and isinstance(child_array.members, list):
            yield path, f"{text[node.start : child_array.start]}{[0] * len(child_array.members)}{text[child_array.end : node.end]}"
            stack.extend(
                ([*path, index], child)
                for index, child in enumerate(child_array.members)
            )
        else:
            yield path, text[node.start : node.end]


def _explode_children(
    nodes: DataFrame,
    passthrough_cols: Sequence[str],
    node_expr: str,
    children_expr: str,
) -> DataFrame:
    """Explode each node into a row for itself (slot 0, with no children left to expand) and one row per child."""
    exploded_df = nodes.selectExpr(
        "*",
        f"posexplode(concat(array(CAST(NULL AS VARIANT)), _below)) AS (_slot, {DOC_COL})",
    )
    return exploded_df.selectExpr(
        *passthrough_cols,
        "IF(_slot = 0, _steps, concat(_steps, array(_slot - 1))) AS _steps",
        f"IF(_slot = 0, _own, {node_expr}) AS _own",
        f"{children_expr} AS _below",
    )
