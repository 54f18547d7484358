"""Join-based traversal of linked lists of any length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headrace.storage.scratch import materialize_with_metrics

_STRIDE_GROWTH_FACTOR = 8


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow `next` from each start node until the chain ends or a cycle is reached.

    `nodes` has the columns `node`, `next` and `is_start`. The result has `start`, `node` and `position` for each
    distinct node of each walk, with the start node at position 0.

    Uses pointer jumping (Wyllie, 1979). At each iteration, the walks cover `stride` positions and each node has a
    pointer `stride` steps ahead. Following those pointers several times multiplies the stride, so a chain of a
    million pages takes seven iterations and is never collected into a single task.
    """
    walks = nodes.filter("is_start").selectExpr(
        "true AS is_walk", "node AS start", "node", "0L AS position"
    )
    pointers = nodes.filter("next IS NOT NULL").selectExpr(
        "false", "node", "next", "1L"
    )
    active_df = walks.union(pointers)
    stride = 1
    completed_dfs = []
    while True:
        active_df, metrics = materialize_with_metrics(
            _pointer_jump(active_df, stride), furthest="max(IF(is_walk, position, 0))"
        )
        stride *= _STRIDE_GROWTH_FACTOR
        if (metrics["furthest"] or 0) < stride - 1:
            return reduce(
                DataFrame.union, [*completed_dfs, active_df.filter("is_walk")]
            ).drop("is_walk", "goes_on")
        completed_dfs.append(active_df.filter("NOT goes_on"))
        active_df = active_df.filter("goes_on").drop("goes_on")


def _pointer_jump(active_df: DataFrame, stride: int) -> DataFrame:
    """Run one iteration. `goes_on` is false for rows whose chain ended, so later iterations only process long chains."""
    pointers = active_df.filter("NOT is_walk").selectExpr(
        "start AS source", "node AS target"
    )
    hops_df = active_df.withColumnRenamed("node", "hop_0")
    for hop in range(1, _STRIDE_GROWTH_FACTOR):
        # Rows with no next hop join on their own node to avoid skew: null join keys would all shuffle to one task.
        hops_df = hops_df.join(
            pointers, expr(f"coalesce(hop_{hop - 1}, hop_0) = source"), "left"
        )
        next_hop_sql = f"IF(hop_{hop - 1} IS NULL, NULL, target) AS hop_{hop}"
        hops_df = hops_df.selectExpr("* EXCEPT (source, target)", next_hop_sql)
    hop_cols_sql = ", ".join(f"hop_{hop}" for hop in range(_STRIDE_GROWTH_FACTOR))
    return (
        hops_df.selectExpr(
            "*", f"hop_{_STRIDE_GROWTH_FACTOR - 1} IS NOT NULL AS goes_on"
        )
        .selectExpr("*", f"posexplode(array({hop_cols_sql})) AS (hop, node)")
        .filter(f"node IS NOT NULL AND (is_walk OR hop = {_STRIDE_GROWTH_FACTOR - 1})")
        .groupBy("is_walk", "goes_on", "start", "node")
        .agg(expr(f"min(position + hop * {stride}L) AS position"))
    )
