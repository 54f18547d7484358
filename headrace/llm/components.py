"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is merged into the member of its neighbourhood with the smallest hash. This removes a
constant fraction of the nodes in expectation, regardless of graph topology, and never adds an edge. Beforehand, each
task rewrites its local edges as stars centred on the minimum-hash node, so that locally connected components contract
in a single iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from headrace.llm.sizing import partition_for_row_count
from headrace.operators.joins import broadcast_if_small
from headrace.storage.scratch import materialize, materialize_with_metrics

_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with a representative of its component as `label`, given edges between integers `a` and `b`.

    Self-loops are ignored. Each iteration is materialised to shared storage so that it survives executor loss.
    """
    labels = None
    for iteration in count():
        edges, metrics = materialize_with_metrics(
            edges.filter("a != b").select("a", "b"), links="count(*)"
        )
        if not metrics["links"]:
            return edges.toDF("node", "label") if labels is None else labels
        unique_edges = partition_for_row_count(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            metrics["links"],
        )
        ranked_edges = unique_edges.select(
            "a",
            "b",
            *(
                _hash_rank(endpoint, iteration).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
        star_edges = materialize(
            ranked_edges.mapInArrow(_contract_to_stars, "a long, b long")
        )
        leaders = broadcast_if_small(
            partition_for_row_count(
                _select_leaders(star_edges, iteration), metrics["links"]
            )
        )
        labels = (
            leaders
            if labels is None
            else _relabel_with_leaders(labels, "label", leaders)
        )
        edges = _relabel_with_leaders(
            _relabel_with_leaders(star_edges, "a", leaders), "b", leaders
        )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair and return the updated `roots` (the smallest index in each node's component)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _hash_rank(node_column: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_column)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints, ranks = np.array(pa.Table.from_batches(chunk).columns).reshape(2, -1)
        # The hash is collision-free for a single 64-bit integer, so a rank uniquely identifies a node.
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centres = nodes[
            union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            [nodes[nodes != centres], centres[nodes != centres]], ["a", "b"]
        )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(_hash_rank(endpoint, seed).alias("rank"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("label")
    )


def _relabel_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.toDF(column, "leader"), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(df.columns)
