"""Spark job for exact substring deduplication.

Documents are hash-partitioned into blocks once. After that, only anchors, shared passages and removal markers are
shuffled.

Building a single index over the corpus would take one full pass per byte of the longest document. Instead, anchors
co-locate the passages that may share a window, and many small collection indexes identify the repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.functions.columns import quoted
from headrace.llm.batches import to_utf8_bytes
from headrace.llm.repeats.anchors import route_shared
from headrace.llm.repeats.blocks import DocumentBlock
from headrace.llm.repeats.collection import MAX_LENGTH
from headrace.llm.repeats.passages import (
    PASSAGE_SCHEMA,
    MAX_WINDOWS_PER_STRING,
    mark_repeats,
)
from headrace.session import get_parallelism
from headrace.storage.scratch import compute_metrics

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 16
WINDOW_RANGE = range(8, MAX_LENGTH - MAX_WINDOWS_PER_STRING + 2)

_RESULT_DDL = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller ID.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` as UTF-8 byte offsets, and the
    remaining bytes in `kept`. A span boundary may fall inside a multi-byte character. Substrings are matched against
    the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and null IDs sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    if window not in WINDOW_RANGE:
        raise ValueError(
            f"the window must be {WINDOW_RANGE[0]} to {WINDOW_RANGE[-1]} bytes long"
        )
    texts_df = documents.select(
        col(quoted(doc_id)).cast("long").alias("doc_id"),
        to_utf8_bytes(text).alias("text"),
    )
    total_bytes = compute_metrics(
        documents, size=f"coalesce(sum(octet_length({quoted(text)})), 0)"
    )["size"]
    num_blocks = max(
        get_parallelism(documents.sparkSession), total_bytes // BLOCK_BYTES
    )
    num_partitions = max(
        get_parallelism(documents.sparkSession), num_blocks // BLOCKS_PER_TASK
    )
    blocks_df = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), num_blocks)
    )

    def group_by_key(df: DataFrame, key: str) -> GroupedData:
        """Group with a fixed partitioning, so Spark reuses one shuffle of the documents for all three consumers."""
        return df.repartition(num_partitions, key).groupBy(key)

    anchors_df = group_by_key(blocks_df, "block").applyInArrow(
        lambda docs: DocumentBlock.of(docs, window).sightings(num_blocks),
        "bucket long, block long, packed binary",
    )
    routes_df = group_by_key(anchors_df, "bucket").applyInArrow(
        route_shared, "block long, packed binary"
    )
    blocks_with_routes = group_by_key(blocks_df, "block").cogroup(
        group_by_key(routes_df, "block")
    )
    schema = from_arrow_schema(PASSAGE_SCHEMA)
    passages_df = blocks_with_routes.applyInArrow(
        lambda docs, routes: DocumentBlock.of(docs, window).passages(
            routes, num_blocks
        ),
        schema,
    )
    # The second pass handles the windows that partial routes leave unresolved.
    for _ in range(2):
        sorted_df = passages_df.repartition(
            num_partitions, "route"
        ).sortWithinPartitions("route", "doc")
        passages_df = sorted_df.mapInArrow(
            lambda record_batches: mark_repeats(record_batches, window), schema
        )
    blocks_with_spans = group_by_key(blocks_df, "block").cogroup(
        group_by_key(passages_df.select("block", "start", "stop"), "block")
    )
    return blocks_with_spans.applyInArrow(
        lambda docs, spans: DocumentBlock.of(docs, window).without(spans), _RESULT_DDL
    )
