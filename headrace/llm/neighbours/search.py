"""Distributed vector search. The index and queries are partitioned into blocks, and a task gets one block of each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from headrace.functions.columns import quoted
from headrace.llm.neighbours.codes import BLOCK_SCHEMA, OneBitCodes
from headrace.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class NeighbourSearch:
    """Maximum inner product search over blocks of about `block_numbers` vector components each.

    A row is skipped if its id is null, or if its vector is null, empty, zero, or has a null or non-finite component.
    Only vectors of the same dimension are compared. Rows with the same id are deduplicated, keeping the best score.
    Empty input produces an empty result, and other columns are ignored.
    """

    codes: OneBitCodes = OneBitCodes()
    block_numbers: int = 1 << 19
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def build_index(self, vectors: DataFrame) -> DataFrame:
        """Build an index that can be saved and reused: one row of codes, correction factors and vectors per block."""
        blocks = self._in_blocks(vectors).groupBy("dimension", "block")
        codes = self.codes
        return blocks.applyInArrow(lambda table: codes.encode(table), BLOCK_SCHEMA)

    def search(self, index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and exact `score` for each query's `k` nearest neighbours.

        Ties are broken by the smaller id. A query never matches the vector with its own id. `index` is read twice.
        """
        query_blocks = self._in_blocks(queries).withColumnRenamed(
            "block", "query_block"
        )
        replicated_queries = _replicate_per_block(query_blocks, index, "block")
        replicated_index = _replicate_per_block(index, query_blocks, "query_block")
        group_keys = ("dimension", "block", "query_block")
        codes = self.codes
        candidates = (
            replicated_index.groupBy(*group_keys)
            .cogroup(replicated_queries.groupBy(*group_keys))
            .applyInArrow(
                lambda block, query_rows: codes.search(block, query_rows, k),
                "query_id long, vec_id long, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        valid_df = df.select(
            col(quoted(self.id_column)).cast("long").alias("id"),
            col(quoted(self.vector_column)).cast("array<double>").alias("vector"),
            size(quoted(self.vector_column)).alias("dimension"),
        ).filter(col("id").isNotNull() & _is_valid_vector(col("vector")))
        num_blocks = ceil(count("*") * col("dimension") / self.block_numbers)
        counts = broadcast_if_small(
            valid_df.groupBy("dimension").agg(num_blocks.alias("blocks"))
        )
        return (
            valid_df.join(counts, "dimension")
            .withColumn("block", pmod(xxhash64("id"), "blocks"))
            .drop("blocks")
        )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _replicate_per_block(
    df: DataFrame, other: DataFrame, block_column: str
) -> DataFrame:
    """Replicate each row of `df` once per block that `other` has for the same dimension."""
    max_blocks = broadcast_if_small(
        other.groupBy("dimension").agg(F.max(block_column).alias(block_column))
    )
    return df.join(max_blocks, "dimension").withColumn(
        block_column, explode(sequence(lit(0), block_column))
    )
