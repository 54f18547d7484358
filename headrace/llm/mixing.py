"""Resample sources to target weights using hash thresholds and only built-in DataFrame functions.

Each source reaches its target through a number of full passes plus one partial pass. The partial pass samples the
documents whose hash is below a threshold. The threshold is found from a histogram of document sizes over the leading
hash bits, then refined one group of bits at a time within the bucket where the budget is exhausted. Documents are never
sorted or shuffled, and samples are nested: a larger budget selects a superset of what a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from headrace.functions.columns import quoted
from headrace.llm.numbering import with_global_row_number
from headrace.llm.sizing import partition_for_row_count
from headrace.operators.joins import broadcast_if_small
from headrace.storage.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

HASH_BITS = 60
BUCKET_BITS = 12

# Adds a `weight` column to a DataFrame with one row per `source`.
type Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of zero."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cyclic_weights(*cycle: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [asc_nulls_last("source")], "rank")
        weights = array(*(lit(float(weight)) for weight in cycle))
        return ranked.withColumn(
            "weight", get(weights, (col("rank") % len(cycle)).cast("int"))
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates `share` times the total word count across sources by weight, with at most `max_passes` passes each.

    A source's shortfall is redistributed among the others. Each source's sampled word count is within half a document
    of its target. A null source is treated like any other, null text has zero words, and sources with no words are
    excluded. Rows with the same id and text are counted separately and get the same number of copies. Empty input
    produces an empty result.
    """

    weights: Weights
    share: float = 1.0
    max_passes: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def decide(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and `copies`."""
        sizes = self._sizes(documents)
        joined = _join_by_source(sizes, self._quotas(sizes))
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the resampled dataset, with each row emitted once per sampled copy and all columns preserved."""
        hashed_df = documents.select(struct("*").alias("row"), *self._source_and_hash())
        joined = _join_by_source(hashed_df, self._quotas(self._sizes(documents)))
        return joined.select(
            "row", explode(array_repeat(lit(0), _num_copies()))
        ).select("row.*")

    def _source_and_hash(self) -> list[Column]:
        doc_hash = xxhash64(
            lit(self.seed), quoted(self.id_column), quoted(self.text_column)
        )
        source = col(quoted(self.source_column))
        return [
            source.alias("source"),
            shiftrightunsigned(doc_hash, 64 - HASH_BITS).alias("hash"),
        ]

    def _sizes(self, documents: DataFrame) -> DataFrame:
        word_count = coalesce(
            regexp_count(quoted(self.text_column), lit(WORD_PATTERN)), lit(0)
        ).cast("long")
        doc_id = col(quoted(self.id_column)).alias("doc_id")
        return materialize(
            documents.select(doc_id, word_count.alias("size"), *self._source_and_hash())
        )

    def _quotas(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's `source_size`, `target`, full `passes` and hash `threshold` for the partial pass."""
        totals = partition_for_row_count(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            sizes.count(),
        )
        sources, metrics = materialize_with_metrics(
            self.weights(totals), sources="count(*)"
        )
        size = col("source_size")
        capacity = col("source_size") * self.max_passes
        quotas = (
            sources.withColumn(
                "target",
                least(capacity.cast("double"), col("weight") * self._level(sources)),
            )
            .withColumn("passes", coalesce(floor(try_divide("target", size)), lit(0)))
            .withColumn("budget", col("target") - col("passes") * size)
        )
        thresholds = _compute_hash_thresholds(
            sizes,
            quotas.filter("budget > 0").select("source", "budget"),
            metrics["sources"],
        )
        quotas = _join_by_source(quotas, thresholds, "left").fillna({"threshold": 0})
        return broadcast_if_small(partition_for_row_count(quotas, metrics["sources"]))

    def _level(self, sources: DataFrame) -> float:
        """Compute words per unit of weight by water-filling: raise the level until no more sources are exhausted."""
        level = 0.0
        while True:
            is_exhausted = f"source_size * {self.max_passes} < weight * {level!r}D"
            metrics = compute_metrics(
                sources,
                total="sum(source_size)",
                supplied=f"sum(if({is_exhausted}, source_size * {self.max_passes}, 0))",
                weight=f"sum(if({is_exhausted}, 0, weight))",
            )
            next_level = (
                metrics["weight"]
                and (self.share * metrics["total"] - metrics["supplied"])
                / metrics["weight"]
            )
            if not next_level or next_level <= level:
                return level
            level = next_level


def _compute_hash_thresholds(
    sizes: DataFrame, budgets: DataFrame, source_count: int
) -> DataFrame:
    """Find each source's hash `threshold` such that the total size of documents below it is closest to `budget`."""
    boundaries = budgets.withColumn("prefix", lit(0))
    threshold_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = _join_by_source(sizes, broadcast_if_small(boundaries))
        candidates = candidates.filter(
            shiftright("hash", shift + BUCKET_BITS) == col("prefix")
        )
        buckets = partition_for_row_count(
            _find_boundary_buckets(candidates, shift), source_count << BUCKET_BITS
        )
        buckets, metrics = materialize_with_metrics(
            buckets, mixed="count_if(lowest < highest)"
        )
        include_boundary = (2 * col("budget") >= col("words")).cast("long")
        threshold = (col("lowest") + include_boundary).alias("threshold")
        threshold_dfs.append(
            buckets.filter("lowest = highest").select("source", threshold)
        )
        if not metrics["mixed"]:
            break
        boundaries = buckets.filter("lowest < highest").select(
            "source", "budget", "prefix"
        )
    return reduce(DataFrame.union, threshold_dfs)


def _find_boundary_buckets(sizes: DataFrame, shift: int) -> DataFrame:
    """Find the bucket that exhausts each source's `budget`, with the budget remaining at the start of that bucket."""
    histogram = sizes.groupBy("source", shiftright("hash", shift).alias("prefix")).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
        F.max("budget").alias("budget"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    return histogram.withColumn("budget", col("budget") - preceding_words).filter(
        "budget > 0 AND budget <= words"
    )


def _num_copies() -> Column:
    return (col("passes") + (col("hash") < col("threshold")).cast("int")).cast("int")


def _join_by_source(
    rows: DataFrame, per_source_df: DataFrame, how: str = "inner"
) -> DataFrame:
    join_condition = col("source").eqNullSafe(col("_source"))
    return rows.join(
        per_source_df.withColumnRenamed("source", "_source"), join_condition, how
    ).drop("_source")
