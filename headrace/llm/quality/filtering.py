"""Fit the isolation forest, calibrate its threshold on labeled documents, and filter a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from headrace.functions.columns import quoted
from headrace.llm.batches import filter_slices, map_slices, to_utf8_bytes
from headrace.llm.quality.forest import IsolationForest
from headrace.llm.quality.statistics import (
    STATISTIC_NAMES,
    STATISTICS_DDL,
    Statistics,
    compute_text_statistics,
    rule_statistics,
)
from headrace.operators.joins import KeyFilter
from headrace.storage.scratch import materialize

# Number of histogram bins between 0 and 1 used to select the threshold.
SCORE_BINS = 10_000


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass the base rules and have an anomaly score below the threshold.

    A document fails the base rules if it has fewer than `min_words` words (null and empty texts have none), or if more
    than `max_repeat_percent` of its words are in repeated n-grams. Each row is evaluated independently on its full
    text, so ids may be null or duplicated, and empty input gives empty output. Without a forest, only the rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    text_column: str = "text"
    forest: IsolationForest | None = None
    threshold: float = np.inf

    def judge(
        self, documents: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` and `rule_statistics` columns plus `base_failed`, `anomaly_score` and `kept` per row."""
        schema = (
            f"{STATISTICS_DDL}, base_failed boolean, anomaly_score double, kept boolean"
        )
        return map_slices(
            documents, to_utf8_bytes(self.text_column), self._judge_texts, schema, keep
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with all of their columns."""
        return filter_slices(
            documents, self.text_column, lambda texts: self._judge_texts(texts)[-1]
        )

    def _judge_texts(self, texts: pa.Array) -> list[np.ndarray]:
        stats = compute_text_statistics(texts)
        base_failed = self.fails_base_rules(stats)
        scores = (
            self.forest.score(_compute_ratio_features(stats))
            if self.forest
            else np.zeros(len(texts))
        )
        return [
            *stats.values(),
            base_failed,
            scores,
            ~base_failed & (scores < self.threshold),
        ]

    def fails_base_rules(self, stats: Statistics | DataFrame) -> np.ndarray | Column:
        n_words = stats["n_words"]
        return (n_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def fit_quality_filter(
    documents: DataFrame,
    labels: DataFrame,
    rules: QualityFilter = QualityFilter(),
    on: str = "doc_id",
    sample_size: int = 20_000,
    seed: int = 0,
) -> QualityFilter:
    """Fit a filter on documents that pass the base `rules` and whose `quality` in `labels` is 1 (good) or 0 (bad).

    The forest is trained on at most `sample_size` good documents, and the threshold minimizes errors over all labeled
    documents. Other label values are ignored, and an id with several labels uses the highest. Calibration needs at
    least one good and one bad document; otherwise the forest rejects nothing.
    """
    grouped_labels = labels.filter("quality IN (0, 1)").groupBy(
        col(quoted(on)).alias("id")
    )
    unique_labels = grouped_labels.agg((F.max("quality") == 1).alias("is_good"))
    texts = documents.select(
        col(quoted(on)).alias("id"), col(quoted(rules.text_column)).alias("text")
    )
    # With few labels, drop unlabeled texts without a shuffle. With many, it is cheaper to shuffle only the statistics.
    id_filter = KeyFilter.measured(unique_labels, ["id"])
    stats = rule_statistics(
        id_filter.keep_in(texts) if id_filter.are_few else texts, keep=["id"]
    )
    labeled_stats = materialize(
        stats.filter(~rules.fails_base_rules(stats)).join(unique_labels, "id")
    )
    sample = (
        labeled_stats.filter("is_good")
        .orderBy(xxhash64(lit(seed), "id"), *STATISTIC_NAMES)
        .limit(sample_size)
    )
    forest = IsolationForest.fit(
        _compute_ratio_features(_to_statistics_arrays(sample.toArrow())), seed
    )
    return replace(
        rules, forest=forest, threshold=_calibrate_threshold(forest, labeled_stats)
    )


def _compute_ratio_features(stats: Statistics) -> np.ndarray:
    """Build the forest's feature matrix. Features are ratios, so length alone does not make a document an outlier."""
    denominators = {
        "n_symbols": "word_chars",
        "n_marks": "word_chars",
        "n_capitals": "word_chars",
        "n_digits": "word_chars",
        "n_words": "word_chars",
        "n_symbol_words": "n_words",
        "n_repeat_words": "n_words",
        "n_lines": "n_words",
        "n_dup_lines": "n_words",
    }
    return np.column_stack(
        [
            stats[name] / np.maximum(stats[denominator], 1)
            for name, denominator in denominators.items()
        ]
    )


def _to_statistics_arrays(table: pa.Table | pa.RecordBatch) -> Statistics:
    return {name: table[name].to_numpy() for name in STATISTIC_NAMES}


def _calibrate_threshold(forest: IsolationForest, labeled_stats: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, using a score histogram of all labeled documents."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = (
                forest.score(_compute_ratio_features(_to_statistics_arrays(batch)))
                * SCORE_BINS
            ).astype(np.int64)
            yield pa.record_batch([batch["is_good"], bins], ["is_good", "step"])

    bad_counts, good_counts = histogram = np.zeros((2, SCORE_BINS + 1), np.int64)
    scored = labeled_stats.mapInArrow(bin_scores, "is_good boolean, step long")
    for is_good, bin_index, count in (
        scored.groupBy("is_good", "step").count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    if not good_counts.any() or errors.min() == bad_counts.sum():
        return np.inf
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_BINS
