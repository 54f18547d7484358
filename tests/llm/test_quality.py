import re
from collections import Counter

import numpy as np
import pytest

from headrace.llm import queries
from headrace.llm.quality import QualityFilter, fit_quality_filter, rule_statistics
from headrace.llm.quality.forest import IsolationForest
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.conftest import EDGE_CASE_TEXTS, random_prose, random_texts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_statistics_for_edge_case_and_long_texts(documents_of):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(200_000, seed=1),
        *random_texts([*"ab é#\n\r", "a b "], 3000, 25),
    ]
    counts_df = rule_statistics(documents_of(texts)).select("doc_id", *BASE_COUNTS)
    assert_rows_equal(
        counts_df,
        [(doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_quality_verdicts_query_matches_base_rules(spark, sample_dir, sample_texts):
    rows = collect_tuples(queries.quality_verdicts(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, base_failed, is_kept, _ in rows:
        assert tuple(counts) == compute_base_counts(sample_texts[doc_id])
        assert base_failed == (counts[0] < 50 or 2 * counts[-1] > counts[0]) and not (
            base_failed and is_kept
        )


def test_held_out_accuracy(spark, data_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_filter = fit_quality_filter(
        documents_df, labels_df.filter("doc_id % 2 = 0"), sample_size=1000
    )
    predictions_df = quality_filter.judge(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"),
        keep=["quality"],
    )
    base_passed_df = predictions_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    keep_rate_by_label = dict(
        collect_tuples(base_passed_df.groupBy("quality").avg("kept"))
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.02


def test_isolation_forest_scores_unseen_values_as_outliers():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0.3, 0.02, 1000), np.zeros(1000)]
    )
    forest = IsolationForest.fit(points, seed=0)
    assert (
        forest.score(np.array([[0.3, 0.4], [0.8, 0.0]])).min()
        > forest.score(points).max()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, None), (None, 0)], [(0, 0), (0, 0)]], ids=str
)
def test_falls_back_to_rules_when_a_label_class_is_missing(documents_of, frame, labels):
    texts = [
        random_prose(80, 1),
        random_prose(80, 1),
        random_prose(80, 2) + " ###" * 2,
        *EDGE_CASE_TEXTS,
    ]
    documents_df = documents_of(
        texts, ids=[0, 0, None, *range(1, len(EDGE_CASE_TEXTS) + 1)]
    )
    filtered_df = fit_quality_filter(
        documents_df, frame("doc_id long, quality int", labels)
    ).apply(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (0,), (None,)])


def test_handles_empty_input(documents_of, frame):
    quality_filter = fit_quality_filter(
        documents_of([]), frame("doc_id long, quality int", [(1, 1)])
    )
    assert (
        quality_filter.judge(documents_of([])).isEmpty()
        and QualityFilter().apply(documents_of([])).isEmpty()
    )
