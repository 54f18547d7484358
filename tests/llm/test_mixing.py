import random
import re
from collections import Counter
from itertools import cycle, islice

import pytest

from headrace.llm import mixing, queries, queries_sql
from headrace.llm.mixing import Mixture, cyclic_weights, weights_by_name
from tests.comparison import (
    assert_rows_equal,
    assert_same_as_sql,
    get_executed_plan,
    collect_tuples,
)
from tests.llm.conftest import EDGE_CASE_TEXTS


def assert_near_targets(allocation_df) -> None:
    source_totals_df = allocation_df.groupBy("source", "target").agg(
        {"size": "max", "copies": "max", "taken": "sum"}
    )
    for row in source_totals_df.collect():
        assert (
            abs(row["sum(taken)"] - row["target"]) <= row["max(size)"] / 2
            and row["max(copies)"] <= 3
        )


def test_source_mix_meets_targets_without_python_udfs_or_sorting(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Sort|hashpartitioning", get_executed_plan(result_df)
    )
    assert_same_as_sql(
        result_df.select("doc_id", "size", "source_size", "target"),
        queries_sql.MIX_TARGETS_SQL,
        sample_dir,
    )
    assert_near_targets(result_df)


def test_redistributes_shortfall_from_small_sources(documents_of, any_size):
    word_counts = {"Z": 100, "a": 2, "é": 12, "😀": 0, None: 6}
    sources = [
        source for source, count in word_counts.items() for _ in range(count or 1)
    ]
    documents_df = documents_of(
        [None if source == "😀" else "word" for source in sources], sources=sources
    )
    allocation_df = (
        Mixture(cyclic_weights(1, 2, 3))
        .decide(documents_df)
        .selectExpr("*", "size * copies AS taken")
    )
    expected = [
        ("Z", 60.0, 60),
        ("a", 6.0, 6),
        ("é", 36.0, 36),
        ("😀", 0.0, 0),
        (None, 18.0, 18),
    ]
    assert_rows_equal(allocation_df.groupBy("source", "target").sum("taken"), expected)


def test_samples_are_nested_across_budgets_and_independent_of_buckets_and_partitions(
    documents_of, monkeypatch
):
    rng = random.Random(1)
    documents_df = documents_of(
        ["w " * rng.randint(0, 40) for _ in range(900)],
        sources=rng.choices("aaabc", k=900),
    )

    def get_copy_counts(df, fraction: float) -> Counter:
        allocation_df = Mixture(weights_by_name({"a": 1, "b": 2.5}), fraction).decide(
            df
        )
        assert_near_targets(allocation_df.selectExpr("*", "size * copies AS taken"))
        return Counter(dict(collect_tuples(allocation_df.select("doc_id", "copies"))))

    small_sample = get_copy_counts(documents_df, 0.3)
    large_sample = get_copy_counts(documents_df, 0.5)
    assert small_sample < large_sample
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    assert get_copy_counts(documents_df.repartition(7), 0.5) == large_sample


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 300_000]],
    ids=len,
)
def test_apply_repeats_each_row_by_its_copy_count(documents_of, texts):
    ids, sources = (
        islice(cycle(values), len(texts))
        for values in ([None, *range(10)], [None, "a"])
    )
    documents_df = documents_of(texts, ids, sources)
    mixture = Mixture(cyclic_weights(1, 2))
    mixed_df = mixture.apply(documents_df)
    allocations = collect_tuples(
        mixture.decide(documents_df).select("doc_id", "source", "copies")
    )
    assert mixed_df.columns == documents_df.columns and len(allocations) == len(texts)
    assert_rows_equal(
        mixed_df.select("doc_id", "source"),
        [row[:2] for row in allocations for _ in range(row[2])],
    )
