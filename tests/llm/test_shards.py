import math
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from headrace.llm import queries
from headrace.llm.shards import assign_shards, tree, write_shards
from headrace.llm.shards.packing import best_fit_decreasing, pack_into_shards
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.conftest import EDGE_CASE_TEXTS, random_texts

SIZES = st.lists(st.integers(1, 30), max_size=80).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def get_bin_contents(placements) -> list[list[int]]:
    bins = defaultdict(list)
    for size, start, stop, shard in placements:
        bins[shard] += [size] * (stop - start)
    return list(bins.values())


def check_and_get_shard_sizes(rows: list[tuple]) -> list[int]:
    """Assert that (text, size, shard, slot) rows have no split groups or slot gaps, and return each shard's size."""
    assert len({(text, shard) for text, _, shard, _ in rows}) == len(
        {text for text, *_ in rows}
    )
    shards = defaultdict(list)
    for _, size, shard, slot in rows:
        shards[shard].append((slot, size))
    assert all(
        sorted(slot for slot, _ in items) == list(range(len(items)))
        for items in shards.values()
    )
    return [sum(size or 0 for _, size in shards[shard]) for shard in range(len(shards))]


def assign_text_shards(documents_df, **limit):
    return assign_shards(documents_df, octet_length("text"), col("text"), **limit)


def collect_assignments(assigned_df) -> list[tuple]:
    return collect_tuples(
        assigned_df.select("text", octet_length("text"), "shard", "slot")
    )


@given(SIZES, st.integers(1, 60))
def test_batched_best_fit_matches_per_item_best_fit(sizes, capacity):
    bins = []
    for size in sizes:
        best_bin = max(
            (items for items in bins if sum(items) + size <= capacity),
            key=sum,
            default=None,
        )
        if best_bin is None:
            bins.append(best_bin := [])
        best_bin.append(size)
    assert (
        get_bin_contents(best_fit_decreasing(Counter(sizes).items(), capacity)) == bins
    )


@given(SIZES, st.integers(1, 8))
def test_packing_never_exceeds_shard_count(sizes, num_shards):
    bins = get_bin_contents(pack_into_shards(Counter(sizes).items(), num_shards))
    assert len(bins) <= num_shards and sorted(sum(bins, []), reverse=True) == sizes
    assert all(sum(items) <= sum(sizes) / num_shards + sizes[0] for items in bins)


def test_tree_stays_balanced():
    root = None
    for i in range(2000):
        root = tree.insert(root, (i, 0))
    for i in range(500, 1500):
        popped_key, root = tree.pop_ceiling(root, (500, 0))
        assert popped_key == (i, 0)
    assert root.height <= 1.45 * math.log2(1000)


def test_balanced_shards_query_produces_evenly_sized_shards(
    spark, sample_dir, sample_texts
):
    result = queries.balanced_shards(spark, sample_dir).toArrow()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 1, crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows_equal(result.drop_columns(["shard", "slot"]), expected)
    rows = collect_tuples(result.select(["doc_id", "size", "shard", "slot"]))
    sizes = check_and_get_shard_sizes(
        [(sample_texts[doc_id], *rest) for doc_id, *rest in rows]
    )
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_skewed_group_gets_its_own_shard(documents_of, any_size):
    texts = [*["copy " * 20] * 400, *random_texts("abc", 800, 100), None, None]
    assigned_df = assign_text_shards(
        documents_of(texts, [i % 1000 or None for i in range(len(texts))]), shards=5
    )
    skewed_size, *other_sizes = check_and_get_shard_sizes(
        collect_assignments(assigned_df)
    )
    assert (
        skewed_size == 40_000
        and len(other_sizes) == 4
        and max(other_sizes) < 1.01 * min(other_sizes)
    )


def test_fixed_capacity_shards_are_minimal_deterministic_and_written_in_order(
    documents_of, configure, tmp_path
):
    documents_df = documents_of([*EDGE_CASE_TEXTS, *random_texts("abc", 300, 200)])
    assigned_df = assign_text_shards(documents_df, capacity=7000)
    sizes = check_and_get_shard_sizes(collect_assignments(assigned_df))
    assert max(sizes) <= 7000 and len(sizes) == math.ceil(sum(sizes) / 7000)
    write_shards(assigned_df, str(tmp_path / "shards"))
    slots = [
        slot
        for file in sorted(tmp_path.glob("shards/shard=1/*.parquet"))
        for slot in pq.read_table(file)["slot"]
    ]
    assert slots and [slot.as_py() for slot in slots] == list(range(len(slots)))
    configure({"spark.sql.shuffle.partitions": "23"})
    assert_rows_equal(
        assign_text_shards(documents_df.repartition(5), capacity=7000),
        collect_tuples(assigned_df),
    )


def test_handles_empty_input_and_rejects_invalid_limits(documents_of):
    assert assign_text_shards(documents_of([]), shards=4).isEmpty()
    for limits in ({}, {"shards": 0}, {"shards": 2, "capacity": 5}):
        with pytest.raises(ValueError, match="either"):
            assign_text_shards(documents_of([]), **limits)
