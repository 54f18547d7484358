import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from headrace.llm import queries
from headrace.llm.components import connected_components
from headrace.llm.simhash import SimHash, links
from headrace.llm.simhash.slices import find_near_pairs
from headrace.storage.scratch import materialize
from tests.comparison import assert_rows_equal, get_executed_plan, collect_tuples
from tests.llm.conftest import EDGE_CASE_TEXTS, random_prose


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def least_reachable(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (src, dst)
        for src, dst in pairs
        if ((fingerprints[src] ^ fingerprints[dst]) % 2**64).bit_count() <= 4
    )
    return least_reachable(fingerprints, edges)


def random_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping up to seven bits of earlier ones, so Hamming distances near the radius are common."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = np.array(random_near_duplicate_fingerprints(300) * 2)
    starts, stops = np.random.default_rng(0).integers(
        len(fingerprints) + 1, size=(2, len(fingerprints))
    )
    actual = [
        pair
        for left, right in find_near_pairs(fingerprints, starts, stops, radius)
        for pair in zip(left, right)
    ]
    near_pairs = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    assert sorted(actual) == [
        (i, j) for i, j in near_pairs if starts[i] <= j < stops[i]
    ]


@pytest.mark.parametrize("supposed_count", [500, 10**9])
def test_edges_preserve_connectivity_in_oversized_buckets(
    frame, monkeypatch, supposed_count
):
    monkeypatch.setattr(links, "PART_SIZE", 8)
    fingerprints = random_near_duplicate_fingerprints(500)
    edges = collect_tuples(
        links.find_near_duplicate_edges(
            frame("fingerprint long", zip(fingerprints)), supposed_count, radius=4
        )
    )
    assert least_reachable(fingerprints, edges) == brute_force_clusters(
        dict(zip(fingerprints, fingerprints))
    )


def test_connected_components_of_long_path_and_star_graphs(frame, any_size, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = [
        *pairwise(range(201)),
        *((1000, node) for node in range(1001, 1300)),
        (-1, -2),
        (7, 7),
    ]
    components_df = (
        connected_components(frame("a long, b long", edges))
        .groupBy("label")
        .agg({"node": "min", "*": "count"})
    )
    assert_rows_equal(
        components_df.select("min(node)", "count(1)"), [(0, 201), (1000, 300), (-2, 2)]
    )


def test_near_duplicate_groups_query_matches_brute_force(
    spark, sample_dir, sample_texts
):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in brute_force_clusters(fingerprints).items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_handles_edge_case_and_long_texts(documents_of):
    long_text = random_prose(200_000, 1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "É", "é", long_text, long_text + " the end"]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    actual = [
        (doc_id, value % 2**64, min_id)
        for doc_id, value, min_id in collect_tuples(
            SimHash().groups(documents_of(texts))
        )
    ]
    assert sorted(actual) == [
        (doc_id, fingerprints[doc_id], min_id)
        for doc_id, min_id in brute_force_clusters(fingerprints).items()
    ]


def test_deduplicate_keeps_one_row_per_group_with_null_and_duplicate_ids(
    documents_of, any_size
):
    text_a, text_b, text_c, text_d = (random_prose(2000, seed) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (9, None),
        (8, ""),
    ]
    documents_df = documents_of(
        [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduped_df = SimHash().deduplicate(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(3, text_a + " more"), (7, text_b), (7, text_c), (None, text_d), (8, "")],
    )


def test_deduplicate_avoids_shuffling_texts_when_duplicates_are_few(
    documents_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_a = random_prose(100, 1)
    text_b = random_prose(100, 2)
    deduped_df = SimHash().deduplicate(
        materialize(documents_of([text_a, text_b, text_a]))
    )
    assert_rows_equal(deduped_df.select("doc_id"), [(0,), (1,)])
    assert "hashpartitioning" not in get_executed_plan(deduped_df)


def test_handles_empty_input(documents_of):
    assert (
        SimHash().groups(documents_of([])).isEmpty()
        and SimHash().deduplicate(documents_of([])).isEmpty()
    )
