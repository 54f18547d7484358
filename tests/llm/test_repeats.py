import re
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from headrace.llm import queries
from headrace.llm.batches import flatten
from headrace.llm.repeats import anchors, collection, passages, remove_repeats
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.conftest import EDGE_CASE_TEXTS, random_prose, random_texts


def brute_force_repeats(
    rows: list[tuple[int | None, str | None]], window: int
) -> list[tuple]:
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, results = {}, []
    for doc_id, rank, data in sorted(texts, key=lambda row: row[1]):
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window], rank)
                < rank
            ):
                keep_mask[start : start + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return results


def assert_index_is_sorted_suffixes(strings: list[bytes]) -> None:
    data, offsets = flatten(pa.array(strings, pa.binary()))
    suffixes = sorted(
        (text[pos:], text_idx, pos)
        for text_idx, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    prefixed_texts = [(collection.START_SENTINEL, *text) for text in strings]
    expected = [
        (
            prefixed_texts[text_idx][pos],
            len(commonprefix([prev_suffix, suffix])),
            offsets[text_idx] + pos,
        )
        for (prev_suffix, *_), (suffix, text_idx, pos) in zip(
            [(b"",), *suffixes], suffixes
        )
    ]
    bwt, lcp = collection.build_bwt_and_lcp(data, offsets)
    assert (
        list(zip(bwt, lcp, collection.build_suffix_array(bwt, offsets), strict=True))
        == expected
    )


@given(st.lists(st.text("ab\0é", max_size=12).map(str.encode), max_size=8))
def test_column_wise_index_matches_sorted_suffixes(strings):
    assert_index_is_sorted_suffixes(strings)


def test_index_matches_sorted_suffixes_when_spilled_to_disk(monkeypatch):
    monkeypatch.setattr(collection, "FILE_BYTES_IN_MEMORY", 1)
    assert_index_is_sorted_suffixes(
        [text.encode() for text in random_texts("abc", 50, 60)]
    )


@pytest.mark.parametrize("window", [8, 50])
def test_handles_edge_case_long_and_duplicate_rows(documents_of, window):
    passage = random_prose(40, 1)
    long_text = random_prose(40_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:] + long_text[:70_000],
        passage[:49],
        passage[49:],
        passage[:50],
        passage,
    ]
    texts += [
        *random_texts(["ab", "é", "abababab" * 3, passage[:30]], 300, 12),
        *[random_prose(30, 3)] * 3,
    ]
    ids = [*range(len(texts) - 3), -5, -5, None]
    assert_rows_equal(
        remove_repeats(documents_of(texts, ids), window),
        brute_force_repeats(list(zip(ids, texts)), window),
    )


@pytest.mark.parametrize("max_documents", [3, 1000])
def test_handles_skew_from_widely_shared_passages(
    documents_of, monkeypatch, configure, max_documents
):
    monkeypatch.setattr(anchors, "MAX_DOCUMENTS", max_documents)
    monkeypatch.setattr(passages, "INDEX_BYTES", 1000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    padding = random_texts("ab ", 601, 30)
    texts = [
        [
            padding[n] + random_prose(7, 1) + padding[n + 1],
            random_prose(60, 2),
            random_prose(20, n),
        ][n % 3]
        for n in range(600)
    ]
    assert_rows_equal(
        remove_repeats(documents_of(texts)),
        brute_force_repeats(list(enumerate(texts)), 50),
    )


def test_repeated_passages_query_matches_brute_force_with_one_scan(
    spark, sample_dir, sample_texts
):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_repeats(
            list(sample_texts.items()), 50
        )
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert get_executed_plan(result_df).count("FileScan") == 1


def test_handles_empty_input_and_rejects_invalid_window(documents_of):
    assert remove_repeats(documents_of([])).isEmpty()
    assert_rows_equal(remove_repeats(documents_of([None])), [(0, 0, [], b"")])
    with pytest.raises(ValueError, match="window"):
        remove_repeats(documents_of([]), window=4)
