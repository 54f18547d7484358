import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headrace.llm import queries
from headrace.llm.tokens import count_tokens, counting, merges
from headrace.llm.tokens.counting import TokenCounter, load_tokenizer
from tests.comparison import assert_rows_equal
from tests.llm.conftest import EDGE_CASE_TEXTS, random_prose, random_texts

EDGE_CASE_FRAGMENTS = [
    *"'stredvml \n\t1!é😀\xa0",
    "  ",
    "<|endoftext|>",
    "<|end",
    "====",
    "aaa",
]


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_counts(file):
    reference = Tokenizer.from_file(str(file))
    return lambda texts: [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def own_counts(file):
    counter = TokenCounter(*load_tokenizer(file))
    return lambda texts: counter.count(
        pa.array(texts, pa.string()).cast(pa.binary())
    ).tolist()


def test_counts_contractions_whitespace_and_special_tokens_at_chunk_boundaries(
    own_counts, library_counts
):
    texts = random_texts(EDGE_CASE_FRAGMENTS, 5000, 40)
    assert own_counts(texts) == library_counts(texts)


def test_counts_match_reference_for_all_unicode_planes_and_token_pairs(
    own_counts, library_counts, file
):
    chars = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 61)
        if not 0xD800 <= code_point < 0xE000
    ]
    merged_tokens = [
        (left + right).decode(errors="ignore")
        for left, right in load_tokenizer(file)[0]
    ]
    texts = [
        *(f"a{char}1{char}!{char} {char}" for char in chars),
        *random_texts(merged_tokens, 3000, 4),
    ]
    assert own_counts(texts) == library_counts(texts)


@given(st.lists(st.text(), min_size=1))
def test_counts_match_reference_for_arbitrary_text(own_counts, library_counts, texts):
    assert own_counts(texts) == library_counts(texts)


def test_transition_cache_eviction_does_not_change_counts(
    own_counts, library_counts, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_TRANSITIONS", 7)
    texts = [random_prose(300, seed=5), "zq" * 99]
    assert own_counts(texts) == library_counts(texts)


def test_handles_edge_case_long_and_duplicate_rows(documents_of, library_counts, file):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(1000, seed=1) * 200,
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    expected = zip(
        ids, (len((text or "").encode()) for text in texts), library_counts(texts)
    )
    assert_rows_equal(
        count_tokens(documents_of(texts, ids), file, keep=["doc_id", "n_tokens"]),
        expected,
    )
    assert count_tokens(documents_of([]), file).isEmpty()


@pytest.mark.parametrize("chunk_bytes", [1, 37, 64])
def test_state_maps_compose_across_chunk_boundaries(
    documents_of, library_counts, file, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", chunk_bytes)
    texts = [*EDGE_CASE_TEXTS, *random_texts(EDGE_CASE_FRAGMENTS, 400, 200)]
    assert_rows_equal(
        count_tokens(documents_of(texts), file).drop("n_bytes"),
        enumerate(library_counts(texts)),
    )


def test_token_counts_query_matches_reference(
    spark, sample_dir, sample_texts, library_counts
):
    counts = zip(sample_texts.items(), library_counts(sample_texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in counts
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(queries.tokenizer_path("word_bpe_49k.json"))
