# All addresses, numbers, names and keys in this file are synthetic test data.

import re
from hashlib import sha256

import numpy as np
import pytest

from headrace.llm import queries
from headrace.llm.pii import SpanClassifier
from headrace.llm.pii.learning import (
    FEATURE_COUNT,
    LabelModel,
    FeatureCounts,
    train_classifier,
)
from tests.comparison import assert_rows_equal, get_executed_plan, collect_tuples
from tests.llm.conftest import EDGE_CASE_TEXTS, random_texts


def passes_luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", match))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark, sample_dir) -> SpanClassifier:
    return SpanClassifier.fit(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_base_spans_match_reference_regexes(classifier, documents_of):
    fragments = [
        *"a.@+- ()😀é\n10",
        "255",
        "256",
        "007",
        "b.c",
        "4111 1111 1111 1111",
        "+1 555 010 ",
        "1.2.3.4",
        "x@y.z",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(fragments, 3000, 14),
        "a@b.c_d@e.f",
        "0000000000000000000001.2.3.4.5.6.7.8",
    ]
    spans_df = classifier.find(documents_of(texts)).selectExpr(
        "doc_id",
        "transform(filter(spans, span -> span.is_base), span -> (span.kind, span.start, span.end))",
    )
    assert_rows_equal(spans_df, enumerate(map(base_spans, texts)))


def test_long_texts_avoid_quadratic_time_and_deep_recursion(classifier, documents_of):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 250_000,
        "x@" + "y." * 200_000 + "z",
        "é x@y.org " * 20_000,
        "Ab " * 100_000,
    ]
    spans_df = classifier.find(documents_of(texts)).selectExpr(
        "doc_id", "size(spans)", "try_element_at(spans.end, -1)"
    )
    assert_rows_equal(
        spans_df,
        [
            (0, 0, None),
            (1, 0, None),
            (2, 1, 400_003),
            (3, 20_000, 199_999),
            (4, 0, None),
        ],
    )


def test_context_and_gazetteers_add_spans_without_false_positives(
    classifier, documents_of
):
    pii_cases = {
        "Write to jo [at] example [dot] com today": "Write to [EMAIL] today",
        "Ring (415) 555-0132 or call 030 5550 1234.": "Ring [PHONE] or call [PHONE].",
        "We met Maria Garcia and Dr. Quil Vantor there": "We met [NAME] and Dr. [NAME] there",
        "Dear John Smith, your SSN is 123-45-6789": "Dear [NAME], your SSN is [NATIONAL_ID]",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        'é token = "0f3a9c1e77b2d4a6c8e0f1a3b5d7c9e1" 😀': 'é token = "[SECRET]" 😀',
        "She lives at 12 Oak Street, born 1984-02-29": "She lives at [ADDRESS], born [BIRTH_DATE]",
        "from 2001:db8::8a2e:370:7334 and 192.0.2.1": "from [IP] and [IP]",
        "😀 4111111111111111@192.0.2.1 overlaps": "😀 [EMAIL] overlaps",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0, not the GNU General Public License.",
        "commit 0f3a9c1e77b2d4a6c8e0f1a3b5d7c9e1 of 2024-02-29 at 12:30:45",
        "order 415-555-0132 holds 4111111111111112 or 1 000 000 parts, build 300.1.2.3",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = documents_of([*pii_cases, *clean_texts])
    redacted_df = classifier.redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        enumerate([*pii_cases.values(), *clean_texts]),
    )


def test_personal_data_query_keeps_base_spans_and_adds_only_secrets(
    spark, sample_dir, sample_texts
):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Join", get_executed_plan(result_df))
    for doc_id, *counts, digest, spans in collect_tuples(result_df):
        text = sample_texts[doc_id]
        expected_base = [":".join(map(str, span)) for span in base_spans(text)]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_base) for kind in BASE_RULES
        ]
        assert digest == sha256(",".join(expected_base).encode()).hexdigest()
        added_spans = set(filter(None, spans.split(","))).symmetric_difference(
            expected_base
        )
        assert set(secret_spans) <= added_spans and all(
            span.startswith("secret") for span in added_spans
        )


def test_handles_empty_input_and_duplicate_rows(documents_of):
    classifier = SpanClassifier.fit(documents_of([]))
    assert classifier.redact(documents_of([])).isEmpty()
    redacted_df = classifier.redact(documents_of(["x@y.org"] * 3, ids=[1, 1, None]))
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, "[EMAIL]"), (1, "[EMAIL]"), (None, "[EMAIL]")],
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.6, 0.97, 0.9, 0.65, 0.7])
    size = 20_000
    y_true = rng.random(size) < 0.35
    votes = np.where(
        (rng.random((size, 5)) < accuracy) == y_true[:, None], 1.0, -1.0
    ) * (rng.random((size, 5)) < 0.8)
    features = np.column_stack(
        [np.ones(size), ~votes.any(axis=1), votes, np.zeros((size, FEATURE_COUNT - 7))]
    )
    feature_counts = FeatureCounts(features, np.zeros(size, bool), np.ones(size))
    model = LabelModel.estimate(feature_counts)
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    y_pred = features @ train_classifier(feature_counts, model) > 0
    assert (y_pred == y_true).mean() > ((votes.sum(axis=1) > 0) == y_true).mean() + 0.05
