"""Extract, classify and redact PII spans with per-row SQL expressions, so that text is never shuffled."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, inline

from headrace.functions.columns import let_sql, quoted, prefix_scan_sql, sql_text
from headrace.llm.pii.labelers import (
    PII_TYPES,
    PRIOR_ACCURACY,
    CANDIDATE_PATTERNS,
    SHAPE_FEATURES,
    CandidatePattern,
)
from headrace.llm.pii.learning import (
    FEATURE_COUNT,
    LabelModel,
    FeatureCounts,
    train_classifier,
)

CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SpanClassifier:
    """Classifies candidate spans as PII or not. Base spans are always reported; the classifier decides the rest.

    Rows are classified independently, so ids may be null or duplicated. Null or empty text has no spans. Fitting on
    a table with no candidates yields the classifier implied by the prior accuracies.
    """

    label_models: list[LabelModel]
    weights: list[list[float]]

    @classmethod
    def fit(cls, documents: DataFrame, text: str = "text") -> SpanClassifier:
        """Apply the labeling functions to all candidates, estimate their accuracies, and train on the soft labels."""
        candidates = documents.select(inline(expr(_candidates_sql(text))))
        rows = sorted(
            candidates.groupBy("proposer", "is_base", "features").count().collect()
        )
        pattern_counts = [
            _build_feature_counts([row for row in rows if row.proposer == index])
            for index in range(len(CANDIDATE_PATTERNS))
        ]
        models = [LabelModel.estimate(counts) for counts in pattern_counts]
        return cls(
            models,
            [
                train_classifier(counts, model).tolist()
                for counts, model in zip(pattern_counts, models)
            ],
        )

    def find(
        self, documents: DataFrame, text: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add or replace `output` with the spans sorted by `start`, then kind, each with `kind`, `end` and `is_base`.

        Offsets are in code points with exclusive ends; `first_byte` and `end_byte` are the equivalent UTF-8 offsets.
        Spans from different patterns may overlap.
        """
        return documents.withColumn(output, expr(self._spans_sql(text)))

    def redact(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span with a placeholder like `[EMAIL]`. Overlapping spans share one, and nulls are preserved."""
        replace_sql = let_sql(
            """concat(
                array_join(transform(spans, (span, place) -> if(span.first_byte < reach[place], '', concat(
                    string(substr(bytes, reach[place] + 1, span.first_byte - reach[place])), '[', upper(span.kind), ']'
                ))), ''),
                string(substr(bytes, reach[size(spans)] + 1)))""",
            bytes=f"binary(make_valid_utf8({quoted(text)}))",
            reach=prefix_scan_sql(
                "array_prepend(spans.end_byte, 0)", "greatest({}, {})"
            ),
        )
        redacted_sql = let_sql(
            f"if(size(spans) = 0, {quoted(text)}, {replace_sql})",
            spans=self._spans_sql(text),
        )
        return documents.withColumn(text, expr(redacted_sql))

    def _spans_sql(self, text: str) -> str:
        weights = ", ".join(
            f"array({', '.join(f'{weight!r}D' for weight in row)})"
            for row in self.weights
        )
        terms = f"zip_with(span.features, array({weights})[span.proposer], (feature, weight) -> feature * weight)"
        is_pii = (
            f"span.is_base OR aggregate({terms}, 0D, (odds, term) -> odds + term) > 0"
        )
        fields = "span.start, span.kind_number, span.end, span.kind, span.is_base, span.first_byte, span.end_byte"
        pii_spans = f"filter({_candidates_sql(text)}, span -> {is_pii})"
        return f"sort_array(transform({pii_spans}, span -> struct({fields})))"


def _build_feature_counts(rows: list[Row]) -> FeatureCounts:
    features = np.array([row.features for row in rows], float).reshape(
        -1, FEATURE_COUNT
    )
    is_base = np.array([row.is_base for row in rows], bool)
    return FeatureCounts(features, is_base, np.array([row["count"] for row in rows]))


def _candidates_sql(text: str) -> str:
    match_arrays = ", ".join(
        _pattern_matches_sql(index, pattern)
        for index, pattern in enumerate(CANDIDATE_PATTERNS)
    )
    return let_sql(
        f"concat({match_arrays})",
        text=f"coalesce({quoted(text)}, '')",
        has_digit="text RLIKE '[0-9]'",
    )


def _pattern_matches_sql(pattern_index: int, pattern: CandidatePattern) -> str:
    """Build SQL for one pattern's matches. Spark returns no offsets, so sum the preceding match and gap lengths."""
    regex = sql_text(pattern.pattern)
    labelers = pattern.labelers()
    votes = ", ".join(
        f"coalesce(2 * int({labelers[name]}) - 1, 0)" for name in PRIOR_ACCURACY
    )
    shapes = ", ".join(f"int({shape})" for shape in SHAPE_FEATURES.values())
    all_abstained = "int(forall(votes, vote -> vote = 0))"
    features = let_sql(
        f"concat(array(1, {all_abstained}), votes, array({shapes}))",
        votes=f"array({votes})",
    )
    candidate = let_sql(
        f"""struct(
            {pattern_index} AS proposer, '{pattern.kind}' AS kind, {PII_TYPES.index(pattern.kind)} AS kind_number,
            ends[place] - length(value) AS start, ends[place] AS end,
            end_bytes[place] - octet_length(value) AS first_byte, end_bytes[place] AS end_byte,
            {pattern.format if pattern.is_base else "false"} AS is_base, {features} AS features)""",
        digits="regexp_replace(value, '[^0-9]', '')",
        before=f"right(gaps[place], {CONTEXT_CHARACTERS})",
        after="left(gaps[place + 1], 1)",
    )
    lengths_template = (
        "transform(matches, (value, place) -> {0}(gaps[place]) + {0}(value))"
    )
    candidates = let_sql(
        f"transform(matches, (value, place) -> {candidate})",
        ends=prefix_scan_sql(lengths_template.format("length")),
        end_bytes=prefix_scan_sql(lengths_template.format("octet_length")),
    )
    return let_sql(
        f"if(size(matches) = 0, array(), {let_sql(candidates, gaps=f'split(text, {regex}, -1)')})",
        matches=f"if({pattern.needs}, regexp_extract_all(text, {regex}, 0), array())",
    )
