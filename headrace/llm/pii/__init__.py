"""PII detection and redaction with weak supervision, using only DataFrame functions."""

from headrace.llm.pii.spans import SpanClassifier

__all__ = ["SpanClassifier"]
