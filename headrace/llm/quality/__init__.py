"""Document quality filtering with heuristic rules and an isolation forest over the same text statistics."""

from headrace.llm.quality.filtering import QualityFilter, fit_quality_filter
from headrace.llm.quality.statistics import rule_statistics

__all__ = ["QualityFilter", "fit_quality_filter", "rule_statistics"]
