"""Exact substring deduplication: remove passages found in an earlier document, using generalized suffix arrays."""

from headrace.llm.repeats.removal import remove_repeats

__all__ = ["remove_repeats"]
