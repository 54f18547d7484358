"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance comparison."""

from headrace.llm.simhash.groups import SimHash

__all__ = ["SimHash"]
